"""Table folders and order-free comparison for the tests."""

import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    """Rows as sorted tuples with doubles rounded, for order-free comparison."""
    out = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(sql: str, folder: str, tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [
        "match_files", "http_responses", "silver_matches", "silver_deliveries", "team_lookup",
        "venue_aliases", "team_history", "match_requests", "match_predictions",
    ]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    rows = con.execute(sql).fetchall()
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
