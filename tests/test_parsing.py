import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
import pytest

import brute_parsing as B
from table_helpers import sf_dir
from matchlake.operators import parsing as P
from matchlake.plans import catalog


def _pandas(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _norm_rows(rows):
    def n(v):
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return round(v, 9)
        return v

    out = [tuple(n(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


SFS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SFS)
def test_landing_and_flattening(spark, sf):
    folder = sf_dir(sf)
    files = _pandas(folder, "match_files")
    bronze = B.landing(files)
    got_bronze = {r["match_id"]: r["raw_content"] for r in catalog.match_file_landing(spark, folder).collect()}
    assert got_bronze == dict(bronze.itertuples(index=False))
    matches, balls, valid = B.flatten(bronze)
    got_m = catalog.flatten_matches(spark, folder).drop("officials", "raw_ingested_at", "parsed_at")
    assert _norm_rows(r for r in got_m.collect()) == _norm_rows(matches)
    assert _norm_rows(catalog.flatten_deliveries(spark, folder).collect()) == _norm_rows(balls)
    doc_rows = catalog.validate_documents(spark, folder).filter("kind = 'match'").collect()
    assert {r["doc_id"] for r in doc_rows if r["is_valid"]} == set(valid)
    assert len(doc_rows) == len(bronze)


@pytest.mark.parametrize("sf", SFS)
def test_venues_and_fixtures(spark, sf):
    folder = sf_dir(sf)
    resp = _pandas(folder, "http_responses")
    assert _norm_rows(catalog.parse_venues(spark, folder).collect()) == _norm_rows(B.venues(resp))
    fixtures, rejected = B.fixtures(resp)
    got = catalog.parse_fixtures(spark, folder).collect()
    assert _norm_rows(got) == _norm_rows([f[:12] for f in fixtures])
    latest = {}
    for f in fixtures:
        key = (f[12], f[10], f[11])
        if f[0] not in latest or key > latest[f[0]][0]:
            latest[f[0]] = (key, f[:11])
    got_latest = catalog.latest_fixture_state(spark, folder).collect()
    assert _norm_rows(got_latest) == _norm_rows([v[1] for v in latest.values()])
    summary = {(r["load"], r["counter"]): r["value"] for r in catalog.ingest_summary(spark, folder).collect()}
    assert summary[("fixtures", "errors")] == rejected
    assert summary[("fixtures", "rows_written")] == len(fixtures)


@pytest.mark.parametrize("sf", SFS)
def test_response_landing(spark, sf):
    folder = sf_dir(sf)
    resp = _pandas(folder, "http_responses")
    got = {r["response_id"]: r for r in catalog.response_landing(spark, folder).collect()}
    kept = resp[resp.status_code < 400]
    assert set(got) == set(kept.response_id)
    for r in kept.itertuples(index=False):
        row = got[r.response_id]
        assert row["content_sha256"] == B.hashlib.sha256(r.body.encode("utf-8")).hexdigest()
        assert row["log_url"] == r.url.split("?", 1)[0]
        is_json = B._says_json(r.headers) and B.strict_load(r.body)[0]
        assert (row["response_body"] is not None) == is_json


def test_strict_json_edges(spark):
    # Made-up documents exercising the strictness rules.
    texts = ['{"a":1}', '{"a":1} junk', '{"a":1}}', '[1,2]', '1, 2', '{"a":NaN}', '  {"a":1}\n', '', '{"a":1',
             '{"a":1,"a":2}', '"x"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from matchlake.functions.jsondoc import with_document

    got = [r[0] for r in with_document(df, "t").select(F.col("doc").isNotNull()).collect()]
    assert got == [B.strict_load(t)[0] for t in texts]


def test_fixture_heuristics(spark):
    names = ["Indian Premier League 2024, Final", "IPL 2024 Final", "A vs B, 1st Match, Series Name 2026",
             "No comma here", "IPL3 cup", "X vs Y, 2nd Match,\tTabbed Series\t "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select(P.is_league(df.name).alias("l"), P.series_name(df.name).alias("s")).collect()
    assert [r.l for r in got] == [True, True, False, False, False, False]
    assert [r.s for r in got][2:] == ["Series Name 2026", "No comma here", "IPL3 cup", "Tabbed Series"]
