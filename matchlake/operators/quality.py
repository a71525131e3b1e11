"""Data-quality checks. Each check returns its violating rows; an empty result passes.

Generic checks take a DataFrame and column names; the ``*_instance``
functions apply them to the warehouse layers; :func:`quality_report` runs a
declared suite and reports one failure count per check. A failing check never
stops the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Generic checks ------------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-NULL values (or key tuples with no NULL part) that occur more than once."""
    rows = df
    for c in columns:
        rows = rows.filter(F.col(c).isNotNull())
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti join)."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).distinct()
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (F.col(column) < F.lit(min_value))
    if max_value is not None:
        cond = cond | (F.col(column) > F.lit(max_value))
    return df.filter(F.col(column).isNotNull() & cond)


def check_temporal_consistency(features: dict[str, DataFrame], facts: DataFrame) -> DataFrame:
    """Feature rows whose match_date differs from the fact table's for the same match.

    ``features`` maps a table name to a DataFrame with ``match_id`` and
    ``match_date``. Rows whose match is not in the facts are not reported.
    This cannot detect use of same-day or later history; the leakage audit does.
    """
    parts = [
        df.select("match_id", F.lit(name).alias("feature_table"), F.col("match_date").alias("feature_date"))
        for name, df in features.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    fact_dates = facts.select("match_id", F.col("match_date").alias("fact_date"))
    return rows.join(fact_dates, "match_id", "inner").filter(
        ~F.col("feature_date").eqNullSafe(F.col("fact_date"))
    ).select("match_id", "feature_table", "feature_date", "fact_date")


# Instances over the layers -------------------------------------------------------

FACT_NOT_NULL = [
    "match_id", "season", "match_date", "team_home", "team_away", "winner", "batting_first", "batting_first_won",
]


def not_null_instance(facts: DataFrame) -> DataFrame:
    """(match_id, column_name) for each NULL in the fact table's required columns."""
    flags = F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in FACT_NOT_NULL
    ])
    return facts.select("match_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("column_name"))


def unique_instance(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of the declared unique columns, as text, with their counts."""
    specs = [
        ("dim_teams", "team_canonical", ["team_canonical"]),
        ("dim_venues", "wiki_title", ["wiki_title"]),
        ("dim_players", "player_name", ["player_name"]),
        ("fact_matches", "match_id", ["match_id"]),
        ("fact_ball_by_ball", "delivery_id", ["delivery_id"]),
        ("upcoming_matches", "fixture_id", ["fixture_id"]),
        ("silver_deliveries", "primary_key", ["match_id", "innings", "over_number", "ball_in_over"]),
    ]
    # The key of a ball is an MD5 in hex; its bytes are half as long on their way to be counted.
    balls = tables["fact_ball_by_ball"].select(F.unhex("delivery_id").alias("digest"))
    packed = check_unique(balls, ["digest"]).select(F.lower(F.hex("digest")).alias("delivery_id"), "occurrences")
    out = None
    for table, name, cols in specs:
        found = packed if table == "fact_ball_by_ball" else check_unique(tables[table], cols)
        dup = found.select(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def relationships_instance(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child keys per declared relation, with the number of child rows."""
    specs = [
        ("fact_matches", "team_home", "dim_teams", "team_canonical"),
        ("fact_matches", "team_away", "dim_teams", "team_canonical"),
        ("fact_matches", "winner", "dim_teams", "team_canonical"),
        ("fact_ball_by_ball", "match_id", "fact_matches", "match_id"),
        ("silver_deliveries", "match_id", "silver_matches", "match_id"),
        ("venue_aliases", "wiki_title", "venue_silver_refresh", "wiki_title"),
    ]
    out = None
    for child, col, parent, pcol in specs:
        orphans = check_relationships(tables[child].select(col), col, tables[parent], pcol)
        part = orphans.groupBy(F.col(col).alias("child_value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"{child}.{col}->{parent}.{pcol}").alias("relation"), "child_value", "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def accepted_values_instance(tables: dict[str, DataFrame]) -> DataFrame:
    specs = [
        ("silver_deliveries", "innings", [1, 2, 3, 4]),
        ("fact_ball_by_ball", "innings", [1, 2, 3, 4]),
        ("match_set", "split", ["train", "val", "holdout"]),
        ("silver_matches", "toss_decision", ["bat", "field"]),
    ]
    out = None
    for table, col, values in specs:
        bad = check_accepted_values(tables[table].select(col), col, values)
        part = bad.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


MATCH_SET_RANGES = [
    ("team_home_form_5", 0, 1), ("team_away_form_5", 0, 1), ("team_home_h2h_win_rate", 0, 1),
    ("venue_bat_first_win_rate", 0, 1), ("h2h_matches_played", 0, None), ("team_home_h2h_wins", 0, None),
    ("venue_matches_played", 0, None), ("days_since_team_home_last_match", 0, None),
    ("days_since_team_away_last_match", 0, None), ("match_number_in_season", 1, None),
]


def accepted_range_instance(match_set: DataFrame) -> DataFrame:
    """(match_id, column_name, value) for feature values outside their bounds, in one pass."""
    def bad(c, lo, hi):
        cond = F.col(c) < F.lit(lo)
        if hi is not None:
            cond = cond | (F.col(c) > F.lit(hi))
        return F.when(F.col(c).isNotNull() & cond, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")))

    flags = F.array(*[bad(c, lo, hi) for c, lo, hi in MATCH_SET_RANGES])
    return match_set.select("match_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("v")).select(
        "match_id", "v.column_name", "v.value"
    )


# Suite ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    kind: str
    table: str
    column: str = ""
    arguments: dict = field(default_factory=dict, hash=False, compare=False)
    name: str = ""

    @property
    def check_name(self) -> str:
        return self.name or f"{self.kind}_{self.table}_{self.column}".rstrip("_")


def _nn(table, *cols):
    return [Check("not_null", table, c) for c in cols]


def _un(table, *cols):
    return [Check("unique", table, c) for c in cols]


def _rel(table, col, to, field_):
    return Check("relationships", table, col, {"to": to, "field": field_})


def _rng(table, col, lo, hi=None):
    return Check("accepted_range", table, col, {"min_value": lo, "max_value": hi})


def default_suite() -> list[Check]:
    """The declared checks over the silver, gold and feature layers."""
    feats = "match_set"
    return [
        *_nn("silver_matches", "match_id", "season", "match_date", "team_home", "team_away"),
        *_un("silver_matches", "match_id"),
        *_nn("silver_deliveries", "match_id", "innings", "over_number", "ball_in_over", "batting_team", "bowling_team"),
        _rel("silver_deliveries", "match_id", "silver_matches", "match_id"),
        Check("accepted_values", "silver_deliveries", "innings", {"values": [1, 2, 3, 4]}),
        *_nn("silver_venues", "wiki_title", "display_title"), *_un("silver_venues", "wiki_title"),
        *_nn("silver_venue_aliases", "venue_alias", "wiki_title"), *_un("silver_venue_aliases", "venue_alias"),
        _rel("silver_venue_aliases", "wiki_title", "silver_venues", "wiki_title"),
        *_nn("silver_fixtures", "fixture_id", "is_league"), *_un("silver_fixtures", "fixture_id"),
        *_nn("dim_teams", "team_canonical", "team_short_name"), *_un("dim_teams", "team_canonical"),
        *_nn("dim_venues", "wiki_title", "display_title"), *_un("dim_venues", "wiki_title"),
        *_nn("dim_players", "player_name"), *_un("dim_players", "player_name"),
        *_nn("fact_matches", "match_id", "season", "match_date", "team_home", "team_away", "winner",
             "batting_first", "batting_first_won"),
        *_un("fact_matches", "match_id"),
        _rel("fact_matches", "team_home", "dim_teams", "team_canonical"),
        _rel("fact_matches", "team_away", "dim_teams", "team_canonical"),
        _rel("fact_matches", "winner", "dim_teams", "team_canonical"),
        *_nn("fact_ball_by_ball", "delivery_id", "match_id", "innings"), *_un("fact_ball_by_ball", "delivery_id"),
        _rel("fact_ball_by_ball", "match_id", "fact_matches", "match_id"),
        Check("accepted_values", "fact_ball_by_ball", "innings", {"values": [1, 2, 3, 4]}),
        *_nn("upcoming_matches", "fixture_id"), *_un("upcoming_matches", "fixture_id"),
        *_nn(feats, "match_id", "match_date", "season", "batting_first_won", "split"),
        *_un(feats, "match_id"),
        _rel(feats, "match_id", "fact_matches", "match_id"),
        Check("accepted_values", feats, "split", {"values": ["train", "val", "holdout"]}),
        *[c for table in ("team_form", "head_to_head", "venue_effects", "temporal")
          for c in (*_nn(table, "match_id"), *_un(table, "match_id"), _rel(table, "match_id", "fact_matches", "match_id"))],
        *_nn("team_form", "match_date", "team_home", "team_away"),
        _rng("team_form", "team_home_form_5", 0, 1), _rng("team_form", "team_away_form_5", 0, 1),
        *_nn("head_to_head", "h2h_matches_played", "team_home_h2h_wins"),
        _rng("head_to_head", "h2h_matches_played", 0), _rng("head_to_head", "team_home_h2h_wins", 0),
        _rng("head_to_head", "team_home_h2h_win_rate", 0, 1),
        *_nn("venue_effects", "venue_matches_played"),
        _rng("venue_effects", "venue_matches_played", 0), _rng("venue_effects", "venue_bat_first_win_rate", 0, 1),
        *_nn("temporal", "match_number_in_season"), _rng("temporal", "match_number_in_season", 1),
        _rng("temporal", "days_since_team_home_last_match", 0), _rng("temporal", "days_since_team_away_last_match", 0),
        Check("temporal_consistency", "features", name="assert_no_temporal_leakage"),
    ]


def match_set_suite() -> list[Check]:
    """More checks of the wide match set, for use before training. They repeat on it what holds for its sources."""
    return [
        *_nn("match_set", "team_home", "team_away", "h2h_matches_played", "team_home_h2h_wins", "venue_matches_played", "match_number_in_season"),
        *(_rng("match_set", *bounds) for bounds in MATCH_SET_RANGES),
    ]


def _failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables.get(check.table)
    if check.kind == "not_null":
        bad = check_not_null(df.select(check.column), check.column)
    elif check.kind == "unique":
        bad = check_unique(df.select(check.column), [check.column])
    elif check.kind == "relationships":
        parent = tables[check.arguments["to"]]
        # Each key is looked up once, not with every row that has it.
        bad = check_relationships(df.select(check.column).distinct(), check.column, parent, check.arguments["field"])
    elif check.kind == "accepted_values":
        bad = check_accepted_values(df.select(check.column), check.column, check.arguments["values"]).distinct()
    elif check.kind == "accepted_range":
        bad = check_accepted_range(
            df.select(check.column), check.column, check.arguments.get("min_value"), check.arguments.get("max_value")
        )
    elif check.kind == "temporal_consistency":
        bad = check_temporal_consistency(tables["__features"], tables["fact_matches"])
    else:
        raise ValueError(f"unknown check kind {check.kind}")
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.check_name).alias("check_name"), F.lit(check.kind).alias("kind"), "failures"
    )


def _row_check_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failure counts of every row-level check of one table, in a single aggregation.

    not_null and accepted_range count rows; accepted_values counts distinct
    violating values (the instance query reports one row per value).
    """
    exprs = []
    for c in checks:
        col = F.col(c.column)
        if c.kind == "not_null":
            e = F.count_if(col.isNull())
        elif c.kind == "accepted_values":
            e = F.count_distinct(F.when(col.isNotNull() & ~col.isin(c.arguments["values"]), col))
        else:
            lo, hi = c.arguments.get("min_value"), c.arguments.get("max_value")
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (col < F.lit(lo))
            if hi is not None:
                bad = bad | (col > F.lit(hi))
            e = F.count_if(col.isNotNull() & bad)
        exprs.append(e.cast("bigint").alias(c.check_name))
    wide = df.agg(*exprs)
    kinds = {c.check_name: c.kind for c in checks}
    pairs = F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.lit(k).alias("kind"), F.col(n).alias("failures"))
        for n, k in kinds.items()
    ])
    return wide.select(F.explode(pairs).alias("r")).select("r.*")


def _unique_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Repeated non-NULL values per declared-unique column, all columns in one grouped pass."""
    pairs = F.array(*[
        F.struct(F.lit(i).alias("place"), F.col(c.column).cast("string").alias("value"))
        for i, c in enumerate(checks)
    ])
    cells = df.select(F.explode(pairs).alias("r")).select("r.*").filter(F.col("value").isNotNull())
    repeated = cells.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    found = repeated.groupBy("place").agg(F.count(F.lit(1)).alias("failures"))
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c.check_name) for i, c in enumerate(checks)], "place int, check_name string")
    return names.join(found, "place", "left").select(
        "check_name", F.lit("unique").alias("kind"), F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")
    )


def quality_report(tables: dict[str, DataFrame], suite: list[Check] | None = None) -> DataFrame:
    """One row per check: name, kind, failure count and whether it passed.

    Checks are grouped by table: every row-level check of a table is one
    aggregation, every unique check of a table one grouped pass, and each
    relationship an anti join. Callers should pass stored or materialized
    layers so that shared inputs are not recomputed per table.
    """
    checks = suite or default_suite()
    parts = []
    by_table: dict[tuple[str, str], list[Check]] = {}
    for c in checks:
        group = "rows" if c.kind in ("not_null", "accepted_values", "accepted_range") else c.kind
        by_table.setdefault((c.table, group), []).append(c)
    for (table, group), cs in by_table.items():
        if group == "rows":
            parts.append(_row_check_counts(tables[table], cs))
        elif group == "unique":
            parts.append(_unique_counts(tables[table], cs))
        else:
            parts.extend(_failures(c, tables) for c in cs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {c.check_name: i for i, c in enumerate(checks)}
    spark = out.sparkSession
    position = spark.createDataFrame(list(order.items()), "check_name string, __pos int")
    return out.join(position, "check_name").orderBy("__pos").select(
        "check_name", "kind", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed")
    )
