"""Audits of the point-in-time features: leakage, serving parity and
incremental refresh parity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import features as feat
from matchlake.operators import warehouse as wh
from matchlake.schemas import FEATURE_COLUMNS
from matchlake.session import materialize

TOLERANCE = 1e-12


def _long(df: DataFrame, key: str, value_name: str, extra: list[str] | None = None) -> DataFrame:
    """One row per (key, feature) with the value as a double."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in FEATURE_COLUMNS
    ])
    return df.select(key, *(extra or []), F.explode(pairs).alias("__f")).select(
        key, *(extra or []), F.col("__f.feature").alias("feature"), F.col("__f.v").alias(value_name)
    )


def _differs(a: str, b: str):
    both_null = F.col(a).isNull() & F.col(b).isNull()
    close = F.abs(F.col(a) - F.col(b)) <= TOLERANCE
    return ~(both_null | F.coalesce(close, F.lit(False)))


def flip_outcomes(silver_matches: DataFrame, day: dt.date) -> DataFrame:
    """Matches dated on or after ``day`` with the winner moved to the other side
    and the toss decision reversed; earlier matches are untouched."""
    later = F.col("match_date") >= F.lit(day)
    winner = (
        F.when(F.col("winner") == F.col("team_home"), F.col("team_away"))
        .when(F.col("winner") == F.col("team_away"), F.col("team_home"))
        .otherwise(F.col("winner"))
    )
    decision = F.when(F.col("toss_decision") == "bat", "field").when(F.col("toss_decision") == "field", "bat").otherwise(
        F.col("toss_decision")
    )
    return silver_matches.withColumn("winner", F.when(later, winner).otherwise(F.col("winner"))).withColumn(
        "toss_decision", F.when(later, decision).otherwise(F.col("toss_decision"))
    )


def leakage_audit(silver_matches: DataFrame, team_lookup: DataFrame, day: dt.date) -> DataFrame:
    """Feature values of matches dated on or before ``day`` that move when every
    outcome on or after ``day`` changes. A leak-free feature set returns no rows."""
    original = feat.match_set(materialize(wh.fact_matches(silver_matches, team_lookup)))
    changed = feat.match_set(materialize(wh.fact_matches(flip_outcomes(silver_matches, day), team_lookup)))
    upto = F.col("match_date") <= F.lit(day)
    a = _long(original.filter(upto), "match_id", "original", ["match_date"])
    b = _long(changed.filter(upto), "match_id", "changed")
    return a.join(b, ["match_id", "feature"]).filter(_differs("original", "changed")).select(
        "match_id", "match_date", "feature", "original", "changed"
    )


def serving_parity_check(facts: DataFrame) -> DataFrame:
    """Request-time features of the real matches posed as requests, against the warehouse's.

    The request season is the calendar year, so the match number is compared
    only where the season string equals the year.
    """
    warehouse = feat.match_set(facts)
    requests = facts.select(
        F.col("match_id").alias("probe_id"), F.col("match_date").alias("day"), "team_home", "team_away", "venue",
        F.year("match_date").cast("string").alias("season"),
    )
    serving = feat.point_in_time_features(facts, requests).withColumnRenamed("probe_id", "match_id")
    same_year = warehouse.select("match_id", (F.col("season") == F.year("match_date").cast("string")).alias("__same"))
    a = _long(warehouse, "match_id", "warehouse")
    b = _long(serving, "match_id", "serving")
    out = a.join(b, ["match_id", "feature"]).join(same_year, "match_id")
    comparable = (F.col("feature") != "match_number_in_season") | F.col("__same")
    return out.filter(comparable & _differs("warehouse", "serving")).select("match_id", "feature", "warehouse", "serving")
