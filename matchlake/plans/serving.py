"""Serving jobs: the published snapshot, fixture predictions and encoder coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import features as feat
from matchlake.operators import modeling as M
from matchlake.operators.serving import confidence_band, holdout_predictions
from matchlake.schemas import FEATURE_COLUMNS
from matchlake.sources import store

FIXTURE_PREDICTION_COLUMNS = [
    "fixture_id", "match_date", "team_1", "team_2", *FEATURE_COLUMNS, "batting_first", "batting_second", "band",
]


def utc_date(ts) -> F.Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def upcoming_fixture_predictions(upcoming: DataFrame, facts: DataFrame, model, spec: M.DesignSpec) -> DataFrame:
    """Score each upcoming fixture as a request on its UTC date (first team at home).

    Fixtures without a date or a second team are left out, as are fixtures
    naming the same team twice.
    """
    fx = upcoming.filter(
        F.col("match_date").isNotNull() & F.col("team_1").isNotNull() & F.col("team_2").isNotNull()
        & (F.col("team_1") != F.col("team_2"))
    )
    probes = fx.select(
        F.col("fixture_id").alias("probe_id"),
        utc_date(F.col("match_date")).alias("day"),
        F.col("team_1").alias("team_home"),
        F.col("team_2").alias("team_away"),
        "venue",
    ).withColumn("season", F.year("day").cast("string"))
    feats = feat.point_in_time_features(facts, probes).drop("day")
    rows = feats.join(probes.select("probe_id", "team_home", "team_away", "venue"), "probe_id")
    encoded = M.design_rows(rows, spec, label=None, carry=["probe_id", *FEATURE_COLUMNS])
    scored = model.score(encoded)
    p = F.col("p")
    out = scored.select(
        F.col("probe_id").alias("fixture_id"), *FEATURE_COLUMNS,
        p.alias("batting_first"), (F.lit(1.0) - p).alias("batting_second"), confidence_band(p).alias("band"),
    )
    return out.join(fx.select("fixture_id", "match_date", "team_1", "team_2"), "fixture_id").select(
        *FIXTURE_PREDICTION_COLUMNS
    )


def vocabulary_coverage(spec: M.DesignSpec, teams: DataFrame, facts: DataFrame) -> DataFrame:
    """Teams and venues the encoder knows (a NULL category counts) against the warehouse totals."""
    values = teams.select(F.lit("team").alias("kind"), F.col("team_canonical").alias("value")).unionByName(
        facts.filter(F.col("venue").isNotNull()).select(F.lit("venue").alias("kind"), F.col("venue").alias("value"))
    )
    return values.agg(
        F.lit(len(spec.categories.get("team_home", []))).cast("bigint").alias("teams_known"),
        F.count_distinct(F.when(F.col("kind") == "team", F.col("value"))).alias("teams_total"),
        F.lit(len(spec.categories.get("venue", []))).cast("bigint").alias("venues_known"),
        F.count_distinct(F.when(F.col("kind") == "venue", F.col("value"))).alias("venues_total"),
    )


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, run_time=None) -> DataFrame:
    """Publish serving copies of ``tables`` and return the manifest (table_name, rows).

    Each copy is written whole as a new version and the manifest last, so a
    stopped run leaves the previous snapshot readable.
    """
    counts = store.publish(spark, out_root, tables, run_time)
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def serving_tables(layers: dict[str, DataFrame], predictions: DataFrame | None, model: str = "boosted_trees") -> dict[str, DataFrame]:
    """The serving set: five gold and feature tables, plus stored holdout predictions when given."""
    out = {n: layers[n] for n in ("fact_matches", "match_set", "dim_teams", "dim_venues", "upcoming_matches")}
    if predictions is not None:
        out["holdout_predictions"] = holdout_predictions(predictions, layers["fact_matches"], model)
    return out
