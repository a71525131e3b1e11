"""The warehouse build: gold star schema, feature views, match set, team
snapshot and the declared checks, from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.schemas import FEATURE_COLUMNS
from matchlake.operators import features as feat
from matchlake.operators import quality as Q
from matchlake.operators import warehouse as wh
from matchlake.operators.layers import register_silver_views
from matchlake.plans import ingest
from matchlake.session import materialize
from matchlake.sources import store
from matchlake.sources.tables import Tables


def stored_features(facts: DataFrame) -> DataFrame:
    """All features of every match in one pass, with the match date that they were computed for."""
    return materialize(feat.point_in_time_features(facts, feat.match_probes(facts)).select(
        F.col("probe_id").alias("match_id"), F.col("day").alias("match_date"), *FEATURE_COLUMNS))


def feature_tables(facts: DataFrame, features: DataFrame) -> dict[str, DataFrame]:
    """The four feature views, each with the match date it was computed for."""
    all_features = features.join(facts.select("match_id", "team_home", "team_away"), "match_id")
    views = {
        "team_form": ["team_home", "team_away", "team_home_form_5", "team_away_form_5"],
        "head_to_head": ["h2h_matches_played", "team_home_h2h_wins", "team_home_h2h_win_rate"],
        "venue_effects": ["venue_matches_played", "venue_bat_first_win_rate"],
        "temporal": ["days_since_team_home_last_match", "days_since_team_away_last_match", "match_number_in_season"],
    }
    return {name: all_features.select("match_id", "match_date", *cols) for name, cols in views.items()}


def build_layers(t: Tables, run_time, persist: bool = False, with_features: bool = True) -> dict[str, DataFrame]:
    """Every layer of the warehouse as DataFrames, keyed by table name.

    With ``persist`` the layers are stored first, so that several checks can
    read each without computing it again. Without ``with_features`` the feature
    tables and the match set are left out, and not computed.
    """
    def keep(df: DataFrame) -> DataFrame:
        return materialize(df) if persist else df

    venues, aliases, _ = ingest.venue_refresh(t.http_responses, t.venue_aliases, None, run_time)
    fixtures = keep(ingest.fixture_refresh(t.http_responses, None, run_time))
    facts = materialize(wh.fact_matches(t.silver_matches, t.team_lookup))
    teams = keep(wh.dim_teams(t.silver_matches, t.team_lookup))
    venues = keep(venues)
    layers = {
        "silver_matches": t.silver_matches,
        "silver_deliveries": t.silver_deliveries,
        "silver_venues": venues,
        "venue_silver_refresh": venues,
        "silver_venue_aliases": aliases,
        "venue_aliases": aliases,
        "silver_fixtures": fixtures,
        "fact_matches": facts,
        "fact_ball_by_ball": wh.fact_ball_by_ball(t.silver_deliveries, t.silver_matches),
        "dim_teams": teams,
        "dim_venues": wh.dim_venues(venues),
        "dim_players": keep(wh.dim_players(t.silver_deliveries)),
        "upcoming_matches": wh.upcoming_matches(fixtures),
        "team_snapshot": wh.scd2_snapshot(t.team_history, teams, run_time),
    }
    if not with_features:
        return layers
    features = stored_features(facts)
    layers["match_set"] = keep(feat.match_set(facts, features.select("match_id", *FEATURE_COLUMNS)))
    layers["__features"] = feature_tables(facts, features)
    layers |= layers["__features"]
    return layers


SILVER_VIEWS = ["silver_matches", "silver_deliveries", "silver_venues", "silver_venue_aliases", "silver_fixtures"]
FEATURE_TABLES = ["team_form", "head_to_head", "venue_effects", "temporal"]
PUBLISHED = [
    "fact_matches", "fact_ball_by_ball", "dim_teams", "dim_venues", "dim_players", "upcoming_matches",
    "match_set", "team_snapshot", *FEATURE_TABLES,
]


def build_warehouse(t: Tables, out_root: str, run_time) -> DataFrame:
    """Write every gold and feature table, run the checks over what was written, then publish all of it.

    Each table is written once. The checks read the written files, so they see exactly what is published,
    and the tables appear together with the check report. The silver tables are registered as views.
    Returns the per-check report.
    """
    spark = t.spark
    layers = build_layers(t, run_time)
    register_silver_views(spark, {n: layers[n] for n in SILVER_VIEWS})
    folders = store.write_unpublished(spark, out_root, {n: layers[n] for n in PUBLISHED})
    written = {n: spark.read.parquet(f"{out_root.rstrip('/')}/{path}") for n, path in folders.items()}
    checked = layers | written | {"__features": {n: written[n] for n in FEATURE_TABLES}}
    report = Q.quality_report(checked).withColumn("run_time", F.lit(run_time).cast("timestamp"))
    folders |= store.write_unpublished(spark, out_root, {"quality_report": report})
    store.commit(spark, out_root, folders, run_time)
    return store.read_current(spark, out_root, "quality_report", report.schema)


def snapshot_teams(spark: SparkSession, folder: str, history_root: str, run_time) -> int:
    """Apply one snapshot run to the stored team history and publish it whole.

    The first run starts from the given ``team_history`` table. A rerun with
    the same inputs and ``run_time`` writes identical rows.
    """
    t = Tables(spark, folder)
    current = store.read_current(spark, history_root, "team_history", schemas.TEAM_HISTORY)
    if not store.current_versions(spark, history_root):
        current = t.team_history
    teams = wh.dim_teams(t.silver_matches, t.team_lookup)
    return store.publish(spark, history_root, {"team_history": wh.scd2_snapshot(current, teams, run_time)}, run_time)[
        "team_history"
    ]
