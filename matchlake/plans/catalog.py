"""Ready-made queries over a folder of stored tables.

Each function takes a session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. They are the
entry points a data team runs from a notebook or a scheduler; the operators
they compose live in :mod:`matchlake.operators`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import explore as ex
from matchlake.operators import features as feat
from matchlake.operators import drift, histories, lineups
from matchlake.operators import metrics as mt
from matchlake.operators import warehouse as wh
from matchlake.functions.jsondoc import with_document
from matchlake.operators import layers
from matchlake.operators import parsing as P
from matchlake.operators import quality as Q
from matchlake.operators import modeling as M
from matchlake.operators import summaries
from matchlake.plans import audits, ingest, training, warehouse, weekly
from matchlake.plans import serving as serving_plans
from matchlake import schemas
from matchlake.sources import archives, lookups, responses, store
from matchlake.streaming import landing as stream
from matchlake.session import materialize, scratch_path
from matchlake.sources.tables import Tables


def _facts(t: Tables) -> DataFrame:
    """The decided-match facts, computed once per query (every feature reads them several times)."""
    return materialize(wh.fact_matches(t.silver_matches, t.team_lookup))


def _feature_query(spark: SparkSession, folder: str, fn, columns: list[str]) -> DataFrame:
    facts = _facts(Tables(spark, folder))
    out = fn(facts, feat.match_probes(facts))
    return out.withColumnRenamed("probe_id", "match_id").select("match_id", *columns)


def fact_matches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.fact_matches(t.silver_matches, t.team_lookup)


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_query(spark, folder, feat.team_form, ["team_home_form_5", "team_away_form_5"])


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_query(
        spark, folder, feat.head_to_head,
        ["h2h_matches_played", "team_home_h2h_wins", "team_home_h2h_win_rate"],
    )


def venue_effects(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_query(
        spark, folder, feat.venue_effects, ["venue_matches_played", "venue_bat_first_win_rate"]
    )


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_query(
        spark, folder, feat.rest_days,
        ["days_since_team_home_last_match", "days_since_team_away_last_match"],
    )


def match_number_in_season(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_query(spark, folder, feat.match_number_in_season, ["match_number_in_season"])


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return feat.chronological_split(_facts(Tables(spark, folder)))


def match_set(spark: SparkSession, folder: str) -> DataFrame:
    return feat.match_set(_facts(Tables(spark, folder)))


def request_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feat.request_features(_facts(t), t.match_requests)


# Evaluation of stored model scores -------------------------------------------------

_PRED_GROUPS = ["model", "split"]


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).match_predictions


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return mt.classification_metrics(_predictions(spark, folder), _PRED_GROUPS, "actual_outcome", "predicted_probability")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return mt.roc_auc(_predictions(spark, folder), _PRED_GROUPS, "actual_outcome", "predicted_probability")


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return mt.approx_roc_auc(_predictions(spark, folder), _PRED_GROUPS, "actual_outcome", "predicted_probability")


def expected_calibration_error(spark: SparkSession, folder: str) -> DataFrame:
    return mt.expected_calibration_error(_predictions(spark, folder), _PRED_GROUPS, "actual_outcome", "predicted_probability")


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    return mt.calibration_bins(_predictions(spark, folder), _PRED_GROUPS, "actual_outcome", "predicted_probability")


def quantile_reliability_curve(spark: SparkSession, folder: str) -> DataFrame:
    return mt.quantile_reliability_curve(_predictions(spark, folder), _PRED_GROUPS, "actual_outcome", "predicted_probability")


def approx_reliability_curve(spark: SparkSession, folder: str) -> DataFrame:
    return mt.approx_reliability_curve(_predictions(spark, folder), _PRED_GROUPS, "actual_outcome", "predicted_probability")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return mt.model_comparison(_predictions(spark, folder), _PRED_GROUPS, "actual_outcome", "predicted_probability")


def match_overview(spark: SparkSession, folder: str) -> DataFrame:
    return ex.match_overview(_facts(Tables(spark, folder)))


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ex.season_summary(_facts(Tables(spark, folder)))


def recent_matches(spark: SparkSession, folder: str) -> DataFrame:
    return ex.recent_matches(_facts(Tables(spark, folder)))


def dim_teams(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.dim_teams(t.silver_matches, t.team_lookup)


def distinct_choices(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ex.distinct_choices(wh.dim_teams(t.silver_matches, t.team_lookup), _facts(t))


def fact_ball_by_ball(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.fact_ball_by_ball(t.silver_deliveries, t.silver_matches)


def dim_players(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_players(Tables(spark, folder).silver_deliveries)


def approx_dim_players(spark: SparkSession, folder: str) -> DataFrame:
    return wh.approx_dim_players(Tables(spark, folder).silver_deliveries)


def holdout_predictions(spark: SparkSession, folder: str, model: str = "boosted_trees") -> DataFrame:
    from matchlake.operators.serving import holdout_predictions as hp

    t = Tables(spark, folder)
    return hp(t.match_predictions, _facts(t), model)


def calibration_dashboard(spark: SparkSession, folder: str, model: str = "boosted_trees") -> DataFrame:
    from matchlake.operators.serving import calibration_dashboard as cd

    return cd(holdout_predictions(spark, folder, model))


# Ingestion --------------------------------------------------------------------------

# Run time stamped on rows by the catalog's queries; jobs take it as an argument.
RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
# Seasons the archive scan keeps by default.
DEFAULT_SEASONS = ("2022", "2023", "2024")


def _bronze(t: Tables) -> DataFrame:
    return archives.match_file_landing(t.match_files, RUN_TIME)


def _valid_bronze(t: Tables) -> DataFrame:
    return ingest.parsed_bronze(_bronze(t)).filter(F.col("reason").isNull())


def match_file_landing(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(Tables(spark, folder))


def json_document_scan(spark: SparkSession, folder: str) -> DataFrame:
    return archives.json_document_scan(Tables(spark, folder).match_files)


def archive_season_scan(spark: SparkSession, folder: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    return archives.archive_season_scan(Tables(spark, folder).match_files, seasons)


def lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.venue_titles_to_fetch(Tables(spark, folder).venue_aliases)


def flatten_matches(spark: SparkSession, folder: str) -> DataFrame:
    return P.flatten_matches(_valid_bronze(Tables(spark, folder)), RUN_TIME)


def flatten_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return P.flatten_deliveries(_valid_bronze(Tables(spark, folder))).select(*P.DELIVERY_COLUMNS)


def match_silver_refresh(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.match_refresh(_bronze(t), t.silver_matches, t.silver_deliveries, RUN_TIME, limit).matches


def replace_children(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.match_refresh(_bronze(t), t.silver_matches, t.silver_deliveries, RUN_TIME).deliveries


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.validate_documents(_bronze(t), t.http_responses).select("kind", "doc_id", "is_valid")


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.ingest_summary(_bronze(t), t.http_responses, t.venue_aliases)


def response_landing(spark: SparkSession, folder: str) -> DataFrame:
    return responses.response_landing(Tables(spark, folder).http_responses)


def latest_response_per_url(spark: SparkSession, folder: str, source: str = "wikipedia") -> DataFrame:
    return responses.latest_response_per_url(Tables(spark, folder).http_responses, source)


def parse_venues(spark: SparkSession, folder: str) -> DataFrame:
    picked = responses.latest_response_per_url(Tables(spark, folder).http_responses, "wikipedia")
    return P.parse_venues(with_document(picked, "response_body"))


def parse_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    pages = ingest.fixture_pages(Tables(spark, folder).http_responses)
    return P.parse_fixtures(pages).select(*P.FIXTURE_COLUMNS, "position")


def latest_fixture_state(spark: SparkSession, folder: str) -> DataFrame:
    pages = ingest.fixture_pages(Tables(spark, folder).http_responses)
    return P.latest_fixture_state(P.parse_fixtures(pages))


def _venues(t: Tables) -> DataFrame:
    return ingest.venue_refresh(t.http_responses, t.venue_aliases, None, RUN_TIME)[0]


def _fixtures(t: Tables) -> DataFrame:
    return ingest.fixture_refresh(t.http_responses, None, RUN_TIME)


def venue_silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _venues(Tables(spark, folder))


def fixture_silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _fixtures(Tables(spark, folder))


def dim_venues(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_venues(_venues(Tables(spark, folder)))


def upcoming_matches(spark: SparkSession, folder: str) -> DataFrame:
    return wh.upcoming_matches(_fixtures(Tables(spark, folder)))


def silver_views(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    views = {
        "silver__matches": t.silver_matches,
        "silver__deliveries": t.silver_deliveries,
        "silver__venues": _venues(t),
        "silver__venue_aliases": t.venue_aliases,
        "silver__fixtures": _fixtures(t),
    }
    return layers.register_silver_views(spark, views)


# Warehouse checks and history ----------------------------------------------------------


def _layers(spark: SparkSession, folder: str, with_features: bool = True) -> dict[str, DataFrame]:
    return warehouse.build_layers(Tables(spark, folder), RUN_TIME, with_features=with_features)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.not_null_instance(_facts(Tables(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unique_instance(_layers(spark, folder, with_features=False))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return Q.relationships_instance(_layers(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.accepted_values_instance(_layers(spark, folder))


def check_accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    return Q.accepted_range_instance(match_set(spark, folder))


def check_temporal_consistency(spark: SparkSession, folder: str) -> DataFrame:
    facts = _facts(Tables(spark, folder))
    return Q.check_temporal_consistency(warehouse.feature_tables(facts, warehouse.stored_features(facts)), facts)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    layers = warehouse.build_layers(Tables(spark, folder), RUN_TIME, persist=True)
    # Three groups of checks read the balls, which are joined with their matches: once, and only what is checked.
    layers["fact_ball_by_ball"] = materialize(layers["fact_ball_by_ball"].select("delivery_id", "match_id", "innings"))
    return Q.quality_report(layers)


def player_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return summaries.player_season_summary(wh.fact_ball_by_ball(t.silver_deliveries, t.silver_matches))


def team_season_table(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return summaries.team_season_table(t.silver_matches, t.silver_deliveries, t.team_lookup)


def innings_state(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return histories.innings_state(wh.fact_ball_by_ball(t.silver_deliveries, t.silver_matches))


def squad_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return histories.squad_history(t.silver_deliveries, t.silver_matches, t.team_lookup)


def lineup_strength(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lineups.lineup_strength(wh.fact_ball_by_ball(t.silver_deliveries, t.silver_matches), _facts(t), t.team_lookup)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the landed match documents (exact repeats once) and of all successful JSON responses."""
    t = Tables(spark, folder)
    files = t.match_files.where(F.col("file_path").endswith(".json")).distinct() \
        .select(F.lit("match").alias("kind"), F.col("raw_text").alias("text"), F.col("landed_at").alias("seen_at"))
    pages = t.http_responses.where((F.col("status_code") == 200) & responses.says_json(F.col("headers"))) \
        .select(F.col("source").alias("kind"), F.col("body").alias("text"), F.col("fetched_at").alias("seen_at"))
    return drift.schema_drift(files.union(pages))


def fixture_history(spark: SparkSession, folder: str) -> DataFrame:
    return histories.fixture_history(P.parse_fixtures(ingest.fixture_pages(Tables(spark, folder).http_responses)))


def venue_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    facts = wh.fact_matches(t.silver_matches, t.team_lookup)
    return histories.venue_profiles(facts, t.silver_deliveries, t.venue_aliases, wh.dim_venues(_venues(t)))


def scd2_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wh.scd2_snapshot(t.team_history, wh.dim_teams(t.silver_matches, t.team_lookup), RUN_TIME)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole build into a new folder and return the match set that it published."""
    root = scratch_path(spark, "warehouse")
    warehouse.build_warehouse(Tables(spark, folder), root, RUN_TIME)
    return spark.read.parquet(*store.current_paths(spark, root, "match_set"))


# Models ------------------------------------------------------------------------------


def _training(spark: SparkSession, folder: str):
    return training.training_rows(materialize(match_set(spark, folder)))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    return rows.select("match_id", "split", "label", "features")


def impute_and_scale(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    scaled, _ = M.impute_and_scale(rows)
    return scaled.select("match_id", "split", "features")


def prior_baseline(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    return training.prior_predictions(rows)


def logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    return training.logistic_predictions(rows)


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    return training.tree_predictions(rows)


GRID_SCHEMA = ("rank int, grid_index int, n_estimators int, max_depth int, learning_rate double, "
               "min_child_weight int, val_brier double")


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    try:
        top, _ = training.search_trees(spark, rows)
    except M.NoTrainingRows:
        return spark.createDataFrame([], GRID_SCHEMA)
    return top


def platt_calibration(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    lr, _ = training.calibrated_predictions(rows, "logistic")
    gbt, _ = training.calibrated_predictions(rows, "boosted_trees")
    return lr.select(F.lit("logistic").alias("model"), "*").unionByName(
        gbt.select(F.lit("boosted_trees").alias("model"), "*")
    )


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    preds, _ = training.calibrated_predictions(rows, "boosted_trees", method="isotonic")
    return preds


def baseline_training_job(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    return training.split_metrics(training.prior_predictions(rows))


def logistic_training_job(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    preds, _ = training.calibrated_predictions(rows, "logistic")
    return training.split_metrics(preds)


def boosted_trees_training_job(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    try:
        _, best = training.search_trees(spark, rows)
    except M.NoTrainingRows:
        best = M.TreeSettings()
        rows = rows.filter(F.lit(False))
    preds, _ = training.calibrated_predictions(rows, "boosted_trees", settings=best)
    return training.split_metrics(preds).select(
        "*",
        F.lit(best.n_estimators).alias("n_estimators"),
        F.lit(best.max_depth).alias("max_depth"),
        F.lit(best.learning_rate).cast("double").alias("learning_rate"),
        F.lit(best.min_child_weight).alias("min_child_weight"),
    )


def calibration_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _training(spark, folder)
    prior = training.prior_predictions(rows).withColumn("model", F.lit("baseline"))
    lr, _ = training.calibrated_predictions(rows, "logistic")
    gbt, _ = training.calibrated_predictions(rows, "boosted_trees", settings=M.TreeSettings())
    preds = prior.unionByName(lr.withColumn("model", F.lit("logistic_regression"))).unionByName(
        gbt.withColumn("model", F.lit("boosted_trees"))
    ).filter(F.col("split") == "holdout")
    cm = mt.classification_metrics(preds, ["model"], "label", "p")
    auc = mt.roc_auc(preds, ["model"], "label", "p")
    ece = mt.expected_calibration_error(preds, ["model"], "label", "p")
    return cm.join(auc, "model", "left").join(ece, "model", "left").select(
        "model", "n_samples", "accuracy", "log_loss", "brier_score", "roc_auc", "ece"
    )


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole scheduled run over the given tables, into a new folder."""
    return weekly.weekly_refresh(spark, folder, scratch_path(spark, "weekly"), RUN_TIME)


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    rows, spec = _training(spark, folder)
    return training.feature_ablation(rows, spec)


def baseline_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    facts = _facts(t)
    return training.baseline_gate(t.match_predictions, facts, materialize(feat.match_set(facts)))


def season_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    metrics, _ = training.walk_forward(spark, match_set(spark, folder))
    return metrics


def _shipped_model(spark: SparkSession, folder: str):
    """The calibrated boosted trees with the shipped settings, fitted on 'train' (None without training rows)."""
    rows, spec = _training(spark, folder)
    try:
        model = M.fit_calibrated(rows.filter(F.col("split") == "train"), "boosted_trees", settings=M.TreeSettings())
    except M.NoTrainingRows:
        return None, spec
    return model, spec


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    model, spec = _shipped_model(spark, folder)
    feats = feat.request_features(_facts(t), t.match_requests)
    requests = t.match_requests if model is not None else t.match_requests.filter(F.lit(False))
    return training.score_requests(feats, requests, model or _NO_MODEL, spec)


def request_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the shipped model, load it again and score the requests with what was loaded."""
    t = Tables(spark, folder)
    model, spec = _shipped_model(spark, folder)
    requests = t.match_requests
    if model is None:
        model, requests = _NO_MODEL, requests.filter(F.lit(False))
    else:
        path = scratch_path(spark, "request-model")
        training.save_model(spark, model, spec, path)
        model, spec = training.load_model(spark, path)
    return training.score_requests(feat.request_features(_facts(t), t.match_requests), requests, model, spec)


def upcoming_fixture_predictions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    model, spec = _shipped_model(spark, folder)
    upcoming = wh.upcoming_matches(_fixtures(t))
    if model is None:
        upcoming = upcoming.filter(F.lit(False))
    return serving_plans.upcoming_fixture_predictions(upcoming, _facts(t), model or _NO_MODEL, spec)


class _NoModel:
    """Stands in for a model when there was nothing to train on; every row is empty anyway."""

    def score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("p", F.lit(None).cast("double"))


_NO_MODEL = _NoModel()


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, spec = _training(spark, folder)
    return serving_plans.vocabulary_coverage(spec, wh.dim_teams(t.silver_matches, t.team_lookup), _facts(t))


def snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    layers = warehouse.build_layers(t, RUN_TIME, persist=True)
    out = scratch_path(spark, "serving-snapshot")
    return serving_plans.export_snapshot(spark, serving_plans.serving_tables(layers, None), out, RUN_TIME)


def dashboard_asset_export(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    layers = warehouse.build_layers(t, RUN_TIME, persist=True)
    out = scratch_path(spark, "serving-snapshot")
    tables = serving_plans.serving_tables(layers, t.match_predictions)
    return serving_plans.export_snapshot(spark, tables, out, RUN_TIME)


# Audits ------------------------------------------------------------------------------

# Default audit date: the first day after the validation window.
AUDIT_DAY = dt.date(2023, 5, 1)


def leakage_audit(spark: SparkSession, folder: str, day: dt.date = AUDIT_DAY) -> DataFrame:
    t = Tables(spark, folder)
    return audits.leakage_audit(t.silver_matches, t.team_lookup, day)


def serving_parity_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.serving_parity_check(_facts(Tables(spark, folder)))


def corrected_match_set(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    refreshed = ingest.match_refresh(_bronze(t), t.silver_matches, t.silver_deliveries, RUN_TIME).matches
    before, after = _facts(t), materialize(wh.fact_matches(refreshed, t.team_lookup))
    return feat.updated_match_set(materialize(feat.match_set(before)), before, after)


# Streams (run until every available file is processed) -----------------------------------


def match_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "match-landing-stream")
    stream.run_to_end(stream.start_match_landing(spark, folder, f"{root}/state", f"{root}/checkpoint"))
    bronze = store.read_current(spark, f"{root}/state", "bronze_matches", stream.BRONZE_STATE)
    return bronze.select("match_id", "source_url", "raw_content", "ingested_at")


def response_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "response-landing-stream")
    stream.run_to_end(stream.start_response_landing(spark, folder, f"{root}/log", f"{root}/checkpoint"))
    return spark.read.schema(schemas.RESPONSE_LOG).parquet(f"{root}/log").select(*responses.LOG_COLUMNS)


def fixture_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "fixture-state-stream")
    stream.run_to_end(stream.start_fixture_state(spark, folder, f"{root}/state", f"{root}/checkpoint"))
    state = store.read_current(spark, f"{root}/state", "fixtures", stream.FIXTURE_STATE)
    return state.select(*P.FIXTURE_COLUMNS)
