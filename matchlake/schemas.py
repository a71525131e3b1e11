"""Declared schemas of every stored table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
I16 = T.ShortType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


OFFICIALS = _fields(
    ("umpires", T.ArrayType(S)),
    ("tv_umpires", T.ArrayType(S)),
    ("reserve_umpires", T.ArrayType(S)),
    ("match_referees", T.ArrayType(S)),
)

MATCH_FILES = _fields(("file_path", S), ("raw_text", S), ("landed_at", TS))

HTTP_RESPONSES = _fields(
    ("response_id", T.LongType()),
    ("source", S),
    ("url", S),
    ("status_code", T.IntegerType()),
    ("headers", T.MapType(S, S)),
    ("body", S),
    ("fetched_at", TS),
)

SILVER_MATCHES = _fields(
    ("match_id", S),
    ("season", S),
    ("match_date", T.DateType()),
    ("venue", S),
    ("city", S),
    ("team_home", S),
    ("team_away", S),
    ("toss_winner", S),
    ("toss_decision", S),
    ("winner", S),
    ("win_margin_type", S),
    ("win_margin", T.IntegerType()),
    ("method", S),
    ("player_of_match", S),
    ("officials", OFFICIALS),
    ("raw_ingested_at", TS),
    ("parsed_at", TS),
)

SILVER_DELIVERIES = _fields(
    ("match_id", S),
    ("innings", I16),
    ("over_number", I16),
    ("ball_in_over", I16),
    ("batting_team", S),
    ("bowling_team", S),
    ("batter", S),
    ("non_striker", S),
    ("bowler", S),
    ("runs_batter", I16),
    ("runs_extras", I16),
    ("runs_total", I16),
    ("extras_type", S),
    ("wicket_kind", S),
    ("player_out", S),
)

TEAM_LOOKUP = _fields(("team_variant", S), ("team_canonical", S), ("team_short_name", S))

VENUE_ALIASES = _fields(("venue_alias", S), ("wiki_title", S))

TEAM_HISTORY = _fields(
    ("team_canonical", S),
    ("team_short_name", S),
    ("dbt_scd_id", S),
    ("dbt_updated_at", TS),
    ("dbt_valid_from", TS),
    ("dbt_valid_to", TS),
)

MATCH_REQUESTS = _fields(
    ("request_id", T.LongType()),
    ("target_date", T.DateType()),
    ("team_home", S),
    ("team_away", S),
    ("venue", S),
)

MATCH_PREDICTIONS = _fields(
    ("match_id", S),
    ("model", S),
    ("split", S),
    ("actual_outcome", T.IntegerType()),
    ("predicted_probability", T.DoubleType()),
)

BRONZE_MATCHES = _fields(
    ("match_id", S), ("source_url", S), ("raw_content", S), ("ingested_at", TS)
)

SILVER_VENUES = _fields(
    ("wiki_title", S),
    ("display_title", S),
    ("description", S),
    ("extract", S),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("wikipedia_url", S),
    ("content_sha256", S),
    ("raw_response_id", T.LongType()),
    ("parsed_at", TS),
)

SILVER_FIXTURES = _fields(
    ("fixture_id", S),
    ("match_name", S),
    ("match_type", S),
    ("status", S),
    ("venue", S),
    ("match_date", TS),
    ("series_name", S),
    ("team_1", S),
    ("team_2", S),
    ("is_league", T.BooleanType()),
    ("raw_response_id", T.LongType()),
    ("parsed_at", TS),
)

RESPONSE_LOG = _fields(
    ("response_id", T.LongType()),
    ("source", S),
    ("url", S),
    ("log_url", S),
    ("status_code", T.IntegerType()),
    ("response_body", S),
    ("response_text", S),
    ("content_sha256", S),
    ("headers", T.MapType(S, S)),
    ("fetched_at", TS),
)

INPUT_TABLES = {
    "match_files": MATCH_FILES,
    "http_responses": HTTP_RESPONSES,
    "silver_matches": SILVER_MATCHES,
    "silver_deliveries": SILVER_DELIVERIES,
    "team_lookup": TEAM_LOOKUP,
    "venue_aliases": VENUE_ALIASES,
    "team_history": TEAM_HISTORY,
    "match_requests": MATCH_REQUESTS,
    "match_predictions": MATCH_PREDICTIONS,
}

# The ten model features, in model-input order.
FEATURE_COLUMNS = [
    "team_home_form_5",
    "team_away_form_5",
    "h2h_matches_played",
    "team_home_h2h_wins",
    "team_home_h2h_win_rate",
    "venue_matches_played",
    "venue_bat_first_win_rate",
    "days_since_team_home_last_match",
    "days_since_team_away_last_match",
    "match_number_in_season",
]
