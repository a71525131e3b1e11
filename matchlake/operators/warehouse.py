"""Gold star schema: facts, dimensions, upcoming fixtures and the team history.

Lookup joins go through the planner: the team lookup is a small file, so the
size estimate puts it under the broadcast threshold, and adaptive execution
falls back to a sort-merge join if a lookup ever grows past it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_MATCH_COLUMNS = [
    "match_id", "season", "match_date", "venue", "city", "team_home", "team_away",
    "toss_winner", "toss_decision", "winner", "win_margin_type", "win_margin", "method",
    "batting_first", "batting_first_won",
]


def canonical_names(df: DataFrame, team_lookup: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each raw team spelling in ``columns`` by its canonical name (NULL if unmapped)."""
    lookup = team_lookup.select("team_variant", "team_canonical").dropDuplicates(["team_variant"])
    for c in columns:
        lk = lookup.select(
            F.col("team_variant").alias(f"__v_{c}"), F.col("team_canonical").alias(f"__c_{c}")
        )
        df = (
            df.join(lk, F.col(c) == F.col(f"__v_{c}"), "left")
            .withColumn(c, F.col(f"__c_{c}"))
            .drop(f"__v_{c}", f"__c_{c}")
        )
    return df


def batting_first(team_home: Column, team_away: Column, toss_winner: Column, decision: Column) -> Column:
    """The side batting first: the toss winner if they chose to bat, else the other side.

    A NULL comparison falls through to the last branch, so a missing toss
    winner with a decision other than 'bat' gives the home side.
    """
    return (
        F.when(decision == "bat", toss_winner)
        .when(toss_winner == team_home, team_away)
        .otherwise(team_home)
    )


def fact_matches(silver_matches: DataFrame, team_lookup: DataFrame) -> DataFrame:
    """Decided matches with canonical names, the side that batted first and whether it won.

    The decided-match filter reads the raw winner, so an unmapped winner keeps
    its match with a NULL winner and a NULL label; the checks report it.
    """
    decided = silver_matches.filter(F.col("winner").isNotNull()).select(
        *[c for c in FACT_MATCH_COLUMNS if c not in ("batting_first", "batting_first_won")]
    )
    mapped = canonical_names(decided, team_lookup, ["team_home", "team_away", "toss_winner", "winner"])
    bf = batting_first(F.col("team_home"), F.col("team_away"), F.col("toss_winner"), F.col("toss_decision"))
    return mapped.withColumn("batting_first", bf).withColumn(
        "batting_first_won", F.col("batting_first") == F.col("winner")
    ).select(*FACT_MATCH_COLUMNS)


def delivery_key(match_id: Column, innings: Column, over_number: Column, ball: Column) -> Column:
    """Surrogate key of a ball: lower-case hex MD5 of 'match-innings-over-ball'."""
    return F.md5(F.concat_ws("-", match_id, innings.cast("string"), over_number.cast("string"), ball.cast("string")))


BALL_FACT_COLUMNS = [
    "delivery_id", "match_id", "season", "match_date", "venue", "innings", "over_number",
    "ball_in_over", "batting_team", "bowling_team", "batter", "non_striker", "bowler",
    "runs_batter", "runs_extras", "runs_total", "extras_type", "wicket_kind", "player_out",
]


def fact_ball_by_ball(silver_deliveries: DataFrame, silver_matches: DataFrame) -> DataFrame:
    """Balls of decided matches with season, date, raw venue and a surrogate key.

    The ball table is the largest input; the match side is the decided-match
    projection, one row per match, so the join shuffles balls by match_id
    once (or broadcasts the matches when the planner finds them small).
    """
    decided = silver_matches.filter(F.col("winner").isNotNull()).select(
        "match_id", "season", "match_date", "venue"
    )
    balls = silver_deliveries.join(decided, "match_id", "inner")
    key = delivery_key(F.col("match_id"), F.col("innings"), F.col("over_number"), F.col("ball_in_over"))
    return balls.withColumn("delivery_id", key).select(*BALL_FACT_COLUMNS)


def dim_teams(silver_matches: DataFrame, team_lookup: DataFrame) -> DataFrame:
    """Canonical and short name of every team seen at home or away; unmapped spellings drop out."""
    spellings = (
        silver_matches.select(F.col("team_home").alias("spelling"))
        .union(silver_matches.select(F.col("team_away").alias("spelling")))
        .distinct()
    )
    return (
        spellings.join(team_lookup, spellings.spelling == team_lookup.team_variant, "inner")
        .select("team_canonical", "team_short_name")
        .distinct()
    )


def dim_venues(silver_venues: DataFrame) -> DataFrame:
    """The venue dimension: six descriptive columns per parsed venue page."""
    return silver_venues.select(
        "wiki_title", "display_title", "description", "latitude", "longitude", "wikipedia_url"
    )


def _player_roles(silver_deliveries: DataFrame) -> DataFrame:
    """One row per (ball, role) with the player's name; non-strikers count as batting."""
    return silver_deliveries.select(
        "match_id",
        F.explode(
            F.array(
                F.struct(F.col("batter").alias("player_name"), F.lit("batter").alias("role")),
                F.struct(F.col("non_striker").alias("player_name"), F.lit("non_striker").alias("role")),
                F.struct(F.col("bowler").alias("player_name"), F.lit("bowler").alias("role")),
            )
        ).alias("r"),
    ).select("match_id", "r.player_name", "r.role").filter(F.col("player_name").isNotNull())


def dim_players(silver_deliveries: DataFrame) -> DataFrame:
    """Per player in any role: matches batted and bowled, balls faced and bowled, over all balls.

    Two aggregations, both map-side combined: first to one row per
    (player, match) with that match's ball counts per role, then to one row
    per player. No distinct-count state is held per player, so a player who
    appears in a third of all balls costs one row per match after the
    first combine.
    """
    return _player_counts(_player_roles(silver_deliveries))


def _player_counts(roles: DataFrame) -> DataFrame:
    per_match = roles.groupBy("player_name", "match_id").agg(
        F.count_if(F.col("role") == "batter").alias("faced"),
        F.count_if(F.col("role") != "bowler").alias("bat_rows"),
        F.count_if(F.col("role") == "bowler").alias("bowled"),
    )
    return per_match.groupBy("player_name").agg(
        F.count_if(F.col("bat_rows") > 0).alias("matches_batted"),
        F.count_if(F.col("bowled") > 0).alias("matches_bowled"),
        F.sum("faced").cast("bigint").alias("balls_faced"),
        F.sum("bowled").cast("bigint").alias("balls_bowled"),
    )


def approx_dim_players(silver_deliveries: DataFrame, log_entries: int = 14) -> DataFrame:
    """dim_players with distinct matches counted by theta sketches.

    A sketch keeps up to ``2 ** log_entries`` match ids: it is exact below that and within about one
    percent above. Sketches are merged map-side, so the players with the most balls never gather their
    match ids in one task. Ball counts are exact.
    """
    bowls = F.col("role") == "bowler"

    def matches(condition: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.when(condition, F.col("match_id")), log_entries)).cast("bigint")

    return _player_roles(silver_deliveries).groupBy("player_name").agg(
        matches(~bowls).alias("matches_batted"),
        matches(bowls).alias("matches_bowled"),
        F.count_if(F.col("role") == "batter").cast("bigint").alias("balls_faced"),
        F.count_if(bowls).cast("bigint").alias("balls_bowled"),
    )


UPCOMING_COLUMNS = [
    "fixture_id", "match_name", "match_date", "team_1", "team_2", "venue", "status", "series_name",
]


def upcoming_matches(fixtures: DataFrame) -> DataFrame:
    """League fixtures whose status is missing or does not say 'won by' in any case.

    There is no date test, so tied, abandoned and no-result fixtures stay in.
    """
    undecided = F.col("status").isNull() | ~F.lower(F.col("status")).contains("won by")
    return fixtures.filter(F.col("is_league") & undecided).select(*UPCOMING_COLUMNS)


SNAPSHOT_COLUMNS = [
    "team_canonical", "team_short_name", "dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to",
]


def scd2_snapshot(history: DataFrame, current: DataFrame, run_time) -> DataFrame:
    """Type 2 history after one run: a changed short name closes the open version and opens a new one.

    ``current`` has one row per ``team_canonical`` with its ``team_short_name``.
    Closed versions never change; open versions of keys absent from
    ``current`` stay open; a new version's id is a hash of key and run time,
    so a rerun with the same inputs and ``run_time`` changes nothing.
    """
    run_ts = F.lit(run_time).cast("timestamp")
    history = history.select(*SNAPSHOT_COLUMNS)
    is_open = F.col("dbt_valid_to").isNull()
    # One current short name per key; should a key carry two, the larger is taken.
    cur = current.groupBy(F.col("team_canonical").alias("__key")).agg(F.max("team_short_name").alias("__short"))
    closed = history.filter(~is_open)
    open_rows = history.filter(is_open).join(cur, F.col("team_canonical") == F.col("__key"), "left")
    changed = F.col("__key").isNotNull() & ~F.col("team_short_name").eqNullSafe(F.col("__short"))
    kept_open = open_rows.select(
        *[c for c in SNAPSHOT_COLUMNS if c != "dbt_valid_to"],
        F.when(changed, run_ts).otherwise(F.col("dbt_valid_to")).alias("dbt_valid_to"),
    )
    has_open = history.filter(is_open).select(F.col("team_canonical").alias("__open_key")).distinct()
    reopened = open_rows.filter(changed).select(F.col("__key"), F.col("__short"))
    brand_new = cur.join(has_open, F.col("__key") == F.col("__open_key"), "left_anti")
    new_versions = reopened.unionByName(brand_new).select(
        F.col("__key").alias("team_canonical"),
        F.col("__short").alias("team_short_name"),
        F.md5(F.concat_ws("|", F.col("__key"), F.date_format(
            F.to_utc_timestamp(run_ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS"))).alias("dbt_scd_id"),
        run_ts.alias("dbt_updated_at"),
        run_ts.alias("dbt_valid_from"),
        F.lit(None).cast("timestamp").alias("dbt_valid_to"),
    )
    return closed.unionByName(kept_open.select(*SNAPSHOT_COLUMNS)).unionByName(new_versions)
