"""What was true when: squads, fixture versions and the state of play after every ball; and how each ground plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.summaries import NOT_LEGAL, composed


def innings_state(balls: DataFrame) -> DataFrame:
    """Score, wickets, run rate and runs still needed after each ball of ``balls`` (the ball facts).

    Both windows are served by one shuffle on match_id, and a match has a few hundred balls.
    """
    target = F.sum(F.when(F.col("innings") == 1, F.col("runs_total"))).over(Window.partitionBy("match_id")) + 1
    so_far = Window.partitionBy("match_id", "innings").orderBy("over_number", "ball_in_over").rowsBetween(Window.unboundedPreceding, 0)
    wicket = F.coalesce(F.col("wicket_kind") != "retired hurt", F.lit(False))
    legal = ~F.coalesce(F.col("extras_type").isin(NOT_LEGAL), F.lit(False))
    states = balls.withColumn("target", target).select(
        "match_id", "innings", "over_number", "ball_in_over", "target",
        F.sum(F.col("runs_total").cast("bigint")).over(so_far).alias("runs"),
        F.count_if(wicket).over(so_far).alias("wickets_lost"),
        F.count_if(legal).over(so_far).alias("legal_balls"),
    )
    needed = F.when((F.col("innings") == 2) & F.col("target").isNotNull(), F.greatest(F.col("target") - F.col("runs"), F.lit(0)))
    return states.withColumn("run_rate", F.try_divide(6.0 * F.col("runs"), "legal_balls")) \
        .withColumn("runs_needed", needed.cast("bigint")).drop("target")


def squad_history(deliveries: DataFrame, matches: DataFrame, lookup: DataFrame) -> DataFrame:
    """Which team each player has played for, from when until when: one row per unbroken stint.

    Balls are reduced to one row per player, match and team before anything is ordered, so a player's
    window holds one row for each match played.
    """
    players = F.array(*[F.struct(F.col(who).alias("name"), F.col(side).alias("side"))
                        for who, side in (("batter", "batting_team"), ("non_striker", "batting_team"), ("bowler", "bowling_team"))])
    seen = deliveries.select("match_id", F.explode(players).alias("p")).select("match_id", "p.*").where("name IS NOT NULL").distinct()
    appearances = seen.join(lookup.select(F.col("team_variant").alias("side"), "team_canonical"), "side") \
        .join(matches.select("match_id", "match_date"), "match_id") \
        .select(composed("name").alias("player_name"), "match_id", "match_date", "team_canonical").distinct()
    in_time = Window.partitionBy("player_name").orderBy("match_date", "match_id", "team_canonical")
    moved = ~F.col("team_canonical").eqNullSafe(F.lag("team_canonical").over(in_time))
    stints = appearances.withColumn("moved", moved.cast("bigint")).withColumn("stint", F.sum("moved").over(in_time)) \
        .groupBy("player_name", "stint", "team_canonical").agg(
            F.min("match_date").alias("valid_from"), F.max("match_date").alias("last_match"), F.count("*").alias("matches"))
    following = F.lead("valid_from").over(Window.partitionBy("player_name").orderBy("stint"))
    return stints.withColumn("valid_to", following).select(
        "player_name", "stint", "team_canonical", "valid_from", "last_match", "valid_to", "matches")


FIXTURE_STATE = ["match_name", "match_type", "status", "venue", "match_date", "series_name", "team_1", "team_2", "is_league"]


def fixture_history(fixtures: DataFrame) -> DataFrame:
    """Every version of each fixture, from when until when; ``fixtures`` are parsed rows with fetched_at.

    Captures are ordered by time, so a late one takes its place. A state that returns is a new version.
    """
    in_time = Window.partitionBy("fixture_id").orderBy("fetched_at", "raw_response_id", "position")
    state = F.struct(*FIXTURE_STATE)
    changed = ~state.eqNullSafe(F.lag(state).over(in_time))
    versions = fixtures.withColumn("changed", changed.cast("bigint")).withColumn("version", F.sum("changed").over(in_time)) \
        .groupBy("fixture_id", "version", *FIXTURE_STATE).agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("sightings"))
    following = F.lead("valid_from").over(Window.partitionBy("fixture_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "fixture_id", "version", *FIXTURE_STATE, "valid_from", "valid_to", "sightings")


def venue_profiles(facts: DataFrame, deliveries: DataFrame, aliases: DataFrame, venues: DataFrame) -> DataFrame:
    """Matches, bat-first wins and first-innings runs per ground, its spellings brought together.

    Matches are summed per raw spelling first, so the alias list meets one row per spelling and no
    ground gathers its matches in one task.
    """
    first = deliveries.where("innings = 1").groupBy("match_id").agg(F.sum("runs_total").alias("runs"))
    spellings = facts.where("venue IS NOT NULL").join(first, "match_id", "left").groupBy("venue").agg(
        F.count("*").alias("matches"), F.count("batting_first_won").alias("labelled"), F.count_if("batting_first_won").alias("won"),
        F.count("runs").alias("innings"), F.sum("runs").alias("runs"))
    grounds = spellings.join(aliases.select(F.col("venue_alias").alias("venue"), "wiki_title"), "venue", "left") \
        .groupBy(F.coalesce("wiki_title", "venue").alias("ground"), F.col("wiki_title").isNotNull().alias("resolved")) \
        .agg(F.count("*").alias("spellings"), *[F.sum(c).alias(c) for c in ("matches", "labelled", "won", "innings", "runs")])
    pages = venues.select(F.col("wiki_title").alias("ground"), F.lit(True).alias("resolved"), "display_title", "latitude", "longitude")
    return grounds.join(pages, ["ground", "resolved"], "left").select(
        "ground", "resolved", "spellings", "matches", F.try_divide("won", "labelled").alias("bat_first_win_rate"),
        F.try_divide("runs", "innings").alias("first_innings_runs"), "display_title", "latitude", "longitude")
