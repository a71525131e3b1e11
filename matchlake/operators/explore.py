"""Exploration views over the decided matches: headline numbers, per-season
summary, the most recent matches and the choice lists for requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_COLUMNS = [
    "match_id", "season", "match_date", "venue", "city", "team_home", "team_away", "toss_winner",
    "toss_decision", "batting_first", "winner", "batting_first_won", "win_margin_type", "win_margin",
]


def _bat_first_pct() -> F.Column:
    labelled = F.count("batting_first_won")
    return F.when(labelled > 0, F.lit(100.0) * (F.count_if(F.col("batting_first_won")) / labelled))


def match_overview(facts: DataFrame) -> DataFrame:
    """One row: decided matches, distinct seasons, bat-first win percentage (not rounded)."""
    return facts.agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("season").alias("seasons"),
        _bat_first_pct().cast("double").alias("bat_first_win_pct"),
    )


def season_summary(facts: DataFrame) -> DataFrame:
    """Per season: matches, labelled matches, bat-first win percentage to one decimal (half to even)."""
    per = facts.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("batting_first_won").alias("labelled"),
        F.count_if(F.col("batting_first_won")).alias("__won"),
    )
    pct = F.lit(100.0) * (F.col("__won").cast("double") / F.col("labelled"))
    rounded = F.bround(pct * F.lit(10.0), 0) / F.lit(10.0)
    return per.select(
        "season", "matches", "labelled",
        F.when(F.col("labelled") > 0, rounded).cast("double").alias("bat_first_win_rate"),
    )


def recent_matches(facts: DataFrame, n: int = 20) -> DataFrame:
    """The latest ``n`` decided matches (by date, then id), numbered from the oldest.

    A top-k: each task keeps its own ``n`` newest rows and only those reach
    the final merge.
    """
    latest = facts.orderBy(F.col("match_date").desc(), F.col("match_id").desc()).limit(n)
    w = Window.orderBy(F.col("match_date"), F.col("match_id"))
    return latest.select(F.row_number().over(w).cast("int").alias("position"), *RECENT_COLUMNS)


def distinct_choices(teams: DataFrame, facts: DataFrame) -> DataFrame:
    """Choice lists: distinct canonical teams and distinct non-NULL raw venues."""
    t = teams.select(F.lit("team").alias("kind"), F.col("team_canonical").alias("value")).distinct()
    v = facts.filter(F.col("venue").isNotNull()).select(F.lit("venue").alias("kind"), F.col("venue").alias("value")).distinct()
    return t.unionByName(v)
