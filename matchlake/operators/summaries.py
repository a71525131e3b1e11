"""Season summaries of players and teams from the ball facts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.operators.warehouse import fact_ball_by_ball

#: Dismissals that count for the bowler.
BOWLER_WICKETS = ["bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"]
#: Extras that do not count against the bowler.
NOT_CONCEDED = ["byes", "legbyes", "penalty"]
NOT_LEGAL = ["wides", "noballs"]


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in Unicode composed form (NFC)."""
    return names.str.normalize("NFC")


def _among(column: str, values: list[str]) -> Column:
    return F.coalesce(F.col(column).isin(values), F.lit(False))


def _sum_if(condition: Column, value: Column | str) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")


def player_season_summary(balls: DataFrame) -> DataFrame:
    """Batting and bowling figures per player and season.

    A ball is counted for each of its three players under the raw spelling first; only these few sums
    are then renamed and brought together, so the names of single balls never leave the JVM.
    """
    players = F.array(*[F.struct(F.col(c).alias("name"), F.lit(c).alias("role")) for c in ("batter", "non_striker", "bowler")])
    roles = balls.withColumn("p", F.explode(players)).where("p.name IS NOT NULL")
    bats, bowls = F.col("p.role") == "batter", F.col("p.role") == "bowler"
    raw = roles.groupBy(F.col("p.name").alias("name"), "season").agg(
        _sum_if(bats, F.col("runs_batter")).alias("runs"),
        F.count_if(bats).alias("balls_faced"),
        F.count_if(bowls & _among("wicket_kind", BOWLER_WICKETS)).alias("wickets"),
        _sum_if(bowls, F.col("runs_total") - F.when(_among("extras_type", NOT_CONCEDED), F.col("runs_extras")).otherwise(0)).alias("runs_conceded"),
        F.count_if(bowls & ~_among("extras_type", NOT_LEGAL)).alias("legal_balls"),
    )
    sums = ["runs", "balls_faced", "wickets", "runs_conceded", "legal_balls"]
    return raw.withColumn("player_name", composed("name")).groupBy("player_name", "season").agg(
        F.count("*").alias("spellings"), *[F.sum(c).alias(c) for c in sums]
    ).select(
        "player_name", "season", "spellings", "runs", "balls_faced",
        F.try_divide(100.0 * F.col("runs"), "balls_faced").alias("strike_rate"),
        "wickets", "runs_conceded", "legal_balls", F.try_divide(6.0 * F.col("runs_conceded"), "legal_balls").alias("economy"),
    )


def team_season_table(matches: DataFrame, deliveries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Matches, wins, no-results and net run rate per season and canonical team.

    All matches of a team count, run figures come from decided ones. Balls are summed per raw spelling and
    season before the lookup, so the joins see a few rows per team.
    """
    names = F.broadcast(lookup.select("team_variant", "team_canonical"))

    def canonical(df: DataFrame, column: str, to: str, how: str = "left") -> DataFrame:
        return df.join(names.select(F.col("team_variant").alias(column), F.col("team_canonical").alias(to)), column, how)

    named = matches.select("season", "team_home", "team_away", "winner")
    for column, to in (("team_home", "home"), ("team_away", "away"), ("winner", "won")):
        named = canonical(named, column, to)
    played = named.withColumn("team", F.explode(F.array_distinct(F.array("home", "away")))).where("team IS NOT NULL") \
        .groupBy("season", "team").agg(
            F.count("*").alias("matches"), F.count_if(F.col("won") == F.col("team")).alias("wins"),
            F.count_if(F.col("winner").isNull()).alias("no_results"))
    sums = fact_ball_by_ball(deliveries, matches).groupBy("season", "batting_team", "bowling_team").agg(
        F.sum("runs_total").alias("runs"), F.count_if(~_among("extras_type", NOT_LEGAL)).alias("balls"))

    def side(column: str, suffix: str) -> DataFrame:
        return canonical(sums, column, "team", "inner").groupBy("season", "team").agg(
            F.sum("runs").alias(f"runs_{suffix}"), F.sum("balls").alias(f"balls_{suffix}"))

    figures = ["runs_for", "balls_for", "runs_against", "balls_against"]
    table = played.join(side("batting_team", "for"), ["season", "team"], "left").join(side("bowling_team", "against"), ["season", "team"], "left")
    rate = F.try_divide(F.col("runs_for").cast("double"), "balls_for") - F.try_divide(F.col("runs_against").cast("double"), "balls_against")
    return table.fillna(0, figures).select(
        "season", "team", "matches", "wins", "no_results", *[F.col(c).cast("bigint").alias(c) for c in figures], (6 * rate).alias("net_run_rate"))
