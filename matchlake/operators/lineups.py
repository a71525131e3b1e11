"""Features of the players that each side is likely to field, from matches before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.asof import prior_state
from matchlake.operators.summaries import composed
from matchlake.session import materialize


def appearances(balls: DataFrame, facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per match, player and canonical team, with the day and whether the team won.

    Balls are reduced to distinct raw names first, so names are composed once for each player and match.
    """
    players = F.array(*[F.struct(F.col(who).alias("name"), F.col(side).alias("team_variant"))
                        for who, side in (("batter", "batting_team"), ("non_striker", "batting_team"), ("bowler", "bowling_team"))])
    seen = balls.select("match_id", F.explode(players).alias("p")).select("match_id", "p.*").where("name IS NOT NULL").distinct()
    return seen.join(lookup.select("team_variant", F.col("team_canonical").alias("team")), "team_variant") \
        .join(facts.select("match_id", F.col("match_date").alias("day"), "winner"), "match_id") \
        .select("match_id", "day", composed("name").alias("player"), "team",
                F.coalesce(F.col("team") == F.col("winner"), F.lit(False)).cast("int").alias("won")).distinct()


def lineup_strength(balls: DataFrame, facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Size, win rate and rest of each side's last lineup, known before each match of ``facts``.

    A side's lineup is the players of its latest match on an earlier day. Each player counts with the share
    of earlier appearances won, for any team, and the days since the latest one. A side without a
    lineup has size 0 and no rates. Histories hold one row per team or player and day, so no window
    grows beyond the calendar.
    """
    played = materialize(appearances(balls, facts, lookup))
    sides = facts.select(F.explode(F.array("team_home", "team_away")).alias("team"), F.col("match_date").alias("day")) \
        .where("team IS NOT NULL").distinct()
    last = prior_state(played.groupBy("team", "day").agg(F.max("match_id").alias("match_id")), sides, ["team"], [], ["match_id"])
    lineups = materialize(last.join(played.select("match_id", "team", "player"), ["match_id", "team"]).select("team", "day", "player"))
    records = played.groupBy("player", "day").agg(F.count("*").alias("n"), F.sum("won").alias("won")).withColumn("last_day", F.col("day"))
    known = prior_state(records, lineups, ["player"], ["n", "won"], ["last_day"])
    strength = lineups.join(known, ["player", "day"]).groupBy("team", "day").agg(
        F.count("*").alias("lineup_size"), F.avg(F.col("won") / F.col("n")).alias("player_win_rate"),
        F.avg(F.datediff("day", "last_day")).alias("player_rest_days"))
    out, columns = facts.select("match_id", F.col("match_date").alias("day"), "team_home", "team_away"), []
    for side in ("home", "away"):
        own = strength.select(F.col("team").alias(f"team_{side}"), "day", *[
            F.col(c).alias(f"{side}_{c}") for c in ("lineup_size", "player_win_rate", "player_rest_days")])
        out = out.join(own, [f"team_{side}", "day"], "left")
        columns += own.columns[2:]
    return out.fillna(0, ["home_lineup_size", "away_lineup_size"]).select("match_id", *columns)
