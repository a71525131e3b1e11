"""Lineup features on a small table made up for the tests."""

import datetime as dt

import pytest

from matchlake.operators.lineups import lineup_strength


def test_lineup_strength(spark):
    def day(n):
        return dt.date(2024, 1, n)

    facts = spark.createDataFrame([
        ("a", day(1), "Red", "Blue", "Red"), ("b", day(3), "Blue", "Red", "Blue"), ("c", day(3), "Red", None, "Red"),
        ("d", day(7), "Red", "Blue", "Red"), ("e", day(9), "Green", "Blue", "Blue"),
    ], "match_id string, match_date date, team_home string, team_away string, winner string")
    lookup = spark.createDataFrame([("Reds", "Red"), ("Blues", "Blue")], "team_variant string, team_canonical string")
    # Ann and Zo\u00eb (in composed and decomposed form) are Red in a; Ann has moved to Blue by b.
    balls = spark.createDataFrame([
        ("a", "Reds", "Blues", "Ann", "Zo\u00eb", "Cat"), ("a", "Reds", "Blues", "Zoe\u0308", "Ann", "Cat"),
        ("b", "Blues", "Reds", "Ann", None, "Dee"), ("c", "Reds", "Nobody", "Zoe\u0308", None, "Eve"),
    ], "match_id string, batting_team string, bowling_team string, batter string, non_striker string, bowler string")
    found = {r.match_id: tuple(r)[1:] for r in lineup_strength(balls, facts, lookup).collect()}
    assert found == {
        "a": (0, None, None, 0, None, None),
        "b": (1, 0.0, 2.0, 2, 1.0, 2.0),
        "c": (2, 1.0, 2.0, 0, None, None),
        "d": (1, 1.0, 4.0, 1, 1.0, 4.0),
        "e": (0, None, None, 1, pytest.approx(1.0), 6.0),
    }
