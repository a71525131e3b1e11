"""Histories and ground profiles on small tables made up for the tests."""

import datetime as dt

from matchlake.operators import histories as H

BALLS = ("match_id string, innings smallint, over_number smallint, ball_in_over smallint, batting_team string, "
         "bowling_team string, batter string, non_striker string, bowler string, runs_total smallint, "
         "extras_type string, wicket_kind string")


def ball(match, innings, over, at, runs=0, extras=None, wicket=None, sides=("Reds", "Blues"), players=("Ann", "Bea", "Cat")):
    return (match, innings, over, at, *sides, *players, runs, extras, wicket)


def day(n):
    return dt.date(2024, 1, n)


def test_innings_state(spark):
    balls = spark.createDataFrame([
        ball("m", 1, 0, 1, 4), ball("m", 1, 0, 2, 1, "wides"), ball("m", 1, 1, 1, 2, None, "bowled"),
        ball("m", 2, 0, 2, 6), ball("m", 2, 0, 1, 1, "noballs", "retired hurt"), ball("m", 2, 0, 3, 6, "byes", "run out"),
        ball("only second", 2, 0, 1, 3), ball("m", 3, 0, 1, 5),
    ], BALLS)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in H.innings_state(balls).collect()}
    assert found == {
        ("m", 1, 0, 1): (4, 0, 1, 24.0, None), ("m", 1, 0, 2): (5, 0, 1, 30.0, None), ("m", 1, 1, 1): (7, 1, 2, 21.0, None),
        ("m", 2, 0, 1): (1, 0, 0, None, 7), ("m", 2, 0, 2): (7, 0, 1, 42.0, 1), ("m", 2, 0, 3): (13, 1, 2, 39.0, 0),
        ("only second", 2, 0, 1): (3, 0, 1, 18.0, None), ("m", 3, 0, 1): (5, 0, 1, 30.0, None),
    }


def test_squad_history(spark):
    lookup = spark.createDataFrame([("Reds", "Red"), ("REDS", "Red"), ("Blues", "Blue")], "team_variant string, team_canonical string")
    sides = {"a": ("Reds", "Blues"), "b": ("REDS", "Blues"), "c": ("Blues", "Reds"), "d": ("Reds", "Nobody")}
    # The same name in composed and decomposed form.
    names = {"a": "Zoë", "b": "Zoë", "c": "Zoë", "d": "Zoë"}
    balls = spark.createDataFrame([ball(m, 1, 0, k, sides=sides[m], players=(names[m], None, "Cat")) for m in "abcd" for k in (1, 2)], BALLS)
    matches = spark.createDataFrame([(m, day(n)) for n, m in enumerate("abcd", 1)], "match_id string, match_date date")
    found = sorted(tuple(r) for r in H.squad_history(balls, matches, lookup).collect())
    assert found == [
        ("Cat", 1, "Blue", day(1), day(2), day(3), 2), ("Cat", 2, "Red", day(3), day(3), None, 1),
        ("Zoë", 1, "Red", day(1), day(2), day(3), 2), ("Zoë", 2, "Blue", day(3), day(3), day(4), 1),
        ("Zoë", 3, "Red", day(4), day(4), None, 1),
    ]


def test_fixture_history(spark):
    def seen(hour, response, status, position=0):
        return ("f", "A vs B", "t20", status, None, None, "S", "A", "B", True, response, position, dt.datetime(2024, 1, 1, hour))

    rows = [seen(1, 1, None), seen(2, 2, None), seen(5, 3, "live"), seen(3, 9, "toss"), seen(6, 4, None), seen(6, 5, "over")]
    fixtures = spark.createDataFrame(rows, "fixture_id string, match_name string, match_type string, status string, venue string, "
                                     "match_date timestamp, series_name string, team_1 string, team_2 string, is_league boolean, "
                                     "raw_response_id long, position int, fetched_at timestamp")
    found = H.fixture_history(fixtures).orderBy("version").collect()
    hours = [(r.version, r.status, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.sightings) for r in found]
    assert hours == [(1, None, 1, 3, 2), (2, "toss", 3, 5, 1), (3, "live", 5, 6, 1), (4, None, 6, 6, 1), (5, "over", 6, None, 1)]


def test_venue_profiles(spark):
    facts = spark.createDataFrame([
        ("a", "Park", True), ("b", "The Park", False), ("c", "The Park", None), ("d", "Town_Park", True), ("e", None, True),
    ], "match_id string, venue string, batting_first_won boolean")
    balls = spark.createDataFrame([ball("a", 1, 0, 1, 6), ball("a", 1, 0, 2, 4), ball("a", 2, 0, 1, 1), ball("b", 1, 0, 1, 3)], BALLS)
    aliases = spark.createDataFrame([("Park", "Town_Park"), ("The Park", "Town_Park")], "venue_alias string, wiki_title string")
    venues = spark.createDataFrame([("Town_Park", "Town Park", 1.5, 2.5)],
                                   "wiki_title string, display_title string, latitude double, longitude double")
    found = sorted(tuple(r) for r in H.venue_profiles(facts, balls, aliases, venues).collect())
    assert found == [("Town_Park", False, 1, 1, 1.0, None, None, None, None),
                     ("Town_Park", True, 2, 3, 0.5, 6.5, "Town Park", 1.5, 2.5)]
