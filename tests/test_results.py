"""Results row by row on small tables that are made up for the tests, and of whole jobs on the smallest stored tables."""

import datetime as dt
import hashlib

import pytest

from matchlake import schemas
from matchlake.operators import quality
from matchlake.operators import warehouse as wh
from matchlake.plans import catalog, training, warehouse
from matchlake.sources import store
from table_helpers import sf_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.createDataFrame([(1, "a", 0.5), (1, "b", 1.5), (2, None, None), (None, "b", -1.0), (None, "b", 1.0), (3, "c", 0.0)], "k int, v string, x double")


def test_generic_checks(spark, keyed):
    assert rows(quality.check_unique(keyed, ["k"])) == [(1, 2)]
    assert rows(quality.check_unique(keyed, ["v"])) == [("b", 3)]
    assert rows(quality.check_unique(keyed, ["k", "v"])) == []
    parents = spark.createDataFrame([(1,), (1,), (None,), (7,)], "id int")
    assert rows(quality.check_relationships(keyed, "k", parents, "id")) == [(2, None, None), (3, "c", 0.0)]
    assert {r.x for r in quality.check_accepted_range(keyed, "x", 0, 1).collect()} == {1.5, -1.0}
    assert {r.v for r in quality.check_accepted_values(keyed, "v", ["a", "b"]).collect()} == {"c"}
    assert rows(quality.check_not_null(keyed, "v")) == [(2, None, None)]


def test_temporal_check_and_report(spark, keyed):
    day = dt.date(2024, 5, 1)
    facts = spark.createDataFrame([("1", day), ("2", day)], "match_id string, match_date date")
    moved = spark.createDataFrame([("1", day), ("2", day + dt.timedelta(days=1)), ("9", day)], "match_id string, match_date date")
    features = {"team_form": facts, "temporal": moved}
    found = quality.check_temporal_consistency(features, facts).collect()
    assert [(r.match_id, r.feature_table) for r in found] == [("2", "temporal")]
    suite = [quality.Check("unique", "t", "k"), quality.Check("not_null", "t", "v"), quality.Check("accepted_range", "t", "x", {"min_value": 0, "max_value": 1}),
             quality.Check("accepted_values", "t", "v", {"values": ["a", "b", "c"]}), quality.Check("relationships", "t", "k", {"to": "p", "field": "id"}),
             quality.Check("temporal_consistency", "features", name="dates")]
    report = quality.quality_report({"t": keyed, "p": spark.createDataFrame([(1,), (2,)], "id int"), "fact_matches": facts, "__features": features}, suite)
    assert [(r.check_name, r.failures, r.passed) for r in report.collect()] == [
        ("unique_t_k", 1, False), ("not_null_t_v", 1, False), ("accepted_range_t_x", 2, False), ("accepted_values_t_v", 0, True),
        ("relationships_t_k", 1, False), ("dates", 1, False)]


def test_upcoming_matches_and_venues(spark):
    fixtures = spark.createDataFrame(
        [(str(i), "m", None, "A", "B", "v", status, "s", league) for i, (status, league) in enumerate(
            [(None, True), ("A WON BY 3 runs", True), ("Match tied", True), ("Not started", False), ("won", True)])],
        "fixture_id string, match_name string, match_date date, team_1 string, team_2 string, venue string, status string, series_name string, is_league boolean")
    got = wh.upcoming_matches(fixtures)
    assert sorted(r.fixture_id for r in got.collect()) == ["0", "2", "4"] and got.columns == wh.UPCOMING_COLUMNS
    venues = spark.createDataFrame([("A_Park", "A Park", None, 1.5, None, "u", "extra")],
                                   "wiki_title string, display_title string, description string, latitude double, longitude double, wikipedia_url string, more string")
    assert rows(wh.dim_venues(venues)) == [("A_Park", "A Park", None, 1.5, None, "u")]


def test_replaced_children(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", 1)], "k string, ball int")
    parents, new = spark.createDataFrame([("a",), ("b",), ("d",)], "k string"), spark.createDataFrame([("a", 9), ("d", 1)], "k string, ball int")
    assert rows(store.replace_children(stored, parents, new, "k")) == [("a", 9), ("c", 1), ("d", 1)]


def test_previous_season_rates(spark):
    d = dt.date
    facts = spark.createDataFrame([("1", "2020/21", d(2021, 1, 1), "A", "B", "A"), ("2", "2020", d(2020, 5, 1), "B", "A", "B"), ("3", "2021", d(2021, 5, 1), "A", "B", "A")],
                                  "match_id string, season string, match_date date, team_home string, team_away string, winner string")
    asked = spark.createDataFrame([("x", "2021", d(2021, 6, 1), "first", "A"), ("x", "2021", d(2021, 6, 1), "second", None),
                                   ("y", "2021", d(2020, 12, 1), "first", "A"), ("z", "2019", d(2021, 1, 1), "first", "A")],
                                  "match_id string, season string, match_date date, side string, team string")
    assert rows(training.previous_season_rates(facts, asked)) == [("x", "first", 0.5), ("x", "second", 0.0), ("y", "first", 0.0), ("z", "first", 0.0)]


def test_ablation_counts_inputs_and_compares_with_all(spark):
    found = {r.left_out: r for r in catalog.feature_ablation(spark, sf_dir("sf0.01")).collect()}
    everything = found["none"]
    assert everything.brier_change == 0 and found["form"].n_inputs == everything.n_inputs - 2 and found["categories"].n_inputs == 10
    assert all(r.brier_change == pytest.approx(r.val_brier - everything.val_brier) for r in found.values())


def test_uniqueness_check_finds_repeated_balls_without_features(spark, tmp_path, monkeypatch):
    """Feature tables have no column that is checked, so they aren't computed."""
    rows = {
        "silver_matches": [{"match_id": m, "season": "2024", "match_date": dt.date(2024, 5, 1), "winner": w} for m, w in (("m1", "A"), ("m2", None))],
        "silver_deliveries": [{"match_id": m, "innings": 1, "over_number": 0, "ball_in_over": b} for m, b in (("m1", 1), ("m1", 1), ("m1", 2), ("m2", 3), ("m2", 3))],
    }
    for name, schema in schemas.INPUT_TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(warehouse, "stored_features", None)
    assert sorted(tuple(r) for r in catalog.check_unique(spark, str(tmp_path)).collect()) == [
        ("fact_ball_by_ball", "delivery_id", hashlib.md5(b"m1-1-0-1").hexdigest(), 2),
        ("silver_deliveries", "primary_key", "m1|1|0|1", 2),
        ("silver_deliveries", "primary_key", "m2|1|0|3", 2),
    ]


def test_relationship_checks_look_up_each_key_once(spark):
    tables = {"balls": spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",), (None,)], "match_id string"),
              "matches": spark.createDataFrame([("a",)], "match_id string")}
    suite = [quality.Check("relationships", "balls", "match_id", {"to": "matches", "field": "match_id"}), quality.Check("unique", "balls", "match_id")]
    report = quality.quality_report(tables, suite)
    assert [(r.kind, r.failures) for r in report.collect()] == [("relationships", 2), ("unique", 2)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = quality.quality_report(tables, suite[:1])._jdf.queryExecution().optimizedPlan().toString().splitlines()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    join = next(i for i, line in enumerate(plan) if "Join LeftAnti" in line)
    assert "Aggregate [match_id" in plan[join + 1]
