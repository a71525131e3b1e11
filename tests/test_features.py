import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_helpers import rows_of, sf_dir
from matchlake.operators import features as feat
from matchlake.operators import warehouse as wh
from matchlake.plans import catalog
from matchlake.sources.tables import Tables


MATCH_COLS = (
    "match_id string, season string, match_date date, venue string, city string, team_home string, "
    "team_away string, toss_winner string, toss_decision string, winner string, win_margin_type string, "
    "win_margin int, method string, player_of_match string"
)


def _hand_made(spark):
    d = dt.date
    rows = [
        ("1", "2022", d(2022, 4, 1), "X", None, "A", "B", "A", "bat", "A", None, None, None, None),
        ("2", "2022", d(2022, 4, 3), "X", None, "B", "A", "B", "bat", "A", None, None, None, None),
        ("3", "2022", d(2022, 4, 3), "X", None, "A", "C", "A", "bat", "C", None, None, None, None),
        ("4", "2022", d(2022, 4, 6), None, None, "A", "B", "A", "bat", "B", None, None, None, None),
        ("5", "2022", d(2022, 4, 7), "X", None, "A", "C", "A", "bat", None, None, None, None, None),
        ("6", "2022", d(2022, 4, 9), None, None, "C", "A", "C", "bat", "C", None, None, None, None),
    ]
    matches = spark.createDataFrame(rows, MATCH_COLS)
    lookup = spark.createDataFrame([(t, t, t) for t in "ABC"], "team_variant string, team_canonical string, team_short_name string")
    return wh.fact_matches(matches, lookup)


def test_hand_made_feature_case(spark):
    """A worked example: six matches, one undecided, same-day ties and NULL venues."""
    facts = _hand_made(spark)
    got = {r["match_id"]: r for r in feat.match_set(facts).collect()}
    assert set(got) == {"1", "2", "3", "4", "6"}
    want = {
        "1": (None, None, 0, 0, None, 0, None, None, None, 1),
        "2": (0.0, 1.0, 1, 0, 0.0, 1, 1.0, 2, 2, 2),
        "3": (1.0, None, 0, 0, None, 1, 1.0, 2, None, 2),
        "4": (2 / 3, 0.0, 2, 2, 1.0, 0, None, 3, 3, 4),
        "6": (1.0, 0.5, 1, 1, 1.0, 0, None, 6, 3, 5),
    }
    for mid, values in want.items():
        row = got[mid]
        actual = tuple(row[c] for c in feat.FEATURE_COLUMNS)
        assert actual == pytest.approx(values, nan_ok=True), mid


def test_requests_never_count_as_history(spark):
    facts = _hand_made(spark)
    reqs = spark.createDataFrame(
        [(1, dt.date(2022, 4, 6), "A", "B", None), (2, dt.date(2022, 4, 6), "A", "B", None),
         (3, dt.date(2022, 4, 4), "A", "B", "X")],
        "request_id bigint, target_date date, team_home string, team_away string, venue string",
    )
    got = {r["request_id"]: r for r in feat.request_features(facts, reqs).collect()}
    assert got[1].asDict() | {"request_id": 0} == got[2].asDict() | {"request_id": 0}
    assert got[3]["h2h_matches_played"] == 2 and got[3]["venue_matches_played"] == 3
    assert got[1]["match_number_in_season"] == 4


def test_corrections_reach_only_the_matches_they_touch(spark):
    """Made-up corrections of the worked example: a winner changes, a match goes, one is added, one moves."""
    before = _hand_made(spark)
    extra = [r.asDict() | {"match_id": f"x{i}", "team_home": "D", "team_away": "E", "winner": "D", "venue": "far", "season": "1999",
                           "match_date": dt.date(1999, 1, 1 + i)} for i, r in enumerate(before.collect()[:3])]
    before = before.union(spark.createDataFrame(extra, before.schema))
    rows = {r.match_id: r.asDict() for r in before.collect()}
    rows["4"]["winner"] = rows["4"]["team_home"]
    rows["2"]["match_date"] = dt.date(2022, 4, 5)
    rows["7"] = rows.pop("1") | {"match_id": "7", "match_date": dt.date(2022, 4, 8), "venue": None}
    after = spark.createDataFrame(list(rows.values()), before.schema)
    # Marks on the stored rows show which of them are computed again.
    stored = feat.match_set(before).withColumn("city", F.lit("stored"))
    got = {r.match_id: r.asDict() for r in feat.updated_match_set(stored, before, after).collect()}
    want = {r.match_id: r.asDict() for r in feat.match_set(after).collect()}
    assert {k for k, r in got.items() if r["city"] == "stored"} == {"x0", "x1", "x2"}
    assert {k: r | {"city": None} for k, r in got.items()} == {k: r | {"city": None} for k, r in want.items()}


def test_updated_match_set_equals_a_full_rebuild(spark):
    folder = sf_dir("sf0.01")
    t = Tables(spark, folder)
    refreshed = catalog.match_silver_refresh(spark, folder)
    want = feat.match_set(wh.fact_matches(refreshed, t.team_lookup))
    assert rows_of(catalog.corrected_match_set(spark, folder)) == rows_of(want)


def test_plan_has_no_nested_loop_join(spark):
    plan = catalog.match_set(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
