import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_helpers import rows_of, sf_dir
from matchlake import schemas
from matchlake.operators import parsing as P
from matchlake.operators import warehouse as wh
from matchlake.plans import catalog, ingest, warehouse
from matchlake.sources import store
from matchlake.sources.tables import Tables
from matchlake.streaming import landing as stream

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _scratch():
    return tempfile.mkdtemp(prefix="matchlake-test-")


def test_landing_and_refresh_reruns_change_nothing(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    root = _scratch()
    ingest.land_match_files(spark, t.match_files, f"{root}/bronze", RUN)
    first = rows_of(store.read_current(spark, f"{root}/bronze", "bronze_matches", schemas.BRONZE_MATCHES))
    ingest.land_match_files(spark, t.match_files, f"{root}/bronze", RUN + dt.timedelta(days=1))
    second = rows_of(store.read_current(spark, f"{root}/bronze", "bronze_matches", schemas.BRONZE_MATCHES))
    assert first == second
    counts = ingest.refresh_matches(spark, f"{root}/bronze", f"{root}/silver", RUN)
    assert counts["errors"] > 0 and counts["matches_written"] > 0
    m1 = rows_of(store.read_current(spark, f"{root}/silver", "matches", schemas.SILVER_MATCHES))
    d1 = rows_of(store.read_current(spark, f"{root}/silver", "deliveries", schemas.SILVER_DELIVERIES))
    ingest.refresh_matches(spark, f"{root}/bronze", f"{root}/silver", RUN)
    assert rows_of(store.read_current(spark, f"{root}/silver", "matches", schemas.SILVER_MATCHES)) == m1
    assert rows_of(store.read_current(spark, f"{root}/silver", "deliveries", schemas.SILVER_DELIVERIES)) == d1
    reject_schema = T.StructType([T.StructField("match_id", T.StringType()), T.StructField("reason", T.StringType())])
    rejected = store.read_current(spark, f"{root}/silver", "rejected_matches", reject_schema)
    assert rejected.count() == counts["errors"] and rejected.filter("reason IS NULL").count() == 0


def test_unpublished_version_is_invisible(spark):
    root = _scratch()
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    store.publish(spark, root, {"t": a})
    # A run that wrote its table but stopped before its manifest.
    b = spark.createDataFrame([(2, "y")], "k int, v string")
    store.write_unpublished(spark, root, {"t": b})
    got = store.read_current(spark, root, "t", a.schema).collect()
    assert [tuple(r) for r in got] == [(1, "x")]
    # It is not in the way of the next run.
    assert store.publish(spark, root, {"t": b}) == {"t": 1}
    assert [tuple(r) for r in store.read_current(spark, root, "t", a.schema).collect()] == [(2, "y")]
    assert [r.table_version for r in store.superseded_folders(spark, root, keep=1).collect()] == [1]


def test_changes_write_only_the_buckets_they_touch(spark):
    """Made-up parents and children: one parent changes, and one loses all of its children."""
    root, schema = _scratch(), "k string, v int"
    rows = [(f"k{i}", i) for i in range(40)] + [("k1", 100), ("k2", 200)]
    first = spark.createDataFrame(rows, schema)
    assert store.publish(spark, root, {"t": store.Changes("k", first, n_buckets=8)}) == {"t": 42}
    before = set(store.current_paths(spark, root, "t"))
    replaced = spark.createDataFrame([("k1",), ("k2",)], "k string")
    new = spark.createDataFrame([("k1", -1)], schema)
    for _ in range(2):  # a rerun gives the same rows
        assert store.publish(spark, root, {"t": store.Changes("k", new, replaced)}) == {"t": 39}
        got = store.read_current(spark, root, "t", first.schema)
        assert sorted(map(tuple, got.collect())) == sorted([r for r in rows if r[0] not in ("k1", "k2")] + [("k1", -1)])
    after = set(store.current_paths(spark, root, "t"))
    assert len(before - after) <= 2 and len(before & after) >= 5
    # A table can lose all of its rows, and what wasn't published stays invisible.
    everything = got.select("k").distinct()
    assert store.publish(spark, root, {"t": store.Changes("k", new.limit(0), everything)}) == {"t": 0}
    assert store.read_current(spark, root, "t", first.schema).count() == 0


def test_streams_read_tables_stored_as_folders(spark):
    source, root = _scratch(), _scratch()
    for table in ("match_files", "http_responses"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{source}/{table}.parquet")
    assert rows_of(catalog.match_landing_stream(spark, source).drop("ingested_at")) == rows_of(
        catalog.match_file_landing(spark, source).select("match_id", "source_url", "raw_content"))
    assert rows_of(catalog.fixture_state_stream(spark, source)) == rows_of(catalog.latest_fixture_state(spark, source))
    assert catalog.response_landing_stream(spark, source).count() == catalog.response_landing(spark, source).count()


def test_fixture_times_do_not_depend_on_the_session_zone(spark):
    # Made-up times, one of them in the hour that New York skips in spring.
    texts = ["2026-03-08T02:30:00", "2026-07-01 14:00", "2026-01-05"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            times = P._utc_timestamp(F.col("t"), f"{P._ISO_DATETIME}|{P._ISO_DATE}")
            found.append([r[0] for r in rows.select(F.unix_timestamp(times)).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    utc = [dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc).timestamp() for t in texts]
    assert found == [utc] * 3


def test_approximate_player_counts_are_exact_when_small(spark):
    # Made-up balls: one player who batted in 10 matches and bowled in 80.
    balls = [(f"m{i}", "Pat" if i < 10 else "x", "y", "Pat" if i >= 10 else "z") for i in range(90)]
    table = spark.createDataFrame(balls, "match_id string, batter string, non_striker string, bowler string")
    pat = wh.approx_dim_players(table).where("player_name = 'Pat'").first()
    assert (pat.matches_batted, pat.matches_bowled) == (10, 80)


def test_venue_refresh_refuses_orphan_aliases(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    root = _scratch()
    with pytest.raises(ValueError):
        ingest.refresh_venues(spark, t.http_responses, t.venue_aliases, f"{root}/silver", RUN)
    assert store.current_versions(spark, f"{root}/silver") == {}
    ok_aliases = t.venue_aliases.join(catalog.venue_silver_refresh(spark, sf_dir("sf0.01")).select("wiki_title"), "wiki_title")
    counts = ingest.refresh_venues(spark, t.http_responses, ok_aliases, f"{root}/silver", RUN)
    assert counts["venues"] > 0 and counts["aliases"] == ok_aliases.count()


def _split_source(spark, folder, table, parts, order_col, descending=True):
    """Write ``table`` as several files, newest rows first, so later files carry older rows."""
    src = _scratch()
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    rows = df.orderBy(F.col(order_col).desc() if descending else F.col(order_col)).collect()
    size = (len(rows) + parts - 1) // parts
    paths = [(rows[i * size:(i + 1) * size], os.path.join(src, f"{table}-{i}.parquet")) for i in range(parts)]
    return src, paths, df.schema


def _write_file(spark, rows, schema, path):
    tmp = os.path.join(_scratch(), "part")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.link(os.path.join(tmp, part), path)


def test_match_stream_survives_restart_and_late_files(spark):
    folder = sf_dir("sf0.01")
    src, parts, schema = _split_source(spark, folder, "match_files", 3, "landed_at")
    root = _scratch()
    for rows, path in parts[:2]:
        _write_file(spark, rows, schema, path)
    stream.run_to_end(stream.start_match_landing(spark, src, f"{root}/state", f"{root}/ckpt", max_files=1))
    rows, path = parts[2]
    _write_file(spark, rows, schema, path)
    # A repeated delivery of an earlier file under a new name.
    _write_file(spark, parts[0][0], schema, os.path.join(src, "match_files-again.parquet"))
    stream.run_to_end(stream.start_match_landing(spark, src, f"{root}/state", f"{root}/ckpt", max_files=1))
    got = store.read_current(spark, f"{root}/state", "bronze_matches", stream.BRONZE_STATE)
    want = catalog.match_file_landing(spark, folder)
    assert rows_of(got.select("match_id", "source_url", "raw_content")) == rows_of(
        want.select("match_id", "source_url", "raw_content"))


def test_response_and_fixture_streams_match_batch(spark):
    folder = sf_dir("sf0.01")
    src, parts, schema = _split_source(spark, folder, "http_responses", 3, "fetched_at")
    for rows, path in parts:
        _write_file(spark, rows, schema, path)
    _write_file(spark, parts[1][0], schema, os.path.join(src, "http_responses-again.parquet"))
    root = _scratch()
    stream.run_to_end(stream.start_response_landing(spark, src, f"{root}/log", f"{root}/ckpt1", max_files=1))
    log = spark.read.parquet(f"{root}/log")
    assert log.count() == log.select("response_id").distinct().count()
    assert rows_of(log.select("response_id", "content_sha256")) == rows_of(
        catalog.response_landing(spark, folder).select("response_id", "content_sha256"))
    query = stream.start_fixture_state(spark, src, f"{root}/fx", f"{root}/ckpt2", max_files=1)
    stream.run_to_end(query)
    assert sum(p.observedMetrics["pages"].rejected for p in query.recentProgress if "pages" in p.observedMetrics) > 0
    # A restart goes on where it stopped: nothing is left to do.
    stream.run_to_end(stream.start_fixture_state(spark, src, f"{root}/fx", f"{root}/ckpt2"))
    state = store.read_current(spark, f"{root}/fx", "fixtures", stream.FIXTURE_STATE).select(*P.FIXTURE_COLUMNS)
    assert rows_of(state) == rows_of(catalog.latest_fixture_state(spark, folder))


def test_team_snapshot(spark):
    # Made-up team history: one team renamed, one new, one vanished.
    ts = dt.datetime(2024, 1, 1)
    history = spark.createDataFrame(
        [("A", "AAA", "a1", ts, ts, None), ("B", "BBB", "b1", ts, ts, None), ("C", "CCC", "c1", ts, ts, None),
         ("A", "OLD", "a0", ts - dt.timedelta(days=9), ts - dt.timedelta(days=9), ts)],
        "team_canonical string, team_short_name string, dbt_scd_id string, dbt_updated_at timestamp, "
        "dbt_valid_from timestamp, dbt_valid_to timestamp",
    )
    current = spark.createDataFrame([("A", "AAA"), ("B", "BBX"), ("D", "DDD")], "team_canonical string, team_short_name string")
    run = dt.datetime(2025, 1, 1)
    once = wh.scd2_snapshot(history, current, run)
    rows = {(r.team_canonical, r.team_short_name): r for r in once.collect()}
    assert rows[("B", "BBB")].dbt_valid_to == run and rows[("B", "BBX")].dbt_valid_to is None
    assert rows[("D", "DDD")].dbt_valid_from == run
    assert rows[("C", "CCC")].dbt_valid_to is None and rows[("A", "AAA")].dbt_valid_to is None
    assert rows[("A", "OLD")].dbt_valid_to == ts
    assert rows_of(wh.scd2_snapshot(once, current, run)) == rows_of(once)
    assert once.select("dbt_scd_id").distinct().count() == once.count()


def test_warehouse_build_publishes_checked_tables(spark):
    root = _scratch()
    report = warehouse.build_warehouse(Tables(spark, sf_dir("sf0.01")), root, RUN)
    names = {r.check_name for r in report.collect()}
    assert "assert_no_temporal_leakage" in names and "unique_fact_matches_match_id" in names
    versions = store.current_versions(spark, root)
    assert set(warehouse.PUBLISHED) <= set(versions) and "quality_report" in versions
    ms = spark.read.parquet(*store.current_paths(spark, root, "match_set"))
    assert rows_of(ms) == rows_of(catalog.match_set(spark, sf_dir("sf0.01")))


@pytest.mark.parametrize("day", [dt.date(2012, 1, 1), dt.date(2020, 6, 30)])
def test_leakage_audit_and_parity_are_clean(spark, day):
    t = Tables(spark, sf_dir("odd"))
    from matchlake.plans import audits

    assert audits.leakage_audit(t.silver_matches, t.team_lookup, day).count() == 0
    assert audits.serving_parity_check(wh.fact_matches(t.silver_matches, t.team_lookup)).count() == 0
