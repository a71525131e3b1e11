"""Command-line entry points for the scheduled jobs.

    python -m matchlake.cli <job> --tables <folder> --out <folder> [--run-time ISO]

``--tables`` holds the stored tables (``<name>.parquet``). Jobs write under
``--out``; streams keep their checkpoints there too, so it must be a shared
folder on a cluster. Every job is safe to rerun with the same inputs.
"""

from __future__ import annotations

import argparse
import datetime as dt

from matchlake.operators import warehouse as wh
from matchlake.plans import ingest, serving, training, warehouse, weekly
from matchlake.session import build_session
from matchlake.sources.tables import Tables
from matchlake.streaming import landing as stream


def _run_time(text: str | None) -> dt.datetime:
    if not text:
        return dt.datetime.now(dt.timezone.utc)
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="matchlake")
    parser.add_argument("job", choices=[
        "land-matches", "land-archives", "refresh-matches", "refresh-venues", "refresh-fixtures", "append-responses",
        "build-warehouse", "weekly-refresh", "snapshot-teams", "train-baseline", "train-logistic", "train-trees",
        "calibration-analysis", "walk-forward", "score-requests", "export-serving",
        "stream-matches", "stream-responses", "stream-fixtures",
    ])
    parser.add_argument("--tables", required=True, help="folder with the stored input tables")
    parser.add_argument("--out", required=True, help="shared output folder")
    parser.add_argument("--run-time", help="ISO timestamp stamped on written rows (default: now)")
    parser.add_argument("--match-set", help="stored match set (training jobs)")
    parser.add_argument("--archives", help="folder with zip archives and loose files (land-archives)")
    parser.add_argument("--seasons", nargs="+", help="seasons to keep (land-archives)")
    parser.add_argument("--model", help="saved model folder (scoring)")
    parser.add_argument("--limit", type=int, help="parse only the first N match ids (refresh-matches)")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"matchlake-{args.job}")
    t = Tables(spark, args.tables)
    run_time = _run_time(args.run_time)
    out = args.out.rstrip("/")
    job = args.job
    if job == "land-matches":
        print(ingest.land_match_files(spark, t.match_files, f"{out}/bronze", run_time))
    elif job == "land-archives":
        print(ingest.land_archives(spark, args.archives, f"{out}/bronze", run_time, args.seasons))
    elif job == "refresh-matches":
        print(ingest.refresh_matches(spark, f"{out}/bronze", f"{out}/silver", run_time, args.limit))
    elif job == "refresh-venues":
        print(ingest.refresh_venues(spark, t.http_responses, t.venue_aliases, f"{out}/silver", run_time))
    elif job == "refresh-fixtures":
        print(ingest.refresh_fixtures(spark, t.http_responses, f"{out}/silver", run_time))
    elif job == "append-responses":
        print(ingest.append_responses(spark, t.http_responses, f"{out}/response_log"))
    elif job == "build-warehouse":
        warehouse.build_warehouse(weekly.refreshed_tables(spark, args.tables, out), f"{out}/warehouse", run_time).show(200, truncate=False)
    elif job == "weekly-refresh":
        weekly.weekly_refresh(spark, args.tables, out, run_time).show()
    elif job == "snapshot-teams":
        print(warehouse.snapshot_teams(spark, args.tables, f"{out}/team_history", run_time))
    elif job == "train-baseline":
        training.run_baseline_job(spark, args.match_set, f"{out}/baseline").show()
    elif job == "train-logistic":
        training.run_logistic_job(spark, args.match_set, f"{out}/logistic").show()
    elif job == "train-trees":
        training.run_trees_job(spark, args.match_set, f"{out}/boosted_trees").show()
    elif job == "calibration-analysis":
        training.run_calibration_analysis(spark, args.match_set, f"{out}/calibration_analysis").show()
    elif job == "walk-forward":
        training.run_walk_forward(spark, args.match_set, f"{out}/walk_forward").show(100)
    elif job == "score-requests":
        facts = wh.fact_matches(t.silver_matches, t.team_lookup)
        training.run_request_scoring(spark, f"{args.tables}/match_requests.parquet", facts, args.model,
                                     f"{out}/request_scores").show()
    elif job == "export-serving":
        layers = warehouse.build_layers(t, run_time, persist=True)
        serving.export_snapshot(spark, serving.serving_tables(layers, t.match_predictions), f"{out}/serving",
                                run_time).show()
    elif job == "stream-matches":
        stream.run_to_end(stream.start_match_landing(spark, args.tables, f"{out}/bronze_stream", f"{out}/_checkpoints/matches"))
    elif job == "stream-responses":
        stream.run_to_end(stream.start_response_landing(spark, args.tables, f"{out}/response_log", f"{out}/_checkpoints/responses"))
    elif job == "stream-fixtures":
        stream.run_to_end(stream.start_fixture_state(spark, args.tables, f"{out}/fixture_state", f"{out}/_checkpoints/fixtures"))
    spark.stop()


if __name__ == "__main__":
    main()
