"""Command line: run correlation, scheduled runs, the replay, ingest and streams.

Examples::

    python -m vulnscope correlate --tables /data/tables --mode segment --out /data/matches
    python -m vulnscope normal-run --tables /data/tables --state /data/state --run-id 20260702060000
    python -m vulnscope replay --tables /data/tables --state /data/state
    spark-submit --py-files vulnscope.zip -m vulnscope health-run --tables ... --state ...
"""

from __future__ import annotations

import argparse
import sys

from .functions.versions import MODES
from .plans import correlation, jobs
from .session import build_session
from .sources.sinks import read_catalog
from .sources.tables import read_table
from .streaming.feed_validation import start_feed_validation
from .streaming.incremental import start_incremental_correlation


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vulnscope", description=__doc__.split("\n")[0])
    parser.add_argument("--master", help="Spark master (default: as configured)")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str, state: bool = False) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=True, help="folder of the Parquet tables")
        p.add_argument("--mode", choices=MODES, default="numeric", help="version comparison mode")
        if name in ("correlate", "normal-run", "health-run"):
            p.add_argument("--source", choices=("all", "jamf", "intune"), default="jamf", help="inventory source")
        if state:
            p.add_argument("--state", required=True, help="state folder on shared storage")
        return p

    p = command("correlate", "write current matches as Parquet")
    p.add_argument("--out", required=True)
    p.add_argument("--state", help="also use the catalogue loads stored in this state folder")
    p = command("normal-run", "ingest, correlate, store history and queue tickets for one run", state=True)
    p.add_argument("--run-id", type=int)
    p.add_argument("--suppress-sent", action="store_true", help="no new ticket for alerts already ticketed")
    p = command("health-run", "weekly health ticket, chat digest and optional CSV", state=True)
    p.add_argument("--run-id", type=int)
    p = command("multi-source-run", "one run over both inventories, with tickets only for new alerts", state=True)
    p.add_argument("--run-id", type=int)
    p.add_argument("--source", choices=("all", "jamf", "intune"), default="all")
    p = command("replay", "run the whole schedule in order, resuming where it stopped", state=True)
    p.add_argument("--max-runs", type=int)
    p = command("ingest", "enrich one feed fetch and append it to the catalogue", state=True)
    p.add_argument("--fetch-id", type=int)
    p = command("stream-correlate", "correlate inventory files as they land", state=True)
    p.add_argument("--landing", required=True)
    p.add_argument("--files-per-batch", type=int, default=1)
    p.add_argument("--continuous", action="store_true", help="keep running (default: process what landed)")
    p = command("stream-feed", "validate landed feed files as they arrive", state=True)
    p.add_argument("--landing", required=True)
    p.add_argument("--files-per-batch", type=int, default=1)
    p.add_argument("--continuous", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("vulnscope-" + args.command, master=args.master)
    if args.command == "correlate":
        correlation.matches(spark, args.tables, args.mode, args.state, args.source).write.mode("overwrite").parquet(args.out)
    elif args.command == "normal-run":
        run = jobs.find_run(spark, args.tables, "normal", args.run_id)
        jobs.normal_run(spark, args.tables, args.state, run, args.mode, args.suppress_sent, args.source).show(truncate=False)
    elif args.command == "health-run":
        run = jobs.find_run(spark, args.tables, "health", args.run_id)
        jobs.health_run(spark, args.tables, args.state, run, args.mode, args.source).select(
            "run_id", "found", "match_count", "endpoint_count", "project", "summary").show(truncate=False)
    elif args.command == "multi-source-run":
        run = jobs.find_run(spark, args.tables, "normal", args.run_id)
        jobs.multi_source_run(spark, args.tables, args.state, run, args.source, args.mode)
        counts = spark.read.parquet(f"{args.state}/source_summaries")
        counts.where(counts.run_id == run.run_id).show(truncate=False)
    elif args.command == "replay":
        done = jobs.replay_schedule(spark, args.tables, args.state, args.mode, args.max_runs).orderBy("run_id")
        done.show(done.count(), truncate=False)
    elif args.command == "ingest":
        _, counts = jobs.ingest_catalog(spark, args.tables, args.state, args.fetch_id)
        print(counts)
    elif args.command == "stream-correlate":
        inventory = read_table(spark, args.tables, "jamf_inventory")
        start_incremental_correlation(
            spark, args.landing, inventory.schema, read_table(spark, args.tables, "app_mapping"),
            read_catalog(spark, args.tables, f"{args.state}/catalog_loads"), args.mode, f"{args.state}/stream_matches",
            f"{args.state}/stream_checkpoint", args.files_per_batch, not args.continuous,
            outbox_path=f"{args.state}/outbox").awaitTermination()
    elif args.command == "stream-feed":
        start_feed_validation(spark, args.landing, f"{args.state}/feed_records", f"{args.state}/feed_quarantine",
                              f"{args.state}/feed_checkpoint", args.files_per_batch,
                              not args.continuous).awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
