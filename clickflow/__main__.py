"""Command line for the batch and streaming jobs.

``python -m clickflow run NAME --tables DIR --out DIR`` runs one batch job over the
Parquet event tables in ``--tables`` and writes its result tables below ``--out``.
``python -m clickflow stream NAME --source DIR --work DIR`` runs one streaming job over
the Parquet files in ``--source`` (add ``--receipts DIR`` for the jobs that also read
receipts) until the files at hand are processed; a later run resumes from there. Add ``--finish``
once the source has ended, to publish what is still open, or ``--follow`` to take new files as they arrive until the process
gets an interrupt or a termination signal. ``list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import signal
import threading

from pyspark.sql import SparkSession


def _stream_jobs():
    from clickflow.streaming import jobs, stateful

    single = {
        "hot_items_stream": jobs.hot_items_stream,
        "hot_items_from_topic": jobs.hot_items_from_topic,
        "page_view_traffic_stream": jobs.page_view_traffic_stream,
        "marketing_by_channel_stream": jobs.marketing_by_channel_stream,
        "late_access_rows_stream": jobs.late_access_rows_stream,
        "access_files_stream": jobs.access_files_stream,
        "feed_ingest_stream": jobs.feed_ingest_stream,
        "paired_totals_stream": stateful.paired_totals_stream,
        "login_pattern_alerts_stream": stateful.login_pattern_alerts_stream,
        "login_fail_alerts_stream": stateful.login_fail_alerts_stream,
        "login_burst_alerts_stream": stateful.login_burst_alerts_stream,
        "order_timeout_stream": stateful.order_timeout_stream,
        "order_monitor_stream": stateful.order_monitor_stream,
        "hot_pages_stream": stateful.hot_pages_stream,
        "click_screening_stream": stateful.click_screening_stream,
    }
    paired = {
        "receipt_reconcile_stream": stateful.receipt_reconcile_stream,
        "order_settlement_stream": stateful.order_settlement_stream,
    }
    return single, paired


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    stream = sub.add_parser("stream")
    stream.add_argument("name")
    stream.add_argument("--source", required=True)
    stream.add_argument("--work", required=True)
    stream.add_argument("--receipts")
    stream.add_argument("--files-per-batch", type=int, default=1)
    ending = stream.add_mutually_exclusive_group()
    ending.add_argument("--finish", action="store_true")
    ending.add_argument("--follow", action="store_true")
    args = parser.parse_args(argv)

    from clickflow.plans.jobs import JOBS, run_job
    from clickflow.streaming.micro import run_until_stopped

    single, paired = _stream_jobs()
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        for name in sorted([*single, *paired]):
            print(name)
        return
    spark = SparkSession.builder.appName(f"clickflow-{args.name}").getOrCreate()
    if args.command == "run":
        run_job(spark, args.name, args.tables, args.out)
        return
    job = paired.get(args.name) or single[args.name]
    # jobs that hold no pending rows have nothing to flush and take no ``finish``
    extra = {"finish": args.finish} if "finish" in inspect.signature(job).parameters else {}
    if args.name in paired and not args.receipts:
        parser.error(f"{args.name} needs --receipts")
    sources = [args.source, args.receipts] if args.name in paired else [args.source]

    def once():
        return job(spark, *sources, args.work, args.files_per_batch, **extra)

    if not args.follow:
        once()
        return
    stop = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    run_until_stopped(once, stop)


if __name__ == "__main__":
    main()
