"""Standalone jobs: ``python -m storepulse.jobs <job> [options]``.

Streaming jobs run until stopped (``--interval``) or over what is available
(``--available-now``) and resume from ``--checkpoint`` after any stop.
Batch jobs rebuild a table from the raw history.  The Spark session comes
from ``spark-submit``; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _trigger(args) -> dict:
    if args.available_now:
        return {"availableNow": True}
    return {"processingTime": f"{args.interval} seconds"}


def _topic_options(args) -> dict | None:
    return json.loads(args.topic_options) if args.topic_options else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storepulse.jobs", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)

    def streaming(name: str, help_text: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--source", required=True, help="folder of landed input files")
        p.add_argument("--glob", default=None, help="only read files matching this name pattern")
        p.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
        p.add_argument("--interval", type=int, default=5, help="micro-batch interval in seconds")
        p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
        return p

    p = streaming("collector", "stamp, archive and route app logs")
    p.add_argument("--archive", required=True)
    p.add_argument("--topics", required=True, help="topic folder, or unused with --topic-format kafka")
    p.add_argument("--quarantine", required=True)
    p.add_argument("--topic-format", default="files", choices=["files", "kafka"])
    p.add_argument("--topic-options", default=None, help="JSON object of Kafka options")

    p = streaming("cdc-extract", "publish new-order inserts from the change log")
    p.add_argument("--topics", required=True)
    p.add_argument("--topic", default="order_info")
    p.add_argument("--topic-format", default="files", choices=["files", "kafka"])
    p.add_argument("--topic-options", default=None)

    p = streaming("dau-stream", "first start per device and day, upserted into the DAU table")
    p.add_argument("--target", required=True)
    p.add_argument("--quarantine", default=None)
    p.add_argument("--zone", default="UTC", help="IANA time zone of log dates and hours")
    p.add_argument("--late-report", default=None, help="count late startups per day here, one folder per batch")
    p.add_argument("--late-hours", type=int, default=24, help="delay from which a startup is reported as late")
    p.add_argument("--hourly-target", default=None, help="also keep hourly first-start counts here")
    p.add_argument("--merge-table", default=None,
                   help="catalog table with row-level MERGE to upsert into instead of --target")

    p.add_argument("--first-seen", default=None, help="also keep a table of devices by their first day here")
    p.add_argument("--reports", default=None, help="write the row counts of each batch here")

    p = streaming("dau-first-batch", "batch-by-batch DAU load where the first batch to see a device decides")
    p.add_argument("--target", required=True)
    p.add_argument("--counts", default=None, help="per-batch monitoring counts folder")
    p.add_argument("--zone", default="UTC")

    p = streaming("order-stream", "inserted orders parsed, masked and upserted by id")
    p.add_argument("--target", required=True)
    p.add_argument("--quarantine", default=None)
    p.add_argument("--hourly-target", default=None, help="also keep hourly order amounts here")
    p.add_argument("--merge-table", default=None,
                   help="catalog table with row-level MERGE to upsert into instead of --target")

    p.add_argument("--reports", default=None, help="write the row counts of each batch here")

    p = streaming("order-mirror", "copy of the shop's order table with updates and deletes")
    p.add_argument("--target", required=True)

    p = streaming("account-alerts", "devices on which several accounts are used within minutes")
    p.add_argument("--target", required=True)
    p.add_argument("--accounts", type=int, default=3, help="accounts from which an app log is an alert")
    p.add_argument("--minutes", type=int, default=5, help="minutes to look back from each app log")

    p = sub.add_parser("service", help="run every job over what is new, joined by their topics")
    p.add_argument("--logs", required=True, help="folder of landed collector requests")
    p.add_argument("--changes", required=True, help="folder of landed change entries")
    p.add_argument("--folder", required=True, help="folder of the topics, tables and checkpoints")

    for name, help_text in [("dau-backfill", "rebuild the DAU table"), ("order-backfill", "rebuild the order table"),
                            ("sale-detail", "build the sale-detail table")]:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--input", required=True, help="folder of input tables")
        p.add_argument("--target", required=True)
        if name != "sale-detail":
            p.add_argument("--quarantine", required=True)
        if name == "dau-backfill":
            p.add_argument("--zone", default="UTC")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"storepulse-{args.job}").getOrCreate()
    run(spark, args)


def run(spark: SparkSession, args) -> None:
    from .streaming.common import await_all

    if args.job == "collector":
        from .streaming.collector import start_collector
        await_all(start_collector(spark, args.source, args.archive, args.topics, args.quarantine, args.checkpoint,
                                  _trigger(args), args.glob, args.max_files, args.topic_format, _topic_options(args)))
    elif args.job == "cdc-extract":
        from .streaming.cdc import start_cdc_extract
        await_all([start_cdc_extract(spark, args.source, args.topics, args.checkpoint, args.topic, _trigger(args),
                                     args.glob, args.max_files, args.topic_format, _topic_options(args))])
    elif args.job == "dau-stream":
        from .streaming.dau import start_dau_stream
        await_all(start_dau_stream(spark, args.source, args.target, args.checkpoint, args.quarantine, args.zone,
                                   _trigger(args), args.glob, args.max_files, args.hourly_target,
                                   merge_table=args.merge_table, late_report=args.late_report,
                                   late_hours=args.late_hours, first_seen=args.first_seen, reports=args.reports))
    elif args.job == "dau-first-batch":
        from .streaming.dau import start_first_batch_wins
        await_all([start_first_batch_wins(spark, args.source, args.target, args.checkpoint, args.counts, args.zone,
                                          _trigger(args), args.glob, args.max_files)])
    elif args.job == "order-stream":
        from .streaming.orders import start_order_stream
        await_all([start_order_stream(spark, args.source, args.target, args.checkpoint, args.quarantine,
                                      _trigger(args), args.glob, args.max_files, args.hourly_target,
                                      merge_table=args.merge_table, reports=args.reports)])
    elif args.job == "order-mirror":
        from .streaming.mirror import start_order_mirror
        await_all([start_order_mirror(spark, args.source, args.target, args.checkpoint, _trigger(args), args.glob,
                                      args.max_files)])
    elif args.job == "account-alerts":
        from .streaming.alerts import start_account_alerts
        await_all([start_account_alerts(spark, args.source, args.target, args.checkpoint, args.accounts, args.minutes,
                                        _trigger(args), args.glob, args.max_files)])
    elif args.job == "service":
        from .streaming.service import run_service
        run_service(spark, args.logs, args.changes, args.folder)
    elif args.job == "dau-backfill":
        from .plans.loads import dau_backfill
        dau_backfill(spark, args.input, args.target, args.quarantine, args.zone)
    elif args.job == "order-backfill":
        from .plans.loads import order_backfill
        order_backfill(spark, args.input, args.target, args.quarantine)
    elif args.job == "sale-detail":
        from .plans.sales import sale_detail
        sale_detail(spark, args.input, args.target)


if __name__ == "__main__":
    main()
