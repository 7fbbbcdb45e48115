"""Command line: run one report over a folder of tables, or the ad-click stream.

    python -m shoplens area_top_products /data/tables --show 20
    python -m shoplens page_conversion /data/tables --start-date 2026-05-01 --start-age 20 --page-flow 1,2,3
    python -m shoplens daily_city_ad_clicks /data/tables --out /data/results/daily_city_ad_clicks
    python -m shoplens stream /data/tables --out /data/live --servers broker:9092 --topic ad_clicks

The stream reads the ban list from the folder of tables, keeps its results and
checkpoints under --out, and goes on from there when it is started again.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os

from shoplens.operators.ads import BAN_THRESHOLD
from shoplens.plans import queries
from shoplens.session import build_session
from shoplens.sources.tables import ad_blacklist
from shoplens.streaming.realtime import AdClickJob
from shoplens.streaming.sources import kafka_records


def page_list(text: str) -> list[int]:
    return [int(page) for page in text.split(",")]


# Options that some reports take: their type and meaning.
PARAMETERS = {
    "start_date": (dt.date.fromisoformat, "first load day, yyyy-MM-dd"),
    "end_date": (dt.date.fromisoformat, "last load day, yyyy-MM-dd"),
    "start_age": (int, "least age of the acting user"),
    "end_age": (int, "greatest age of the acting user"),
    "page_flow": (page_list, "page ids in order, joined by commas"),
    "ban_threshold": (int, "clicks on one ad in a day at which a user is banned"),
    "run_id": (str, "id of a report run; a run of the same id is replaced"),
    "result_dir": (str, "folder of the named result tables, the same for all runs"),
    "topic_partitions": (int, "how many partitions the stream's topic has; lets the stream forget old clicks"),
    "trend_end": (dt.datetime.fromisoformat, "end of the trend's hour, ISO date and time"),
}


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def run_stream(spark, args) -> None:
    """Follow the topic until the process is stopped."""
    job = AdClickJob(spark, os.path.join(args.out, "tables"), ad_blacklist(spark, args.tables),
                     threshold=args.ban_threshold or BAN_THRESHOLD, topic_partitions=args.topic_partitions,
                     trend_end=args.trend_end)
    records = kafka_records(spark, args.servers, args.topic, starting_offsets="earliest")
    job.start(records, os.path.join(args.out, "checkpoint")).awaitTermination()


def main(argv=None):
    reports = available()
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", choices=["stream", *sorted(reports)], metavar="report",
                        help="stream, or one of: " + ", ".join(sorted(reports)))
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--servers", help="the stream's Kafka servers")
    parser.add_argument("--topic", help="the stream's topic")
    for name, (kind, meaning) in PARAMETERS.items():
        parser.add_argument("--" + name.replace("_", "-"), type=kind, help=meaning)
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    taken = {"ban_threshold", "topic_partitions", "trend_end"} if args.report == "stream" else inspect.signature(reports[args.report]).parameters
    if unknown := sorted(given.keys() - taken):
        parser.error(f"{args.report} does not take {', '.join(unknown)}")
    if args.report == "stream" and not (args.out and args.servers and args.topic):
        parser.error("stream needs --out, --servers and --topic")
    spark = build_session(args.master)
    if args.report == "stream":
        run_stream(spark, args)
        return
    df = reports[args.report](spark, args.tables, **given)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
