"""Run the ingest service from the command line until it is told to stop.

    python -m tradeflow.serve ROOT --topic-path FOLDER [--stop-file PATH] [--master URL]
    spark-submit tradeflow/serve.py ROOT --bootstrap-servers HOST:PORT --topic NAME

ROOT is the shared folder for the trade store, rejects, accounts and checkpoint;
a second start with the same ROOT goes on where the first one stopped.

To stop the service, interrupt or terminate its process or create the stop file.
The running micro-batch finishes first.  Then the accounts are printed: records
taken, accepted and rejected per topic partition.
"""

from __future__ import annotations

import argparse
import signal
import sys
import threading

from tradeflow.operators.topic import DEFAULT_TOPIC
from tradeflow.session import build_session
from tradeflow.sources.topic import Topic
from tradeflow.streaming.service import INTERVAL_SECONDS, IngestService, path_exists


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradeflow.serve", description=__doc__.splitlines()[0])
    parser.add_argument("root", help="shared folder for everything the service keeps")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic-path", help="folder (or pattern) of topic record files")
    source.add_argument("--bootstrap-servers", help="Kafka brokers")
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="topic name")
    parser.add_argument("--interval", type=float, default=INTERVAL_SECONDS, help="seconds from one round to the next")
    parser.add_argument("--stop-file", help="stop once this file exists")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    stop = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    spark = build_session(args.master, app_name="tradeflow-serve")
    if args.stop_file and path_exists(spark, args.stop_file):
        parser.error(f"the stop file {args.stop_file} is there already")
    service = IngestService(spark, Topic(args.topic, args.topic_path, args.bootstrap_servers), args.root.rstrip("/"))
    service.run(lambda: stop.is_set() or bool(args.stop_file and path_exists(spark, args.stop_file)), args.interval)
    service.accounts().orderBy("topic", "partition").show(1000, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
