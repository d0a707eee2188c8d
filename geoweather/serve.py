"""Hotel daily weather as a live service on Kafka topics or on folders.

    python -m geoweather.serve FOLDER --servers HOST:PORT
    python -m geoweather.serve FOLDER --captures TABLES_DIR

It reads the topics of hotels, days and weather from their earliest message,
keeps its state in FOLDER (shared storage), and publishes changed hotel-days at
most once per commit interval: to the output topic, and to FOLDER/changelog.
Start it again with the same FOLDER to go on after a stop.
"""

from __future__ import annotations

import argparse
import signal
import threading
from functools import partial

from pyspark.sql import SparkSession

from geoweather.session import recommended_conf
from geoweather.sources.topics import read_kafka_stream, to_kafka
from geoweather.streaming.jobs import COMMIT_SECONDS, captured, live_service


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="geoweather.serve", description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="what the service keeps; the same folder resumes it")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka servers")
    source.add_argument("--captures", help="folder of captured topics, to which files may be added")
    parser.add_argument("--hotels", default="hotels")
    parser.add_argument("--days", default="days")
    parser.add_argument("--weather", default="weather")
    parser.add_argument("--output", default="hotel-days", help="topic for changed hotel-days")
    parser.add_argument("--commit-seconds", type=float, default=COMMIT_SECONDS)
    parser.add_argument("--every-seconds", type=float, default=10, help="how often to look for messages")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    builder = SparkSession.builder.appName("geoweather-serve")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    options = {"commit_seconds": args.commit_seconds}
    if args.servers:
        names = {"hotel": args.hotels, "day": args.days, "weather": args.weather}
        streams = {kind: read_kafka_stream(spark, args.servers, topic) for kind, topic in names.items()}
        # Kafka gives each offset once, so earlier messages need not be searched for repeats
        options |= {"repeats": False, "publish": partial(to_kafka, servers=args.servers, topic=args.output)}
    else:
        streams = captured(spark, args.captures)
    stopped = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stopped.set())
    live_service(spark, streams, args.folder, **options).serve(args.every_seconds, stopped)


if __name__ == "__main__":
    main()
