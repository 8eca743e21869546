"""Command-line entry points for the jobs a deployment runs.

    python -m tollgate create-tables --database listings --location /shared/listings
    python -m tollgate validate --source /landing/messages --valid-table listings.symbols \
        --failure-table listings.symbols_failures
    python -m tollgate validate-stream --source /landing/messages --valid-table ... \
        --failure-table ... --checkpoint /shared/checkpoints/validate
    python -m tollgate feed --snapshots /landing/snapshots --sink /bus/listings --counts /bus/counts
    python -m tollgate feed-stream --snapshots /landing/snapshots --sink ... --counts ... \
        --checkpoint /shared/checkpoints/feed

Each command runs in the active Spark session (``spark-submit`` provides
one) and only calls the library; streams run until stopped, or once over
everything available with ``--available-now``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tollgate.operators.partitioning import spread
from tollgate.plans.feeder import publish_feed
from tollgate.plans.loading import validate_to_tables
from tollgate.session import configure
from tollgate.sinks import tables as T
from tollgate.sources import messages as SM
from tollgate.sources import snapshots as SS
from tollgate.streaming import feeder as SF
from tollgate.streaming import quality as SQ


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tollgate", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    create = commands.add_parser("create-tables", help="declare the valid and failure tables")
    create.add_argument("--database", required=True)
    create.add_argument("--location", help="folder holding one sub-folder per table")

    def tables(p):
        p.add_argument("--valid-table", required=True)
        p.add_argument("--failure-table", required=True)

    def stream(p):
        p.add_argument("--checkpoint", required=True, help="shared folder kept across restarts")
        p.add_argument("--trigger", help='processing-time interval, default "3600 seconds"')
        p.add_argument("--available-now", action="store_true", help="read what is there, then stop")
        p.add_argument("--max-files-per-trigger", type=int)
        p.add_argument("--glob", help="only landed files whose name matches")

    def messages(p):
        p.add_argument("--source", help="landed feed folder or file (not for kafka)")
        p.add_argument("--format", default="parquet", choices=("parquet", "text", "kafka"))
        p.add_argument(
            "--option", action="append", default=[], metavar="KEY=VALUE",
            help="reader option, e.g. subscribe=listings for kafka",
        )

    validate = commands.add_parser("validate", help="validate landed messages once")
    messages(validate)
    tables(validate)
    validate.add_argument(
        "--cache", action="store_true",
        help="keep the parsed feed with the executors instead of in the shared working folder",
    )

    validate_stream = commands.add_parser("validate-stream", help="validate messages as they land")
    messages(validate_stream)
    tables(validate_stream)
    stream(validate_stream)

    def feeder(p):
        p.add_argument("--snapshots", required=True, help="landed poll responses")
        p.add_argument("--sink", help="message sink folder (not for kafka)")
        p.add_argument("--counts", required=True, help="folder for per-response counts")
        p.add_argument("--format", default="parquet", choices=("parquet", "text", "kafka"))
        p.add_argument(
            "--option", action="append", default=[], metavar="KEY=VALUE",
            help="writer option, e.g. topic=listings for kafka; never logged",
        )

    feed = commands.add_parser("feed", help="publish the records of landed responses once")
    feeder(feed)
    feed.add_argument("--exchange", action="append", help="only responses of this exchange")

    feed_stream = commands.add_parser("feed-stream", help="publish responses as they land")
    feeder(feed_stream)
    stream(feed_stream)
    return parser


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def _options(pairs: list[str]) -> dict[str, str]:
    options = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep or not key:
            raise SystemExit(f"--option takes KEY=VALUE, got one without a key or \"=\"")
        options[key] = value
    return options


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command in ("validate", "validate-stream") and not args.source and args.format != "kafka":
        parser.error(f"--source is required for the {args.format} format")
    if args.command in ("feed", "feed-stream") and not args.sink and args.format != "kafka":
        parser.error(f"--sink is required for the {args.format} format")
    spark = configure(SparkSession.builder.getOrCreate())
    if args.command == "create-tables":
        valid, failure = T.create_tables(spark, args.database, args.location)
        print(valid, failure)
    elif args.command == "validate":
        source = spread(
            SM.read_messages(spark, args.source, args.format, options=_options(args.option))
        )
        print(
            validate_to_tables(
                source, args.valid_table, args.failure_table, cache=args.cache
            )
        )
    elif args.command == "validate-stream":
        source = SM.stream_messages(
            spark, args.source, args.format, args.glob, args.max_files_per_trigger,
            _options(args.option),
        )
        _finish(
            SQ.run_quality_stream(
                source, args.valid_table, args.failure_table, args.checkpoint,
                args.trigger, args.available_now,
            )
        )
    elif args.command == "feed":
        responses = spread(SS.scan_snapshots(spark, args.snapshots, args.exchange))
        token = T.new_batch_token()
        publish_feed(responses, args.sink, args.counts, token, args.format, _options(args.option))
        print(token)
    elif args.command == "feed-stream":
        source = SS.stream_snapshots(spark, args.snapshots, args.glob, args.max_files_per_trigger)
        _finish(
            SF.feeder_stream(
                source, args.sink, args.counts, args.checkpoint,
                args.trigger, args.available_now, args.format, _options(args.option),
            )
        )
