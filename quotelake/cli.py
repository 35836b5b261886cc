"""Command-line interface. Run with `python -m quotelake COMMAND` or through `spark-submit`.

Cluster settings, connector packages and object store credentials are standard Spark configuration,
set through `--conf`, `spark-submit` or `spark-defaults.conf`.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.extraction import ROW_LIMIT, Layout, extract_rows
from quotelake.plans.inbox.drain import drain_inbox
from quotelake.plans.lake.catalog import (
    DEFAULT_TABLE,
    catalog_lake,
    query_lake,
    register_lake,
    register_from_stored_schema,
)
from quotelake.plans.lake.upkeep import backfill_lake, compact_lake
from quotelake.plans.pages.snapshots import write_snapshots
from quotelake.queries import all_queries
from quotelake.session import build_session
from quotelake.sources.database import DatabaseTable
from quotelake.sources.inbox import InboxFolder
from quotelake.sources.lake import LakeFolder
from quotelake.sources.stored import StoredTable
from quotelake.sources.tables import read_history, read_quotes, read_table
from quotelake.sources.topics import DEFAULT_TOPIC, KafkaTopic, ParquetTopic, Topic
from quotelake.streaming import (
    confirmation,
    dimension,
    ingest,
    jumps,
    prices,
    relay,
    screening,
    sessions,
)
from quotelake.streaming.chain import run_pipeline
from quotelake.streaming.runner import AVAILABLE_NOW

Arguments = argparse.Namespace

# Streaming jobs whose only source is the topic.
_WATCH_JOBS = {
    "quarantine": screening.start_quarantine,
    "dedup": screening.start_dedup,
    "latest": prices.start_latest_quotes,
    "candles": prices.start_candles,
    "swings": prices.start_swing_alerts,
    "jumps": jumps.start_price_jumps,
    "sessions": sessions.start_collector_sessions,
}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value


_KEY_VALUE_OPTION = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--inbox": {"required": True, "help": "folder of snapshot files"},
    "--lake": {"required": True, "help": "folder of the JSON lake"},
    "--output": {"required": True, "help": "folder for the job's tables"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--limit": {"type": int, "default": ROW_LIMIT, "help": "rows kept per crawl"},
    "--zone": {"default": "UTC", "help": "time zone of dates and hours"},
    "--table": {"default": DEFAULT_TABLE, "help": "name of the table"},
    "--catalog": {
        "help": "folder that keeps the discovered columns; by default _catalog in the lake"
    },
    "--schema": {"help": "columns as DDL, instead of discovering them"},
    "--rows": {"required": True, "help": "selector of the rows"},
    "--field": {**_KEY_VALUE_OPTION, "help": "a column and its selector"},
    "--jdbc-url": {"required": True},
    "--jdbc-properties": {
        "type": Path,
        "help": "local file of NAME=VALUE lines, such as user and password",
    },
    "--servers": {"default": "localhost:9092", "help": "Kafka bootstrap servers"},
    "--topic": {"default": DEFAULT_TOPIC},
    "--kafka-option": {
        **_KEY_VALUE_OPTION,
        "help": "an option of Spark's Kafka connector",
    },
    "--topic-folder": {"help": "use a folder of Parquet messages instead of Kafka"},
    "--interval": {"help": "time between batches, such as '30 seconds'"},
    "--drain": {"action": "store_true", "help": "process what is there and stop"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--conf": {**_KEY_VALUE_OPTION, "help": "a Spark setting"},
}
_STREAM_OPTIONS = (
    "--servers",
    "--topic",
    "--kafka-option",
    "--topic-folder",
    "--checkpoint",
    "--interval",
    "--drain",
)
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(*options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[handler.__name__.lstrip("_")] = handler, options
        return handler

    return register


def _build_topic(args: Arguments) -> Topic:
    if args.topic_folder:
        return ParquetTopic(args.topic_folder, args.topic)
    return KafkaTopic(args.servers, args.topic, dict(args.kafka_option))


def _get_catalog_path(args: Arguments) -> str:
    return args.catalog or f"{args.lake}/_catalog"


def _get_stream_kwargs(args: Arguments) -> dict:
    """Return the checkpoint and trigger interval kwargs. An unset interval is omitted so the job's default applies."""
    trigger_kwargs = (
        {"interval": AVAILABLE_NOW}
        if args.drain
        else {"interval": args.interval} if args.interval else {}
    )
    return {"checkpoint": args.checkpoint, **trigger_kwargs}


@_register_command("--data", "--inbox", "--limit", "--save")
def _snapshots(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write snapshot files from the listing pages and return their next-page links."""
    return write_snapshots(
        read_table(spark, args.data, "listing_pages"), args.inbox, args.limit
    )


@_register_command("--data", "--rows", "--field", "--save")
def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract records from any site's pages using custom selectors."""
    return extract_rows(
        read_table(spark, args.data, "pages"),
        Layout(args.rows, dict(args.field)),
        "page_id",
    )


@_register_command("--inbox", "--output", *_STREAM_OPTIONS)
def _relay(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Publish records from new snapshot files to the topic and write a receipt for each file."""
    return relay.start_relay(
        spark,
        InboxFolder(args.inbox),
        _build_topic(args),
        args.output,
        **_get_stream_kwargs(args),
    )


@_register_command("--lake", "--zone", *_STREAM_OPTIONS)
def _ingest(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Stream the topic into the JSON lake."""
    return ingest.start_lake_ingest(
        spark, _build_topic(args), args.lake, zone=args.zone, **_get_stream_kwargs(args)
    )


@_register_command(
    "--jdbc-url", "--jdbc-properties", "--table", "--zone", *_STREAM_OPTIONS
)
def _history(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Stream the topic into a database table."""
    property_lines = (
        args.jdbc_properties.read_text(encoding="utf-8").splitlines()
        if args.jdbc_properties
        else []
    )
    table = DatabaseTable(
        args.jdbc_url, args.table, dict(map(_pair, filter(None, property_lines)))
    )
    return ingest.start_history_load(
        spark, _build_topic(args), table, zone=args.zone, **_get_stream_kwargs(args)
    )


@_register_command("job", "--output", *_STREAM_OPTIONS)
def _watch(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Run a streaming job that updates a table from the topic."""
    return _WATCH_JOBS[args.job](
        spark, _build_topic(args), args.output, **_get_stream_kwargs(args)
    )


@_register_command("--data", "--output", *_STREAM_OPTIONS)
def _merge(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Merge the topic into an SCD Type 2 table seeded from the history table."""
    history_df = read_history(spark, args.data)
    return dimension.start_history_merge(
        spark, _build_topic(args), history_df, args.output, **_get_stream_kwargs(args)
    )


@_register_command("--data", "--output", *_STREAM_OPTIONS)
def _breakouts(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Track quotes that fall outside their coin's historical price range."""
    return prices.start_breakouts(
        spark,
        _build_topic(args),
        read_quotes(spark, args.data),
        args.output,
        **_get_stream_kwargs(args),
    )


@_register_command("--inbox", "--output", *_STREAM_OPTIONS)
def _confirm(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Confirm that inbox records are delivered to the topic on time."""
    inbox = InboxFolder(args.inbox)
    return confirmation.start_delivery_confirmation(
        spark, inbox, _build_topic(args), args.output, **_get_stream_kwargs(args)
    )


@_register_command("--inbox", "--output", "--save")
def _drain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new inbox files into a table and report the outcome for each file."""
    return drain_inbox(spark, InboxFolder(args.inbox), args.output)


@_register_command("--inbox", "--lake")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the lake with missing quotes from an inbox."""
    inbox = InboxFolder(args.inbox)
    backfill_lake(inbox.read(inbox.listing(spark)), LakeFolder(args.lake))


@_register_command("--lake", "--output")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated, compacted Parquet copy of the lake, partitioned by day."""
    compact_lake(spark, LakeFolder(args.lake), args.output)


@_register_command("--lake", "--table", "--schema", "--catalog", "--save")
def _catalog(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Register the lake in the session catalog with an explicit schema, or infer the schema and store it for reuse."""
    if args.schema:
        return register_lake(spark, LakeFolder(args.lake), args.table, args.schema)
    return catalog_lake(
        spark, LakeFolder(args.lake), args.table, store=_get_catalog_path(args)
    )


@_register_command("statement", "--lake", "--table", "--catalog", "--save")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run an SQL query on the lake using the schema inferred by the catalog command, falling back to the default."""
    if not StoredTable(spark, _get_catalog_path(args)).exists:
        return query_lake(spark, LakeFolder(args.lake), args.statement, args.table)
    register_from_stored_schema(
        spark,
        LakeFolder(args.lake),
        _get_catalog_path(args),
        args.table,
        temporary=True,
    )
    return spark.sql(args.statement)


@_register_command("--data", "--output", "--limit", "--save")
def _chain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the end-to-end pipeline from listing pages through the inbox and topic into a lake."""
    return run_pipeline(
        read_table(spark, args.data, "listing_pages"), args.output, limit=args.limit
    )


@_register_command("name", "--data", "--save")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query (see `list`) against a directory of tables."""
    return all_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    positionals = {
        "statement": {},
        "job": {"choices": _WATCH_JOBS},
        "name": {"choices": all_queries(), "metavar": "name"},
    }
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--conf"):
            subparser.add_argument(option, **(_OPTIONS | positionals)[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, awaiting termination if it starts a streaming query."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = build_session(f"quotelake {args.command}", dict(args.conf))
    handler, _ = _COMMANDS[args.command]
    result = handler(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=False)
