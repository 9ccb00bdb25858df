"""Football match-event analytics on Spark: one command for each job."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError
from touchline.jobs.backfill import ALL_OUTPUTS, backfill, import_table
from touchline.jobs.export import EXPORTS, export_tables
from touchline.jobs.full_run import run_from_files
from touchline.jobs.maintenance import refresh_metrics
from touchline.jobs.publish import publish_path
from touchline.jobs.reporting import write_reports
from touchline.operators.decoding import decode_messages, log_lines
from touchline.operators.joins import union_all
from touchline.operators.overview import build_overview
from touchline.operators.questions import build_answers
from touchline.operators.summary import ALL_MATCHES, summarize
from touchline.plans.catalog import QUERIES
from touchline.reports.commentary import ChatModel, draft_comments
from touchline.retrieval.index import TextIndex, ensure_index, load_index
from touchline.retrieval.match_context import MatchSearches, retrieve_contexts
from touchline.retrieval.search import (
    DEFAULT_HITS,
    padded,
    search,
    search_approximately,
    with_chunks,
)
from touchline.schemas import ARCHIVE_SCHEMA, INPUT_TABLE_SCHEMAS
from touchline.session import build_session
from touchline.sources.sheets import read_aliases, read_glossary, read_sheets
from touchline.sources.text_files import read_match_files, read_notes
from touchline.sources.topics import DEFAULT_BATCH_LIMIT, FolderTopic, KafkaTopic, Topic
from touchline.sources.warehouse import Warehouse
from touchline.streaming.consumer import Consumer
from touchline.streaming.runner import DEFAULT_TRIGGER_SECONDS, await_all


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENTS: dict[str, dict] = {
    "files": {"help": "a match file, or a folder tree of them"},
    "archive": {"help": "Parquet table of decoded messages"},
    "questions": {"nargs": "+", "help": "questions in Spanish or English"},
    "searches": {"nargs": "+", "help": "texts to search for"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of: " + ", ".join(QUERIES),
    },
    "data_dir": {"help": "folder of input tables"},
    "table": {"choices": ALL_OUTPUTS},
    "parquet": {"help": "Parquet folder written by another tool"},
    "target": {"help": "folder for the exports, each in a folder of its own"},
    "--tables": {
        "nargs": "+",
        "choices": EXPORTS,
        "default": tuple(EXPORTS),
        "help": "the tables to export",
    },
    "--each": {
        "action": "store_true",
        "help": "summarise every match by itself instead of all together",
    },
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--sheets": {
        "required": True,
        "help": "folder of the CSV sheets; a missing sheet counts as empty",
    },
    "--index": {"required": True, "help": "folder of the text index"},
    "--notes": {
        "help": "folder of Markdown notes; needed where the index has to be built"
    },
    "--reports": {"required": True, "help": "folder for the report files"},
    "--topic": {
        "default": "match_events",
        "help": "a Kafka topic, or without --brokers a folder",
    },
    "--brokers": {"help": "Kafka bootstrap servers"},
    "--start": {
        "choices": ["earliest", "latest"],
        "help": "where a new stream begins (Kafka: latest)",
    },
    "--batch-limit": {
        "type": int,
        "default": DEFAULT_BATCH_LIMIT,
        "help": "messages per batch; 0 for no limit",
    },
    "--pace": {
        "type": float,
        "default": DEFAULT_TRIGGER_SECONDS,
        "help": "seconds between batches",
    },
    "--once": {"action": "store_true", "help": "catch up with the topic and end"},
    "--payloads": {
        "action": "store_true",
        "help": "print whole messages instead of short lines",
    },
    "--xg-field": {
        "default": "xg",
        "help": "a shot's field of expected goals, unless it ends in '_xg'",
    },
    "--match-id": {"help": "one match instead of all; for a single file, its match id"},
    "--strict": {
        "action": "store_true",
        "help": "send nothing if any file is unreadable",
    },
    "--only": {
        "nargs": "+",
        "choices": ALL_OUTPUTS,
        "default": ALL_OUTPUTS,
        "help": "the tables to work on",
    },
    "--since": {
        "required": True,
        "type": _parse_utc_time,
        "help": "ISO time, in UTC unless it says otherwise",
    },
    "--force": {"action": "store_true", "help": "rebuild even if an index exists"},
    "-k": {"type": int, "default": DEFAULT_HITS, "help": "hits per search"},
    "--approximate": {
        "action": "store_true",
        "help": "accept a few misses on a very large index",
    },
    "--pad": {
        "action": "store_true",
        "help": "fill short result lists with paragraphs that score zero",
    },
    "--comments": {"help": "Parquet table of draft comments"},
    "--model": {
        "nargs": 2,
        "metavar": ("URL", "NAME"),
        "help": "a chat-completions endpoint to draft comments",
    },
    "--no-comments": {
        "action": "store_true",
        "help": "leave comments out, whatever else is given",
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of printing its first rows"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
}
_TOPIC_ARGS = ("--topic", "--brokers")
_STREAM_ARGS = (*_TOPIC_ARGS, "--start", "--batch-limit", "--once")
_RESULT_ARGS = ("--save", "--rows")

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _get_topic(args: Namespace) -> Topic:
    return (
        KafkaTopic(args.topic, args.brokers)
        if args.brokers
        else FolderTopic(args.topic)
    )


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    starting_offsets = args.start or ("latest" if args.brokers else "earliest")
    return _get_topic(args).stream(spark, starting_offsets, args.batch_limit)


def _load_notes(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.notes:
        raise InputError("This command needs --notes.")
    return read_notes(spark, args.notes)


def _get_text_index(spark: SparkSession, args: Namespace) -> TextIndex:
    return (
        ensure_index(_load_notes(spark, args), args.index)
        if args.notes
        else load_index(spark, args.index)
    )


def _get_requested_matches(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.sql("SELECT ? AS match_id", [args.match_id]) if args.match_id else None


@_register_command(
    "publish", "files", *_TOPIC_ARGS, "--warehouse", "--match-id", "--strict"
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Send match files to the event topic."""
    quarantine = Warehouse(spark, args.warehouse)["unreadable_files"]
    stats = publish_path(
        args.files, _get_topic(args), quarantine, args.match_id, strict=args.strict
    )
    print(f"Sent {stats.events} events of {stats.matches} matches to {args.topic}.")
    if stats.unreadable_files:
        print(
            f"Quarantined {stats.unreadable_files} unreadable files in {quarantine.path}."
        )


@_register_command(
    "consume", *_STREAM_ARGS, "--pace", "--sheets", "--warehouse", "--xg-field"
)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Keep events, lineups and metrics current from the topic."""
    warehouse = Warehouse(spark, args.warehouse)
    trigger_seconds = None if args.once else args.pace
    Consumer(
        warehouse,
        read_sheets(spark, args.sheets).stored(),
        trigger_seconds,
        args.xg_field,
    ).run(_read_message_stream(spark, args))


@_register_command("watch", *_STREAM_ARGS, "--payloads", "--rows")
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Print the first messages of each batch on the topic, one line each."""
    messages = _read_message_stream(spark, args)
    lines = messages if args.payloads else log_lines(decode_messages(messages))
    writer = lines.writeStream.format("console").options(
        truncate=False, numRows=args.rows
    )
    await_all((writer.trigger(availableNow=True) if args.once else writer).start())


@_register_command("backfill", "archive", "--sheets", "--warehouse", "--only")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace stored tables from the archive, for instance after a sheet was edited."""
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(args.archive)
    backfill(
        Warehouse(spark, args.warehouse),
        archive,
        read_sheets(spark, args.sheets),
        args.only,
    )


@_register_command(
    "refresh", "archive", "--sheets", "--warehouse", "--since", *_RESULT_ARGS
)
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the metrics of the matches that received messages since some time."""
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(args.archive)
    return refresh_metrics(
        Warehouse(spark, args.warehouse),
        archive,
        read_sheets(spark, args.sheets),
        args.since,
    )


@_register_command("import", "table", "parquet", "--warehouse")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Replace a stored table by an existing Parquet folder."""
    import_table(Warehouse(spark, args.warehouse), args.table, args.parquet)


@_register_command("compact", "--warehouse", "--only")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of stored tables, and list the folders that may now be expired."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (warehouse[name] for name in args.only):
        table.compact()
        for commit in table.superseded():
            print(f"{table.path}/{commit.folder}")


@_register_command("export", "target", "--warehouse", "--tables")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the current rows of stored tables as plain Parquet folders, in place of older exports."""
    export_tables(Warehouse(spark, args.warehouse), args.target, args.tables)


@_register_command("summary", "--warehouse", "--match-id", "--each", *_RESULT_ARGS)
def _summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise one match, each match, or all stored matches together."""
    tables = Warehouse(spark, args.warehouse).metric_tables(args.match_id)
    if args.match_id or args.each:
        return summarize(tables, _get_requested_matches(spark, args))
    return (
        build_overview(tables)
        .selectExpr(f"'{ALL_MATCHES}' AS scope", "*")
        .orderBy("place", "section")
    )


@_register_command("ask", "questions", "--warehouse", "--match-id", *_RESULT_ARGS)
def _ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer questions on one match or on all together."""
    rows = [
        (question_id, args.match_id, question)
        for question_id, question in enumerate(args.questions, 1)
    ]
    questions = spark.createDataFrame(
        rows, "question_id bigint, match_id string, question string"
    )
    return build_answers(
        questions, Warehouse(spark, args.warehouse).metric_tables(args.match_id)
    ).orderBy("question_id")


@_register_command("index", "--notes", "--index", "--force")
def _index(spark: SparkSession, args: Namespace) -> None:
    """Build the text index, unless it exists."""
    index = ensure_index(_load_notes(spark, args), args.index, force=args.force)
    print(f"The index at {args.index} holds {index.chunks.count()} paragraphs.")


@_register_command(
    "search",
    "searches",
    "--index",
    "--notes",
    "-k",
    "--approximate",
    "--pad",
    *_RESULT_ARGS,
)
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the best paragraphs for some texts."""
    rows = [(query_id, text, args.k) for query_id, text in enumerate(args.searches, 1)]
    queries = spark.createDataFrame(rows, INPUT_TABLE_SCHEMAS["search_queries"])
    index = _get_text_index(spark, args)
    hits = (
        search_approximately(queries, index)
        if args.approximate
        else search(queries, index)
    )
    return with_chunks(
        padded(hits, queries, index) if args.pad else hits, index
    ).orderBy("query_id", "rank")


@_register_command(
    "report",
    *("--warehouse", "--sheets", "--index", "--notes", "--reports", "--match-id"),
    *("--comments", "--model", "--no-comments", *_RESULT_ARGS),
)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the Markdown and HTML report of one match or all."""
    tables = Warehouse(spark, args.warehouse).metric_tables(args.match_id)
    contexts = retrieve_contexts(
        MatchSearches.of(tables, read_aliases(spark, args.sheets)),
        _get_text_index(spark, args),
    )
    drafts = []
    if args.comments and not args.no_comments:
        drafts.append(
            spark.read.schema(INPUT_TABLE_SCHEMAS["draft_comments"]).parquet(
                args.comments
            )
        )
    if args.model and not args.no_comments:
        drafts.append(draft_comments(tables, contexts.offers, ChatModel(*args.model)))
    glossary = read_glossary(spark, args.sheets)
    comments = union_all(drafts) if drafts else None
    requested = _get_requested_matches(spark, args)
    reports = write_reports(
        tables, contexts, glossary, args.reports, comments=comments, requested=requested
    )
    return reports.drop("markdown")


@_register_command(
    "run", "files", "--sheets", "--notes", "--warehouse", "--xg-field", *_RESULT_ARGS
)
def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Do everything from match files to reports, from scratch."""
    files = read_match_files(spark, args.files)
    sheets = read_sheets(spark, args.sheets)
    aliases = read_aliases(spark, args.sheets)
    glossary = read_glossary(spark, args.sheets)
    matches = run_from_files(
        files,
        sheets,
        _load_notes(spark, args),
        aliases,
        glossary,
        args.warehouse,
        args.xg_field,
    )
    return matches.drop("markdown")


@_register_command("query", "query", "data_dir", *_RESULT_ARGS)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return QUERIES[args.query](spark, args.data_dir)


def build_parser() -> ArgumentParser:
    """Build the argument parser; each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If it returns a DataFrame, save it as Parquet or print its first rows as JSON."""
    args = build_parser().parse_args(argv)
    try:
        result = args.run(build_session(), args)
    except InputError as error:
        sys.exit(f"touchline: {error}")
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        for (line,) in result.selectExpr("to_json(struct(*))").take(args.rows):
            print(line)
