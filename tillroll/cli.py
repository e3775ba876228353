"""Clean store uploads, report on sales, and publish the reports."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.keys import DOCUMENT_FOLDER
from tillroll.operators.cleaning import REPORTING_LAYOUT, STANDARD_LAYOUT, Layout
from tillroll.operators.periods import REPORT_TYPES
from tillroll.plans.catalog import PartitionCatalog, run_catalog_refresh
from tillroll.plans.chain import Chain
from tillroll.plans.compaction import run_compaction
from tillroll.plans.digest import run_digest
from tillroll.plans.documents import DocumentStore, run_documents
from tillroll.plans.export import CsvExport
from tillroll.plans.ingest import Ingestion, run_ingest
from tillroll.plans.insights import InsightStore
from tillroll.plans.reports import Publisher, ReportRun, run_reports
from tillroll.queries import all_queries
from tillroll.runtime import build_session
from tillroll.sources.files import list_files
from tillroll.sources.folders import Folder
from tillroll.sources.narrators import OFFLINE_TEXT_GENERATORS, ChatModel, Narrator
from tillroll.sources.sales_table import SalesTable
from tillroll.sources.tables import SCHEMAS, watch_table
from tillroll.sources.uploads import list_uploads, watch_insight_files, watch_uploads
from tillroll.streaming.actions import NotificationHandler, ObjectStore
from tillroll.streaming.chain import StreamingPipeline
from tillroll.streaming.notices import start_registration, start_routing
from tillroll.streaming.publishing import (
    get_mailings_table,
    start_documents,
    start_mailings,
)
from tillroll.streaming.sales import (
    LiveReports,
    get_city_daily_totals_table,
    start_city_days,
    start_period_reports,
)
from tillroll.streaming.uploads import start_ingest

Summary = dict[str, object]


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


_OPTIONS = {
    "input": {"required": True, "help": "the folder to read"},
    "output": {"required": True, "help": "the folder to write"},
    "table": {"help": "the sales table's name in the catalog"},
    "sales": {
        "required": True,
        "help": "the sales table: a path with a slash, or a name in the catalog",
    },
    "keep-ids": {
        "action": "store_true",
        "help": "shield ids and the holiday flag from repair",
    },
    "date-pattern": {
        "action": "append",
        "default": [],
        "help": "a further date spelling, such as 'M/d/yy H:mm'",
    },
    "max-rows": {"type": int, "default": 500_000, "help": "the most rows in one file"},
    "mode": {"nargs": "+", "choices": REPORT_TYPES, "default": REPORT_TYPES[:1]},
    "model": {
        "action": "append",
        "default": [],
        "help": "a hosted model; repeat it to give the fallback order",
    },
    "model-url": {"help": "the base address of the models' chat completions endpoint"},
    "parallel-calls": {
        "type": int,
        "default": Publisher.parallel_calls,
        "help": "the most open model requests",
    },
    "notices": {
        "required": True,
        "nargs": "+",
        "help": "folders of notices in Parquet, with different names",
    },
    "objects": {
        "required": True,
        "help": "the folder with the tables upload_files and insight_files",
    },
    "known": {"help": "an existing catalog in Parquet, to import first"},
    "history": {"help": "existing sales in Parquet, to import first"},
    "bucket-name": {"default": "retail"},
    "from-files": {
        "action": "store_true",
        "help": "the input is a bucket's files, not a table in Parquet",
    },
    "from-documents": {
        "action": "store_true",
        "help": "the input is the output of the documents job",
    },
    "as-of": {"type": _utc_time, "help": "the mailing time, by default now"},
    "recent-only": {
        "action": "store_true",
        "help": "list only the documents of the last 7 or 30 days",
    },
    "max-entries": {"type": int, "help": "continue longer digests in further messages"},
    "anchor": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a day on which a weekly period starts",
    },
    "checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
}
_STREAM = ("input", "output", "checkpoint", "interval")


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _layout(args: Namespace) -> Layout:
    layout = REPORTING_LAYOUT if getattr(args, "keep_ids", True) else STANDARD_LAYOUT
    return replace(layout, date_patterns=tuple(args.date_pattern))


def _resolve_uploads_dir(spark: SparkSession, args: Namespace) -> str:
    if not Folder(spark, args.input).exists():
        raise ValueError(f"There is no folder {args.input}.")
    return args.input


def _read_sales_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    table = SalesTable(spark, args.input)
    return (
        table.watch()
        if table.day_names()
        else watch_table(spark, args.input, "sales_history")
    )


def _build_narrators(args: Namespace) -> Sequence[Narrator]:
    if args.model and not args.model_url:
        raise ValueError("--model needs --model-url.")
    return [
        ChatModel(name, args.model_url) for name in args.model
    ] or OFFLINE_TEXT_GENERATORS


def _count_by(rows: DataFrame, column: str) -> Summary:
    return dict(sorted(map(tuple, rows.groupBy(column).count().collect())))


def _report_summary(run: ReportRun) -> Summary:
    return (
        run.narratives.selectExpr(
            "count(*) AS periods", "count(llm_summary) AS narrated"
        )
        .first()
        .asDict()
    )


def _await_streams(*streams: StreamingQuery) -> Summary:
    """Wait until all streams have stopped, or one has failed."""
    while not all([stream.awaitTermination(1) for stream in streams]):
        pass
    return {
        "batches": sum(
            progress.numInputRows > 0 for progress in streams[-1].recentProgress
        )
    }


def ingest(spark: SparkSession, args: Namespace) -> Summary:
    """Validate and clean new CSV uploads, and append them to day folders."""
    ingestion = run_ingest(
        spark, _resolve_uploads_dir(spark, args), args.output, args.table, _layout(args)
    )
    return _count_by(ingestion.log.statuses(), "status")


def export(spark: SparkSession, args: Namespace) -> Summary:
    """Validate and clean new CSV uploads, and write each as one CSV file per day."""
    files = CsvExport(spark, args.output, args.date_pattern)
    files.export(list_uploads(spark, _resolve_uploads_dir(spark, args)))
    return _count_by(files.log.statuses(), "status")


def compact(spark: SparkSession, args: Namespace) -> Summary:
    """Merge the small files in the day folders of a sales table."""
    days = run_compaction(SalesTable(spark, args.input, args.table), args.max_rows)
    return (
        days.select(
            *(F.sum(name).alias(name) for name in ("files_before", "files_after"))
        )
        .first()
        .asDict()
    )


def catalog(spark: SparkSession, args: Namespace) -> Summary:
    """Merge the day folders in a listing of objects into the partition catalog."""
    known = (
        _read_parquet(spark, args.known, "catalog_partitions") if args.known else None
    )
    return _count_by(
        run_catalog_refresh(
            _read_parquet(spark, args.input, "bucket_objects"), args.output, known
        ),
        "action",
    )


def report(spark: SparkSession, args: Namespace) -> Summary:
    """Compute, export and narrate the reports of all history."""
    sales = (
        SalesTable(spark, args.sales) if "/" in args.sales else spark.table(args.sales)
    )
    run = run_reports(
        sales,
        args.output,
        args.mode,
        _build_narrators(args),
        parallel_calls=args.parallel_calls,
    )
    return _report_summary(run)


def publish(spark: SparkSession, args: Namespace) -> Summary:
    """Upsert the narratives in a log of model calls into the insight store."""
    return _count_by(
        InsightStore(spark, args.output).publish(
            _read_parquet(spark, args.input, "model_calls")
        ),
        "action",
    )


def documents(spark: SparkSession, args: Namespace) -> Summary:
    """Turn the insight files of a bucket into styled documents."""
    return _count_by(
        run_documents(spark, args.input, args.output, args.bucket_name).documents(),
        "status",
    )


def digest(spark: SparkSession, args: Namespace) -> Summary:
    """Put a digest of each bucket's report documents into the outbox."""
    if args.from_documents:
        objects = DocumentStore(spark, f"{args.input}/documents").listing()
    elif args.from_files:
        objects = list_files(spark, args.input, DOCUMENT_FOLDER).withColumn(
            "bucket_name", F.lit(args.bucket_name)
        )
    else:
        objects = _read_parquet(spark, args.input, "bucket_objects")
    run = run_digest(
        objects, args.output, args.as_of, args.recent_only, args.max_entries
    )
    return {"messages": run.messages.count(), "documents": run.document_count}


def chain(spark: SparkSession, args: Namespace) -> Summary:
    """Run every job in turn on new CSV uploads."""
    jobs = Chain(spark, args.output, args.bucket_name, args.table, _layout(args))
    if args.history:
        jobs.import_history(_read_parquet(spark, args.history, "sales_history"))
    run = jobs.run_on_folder(_resolve_uploads_dir(spark, args), _build_narrators(args))
    return _report_summary(run.reports) | {"documents": run.digest.document_count}


def stream_ingest(spark: SparkSession, args: Namespace) -> Summary:
    """Ingest CSV uploads as they arrive."""
    ingestion = Ingestion(spark, args.output, args.table, _layout(args))
    _await_streams(
        start_ingest(
            watch_uploads(spark, _resolve_uploads_dir(spark, args)),
            ingestion,
            args.checkpoint,
            args.interval,
        )
    )
    return _count_by(ingestion.log.statuses(), "status")


def stream_chain(spark: SparkSession, args: Namespace) -> Summary:
    """Ingest CSV uploads as they arrive, and refresh the exports, insights and documents that they affect."""
    live = StreamingPipeline(
        spark,
        args.output,
        args.bucket_name,
        args.anchor,
        args.table,
        _build_narrators(args),
        _layout(args),
    )
    _await_streams(
        *live.start(_resolve_uploads_dir(spark, args), args.checkpoint, args.interval)
    )
    return {
        "uploads": live.ingestion.log.statuses().count(),
        "documents": live.documents.listing().count(),
    }


def stream_actions(spark: SparkSession, args: Namespace) -> Summary:
    """Clean the uploads, and build the documents of the insights, that notices announce."""
    actions = NotificationHandler(
        ObjectStore(spark, args.objects, args.bucket_name), args.output, args.table
    )
    notices = {
        path.rstrip("/").rpartition("/")[2]: watch_table(spark, path, "storage_events")
        for path in args.notices
    }
    if len(notices) < len(args.notices):
        raise ValueError("The folders of --notices need different names.")
    _await_streams(*actions.start(notices, args.checkpoint, args.interval))
    return _count_by(actions.read(), "status")


def stream_routes(spark: SparkSession, args: Namespace) -> Summary:
    """Sort notices of new objects into one work queue per job."""
    notices = watch_table(spark, args.input, "storage_events")
    return _await_streams(
        start_routing(notices, args.output, args.checkpoint, args.interval)
    )


def stream_catalog(spark: SparkSession, args: Namespace) -> Summary:
    """Register the day folders that notices announce."""
    notices = watch_table(spark, args.input, "storage_events")
    return _await_streams(
        start_registration(
            notices,
            PartitionCatalog(spark, args.output),
            args.checkpoint,
            args.interval,
        )
    )


def stream_reports(spark: SparkSession, args: Namespace) -> Summary:
    """Keep the seven results, the export and the insight of every period current as sales arrive."""
    reports = LiveReports(
        spark, args.output, args.anchor, Publisher(args.output, _build_narrators(args))
    )
    return _await_streams(
        start_period_reports(
            _read_sales_stream(spark, args), reports, args.checkpoint, args.interval
        )
    )


def stream_city_days(spark: SparkSession, args: Namespace) -> Summary:
    """Keep running totals per day and city."""
    sales = _read_sales_stream(spark, args)
    return _await_streams(
        start_city_days(
            sales,
            get_city_daily_totals_table(spark, args.output),
            args.checkpoint,
            args.interval,
        )
    )


def stream_documents(spark: SparkSession, args: Namespace) -> Summary:
    """Turn insights into documents as they arrive."""
    if args.from_files:
        insights = watch_insight_files(spark, args.input, args.bucket_name)
    else:
        insights = watch_table(spark, args.input, "insight_files")
    return _await_streams(
        start_documents(
            insights, DocumentStore(spark, args.output), args.checkpoint, args.interval
        )
    )


def stream_digests(spark: SparkSession, args: Namespace) -> Summary:
    """Add newly listed documents to the digests of their Friday mailings."""
    objects = watch_table(spark, args.input, "bucket_objects")
    return _await_streams(
        start_mailings(
            objects,
            get_mailings_table(spark, args.output),
            args.checkpoint,
            args.interval,
        )
    )


def query(spark: SparkSession, args: Namespace) -> Summary:
    """Answer one of the ready-made queries about a folder of input tables."""
    result = all_queries()[args.name](spark, args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
    return {"columns": result.columns}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[[SparkSession, Namespace], Summary], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        return command

    add(ingest, "input", "output", "table", "keep-ids", "date-pattern")
    add(export, "input", "output", "date-pattern")
    add(compact, "input", "table", "max-rows")
    add(catalog, "input", "output", "known")
    add(report, "sales", "output", "mode", "model", "model-url", "parallel-calls")
    add(publish, "input", "output")
    add(documents, "input", "output", "bucket-name")
    add(
        digest,
        "input",
        "output",
        "from-documents",
        "from-files",
        "bucket-name",
        "as-of",
        "recent-only",
        "max-entries",
    )
    add(
        chain,
        "input",
        "output",
        "history",
        "table",
        "bucket-name",
        "date-pattern",
        "model",
        "model-url",
    )
    add(stream_ingest, *_STREAM, "table", "keep-ids", "date-pattern")
    add(
        stream_chain,
        *_STREAM,
        "anchor",
        "table",
        "bucket-name",
        "date-pattern",
        "model",
        "model-url",
    )
    add(
        stream_actions,
        "notices",
        "objects",
        "output",
        "checkpoint",
        "interval",
        "bucket-name",
        "table",
    )
    add(stream_routes, *_STREAM)
    add(stream_catalog, *_STREAM)
    add(stream_reports, *_STREAM, "anchor", "model", "model-url")
    add(stream_city_days, *_STREAM)
    add(stream_documents, *_STREAM, "from-files", "bucket-name")
    add(stream_digests, *_STREAM)
    asking = add(query, "input")
    asking.add_argument(
        "name", choices=all_queries(), metavar="name", help=", ".join(all_queries())
    )
    asking.add_argument(
        "--save",
        help="a new folder for the result in Parquet; without it, the first rows are shown",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its summary as a line of JSON."""
    args = _build_parser().parse_args(arguments)
    try:
        print(
            json.dumps(args.job(build_session(f"tillroll {args.job.__name__}"), args))
        )
    except (ValueError, AnalysisException) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    return 0
