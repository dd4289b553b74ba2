"""Load, clean and report retail invoice lines on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import DataQualityError, TillrollError
from tillroll.functions.parsing import DATE_LAYOUTS
from tillroll.plans import (
    cleaning,
    compaction,
    erasure,
    full_run,
    incremental,
    loading,
    publishing,
    refreshing,
    star_schema,
)
from tillroll.plans.tables import CLEAN, read_raw_table
from tillroll.queries import discover_queries
from tillroll.schemas import DELIVERED_LINES_SCHEMA, RAW_LINES_SCHEMA
from tillroll.scratch import cleanup_scratch
from tillroll.session import build_session
from tillroll.sources.database import Database
from tillroll.sources.files import create_file_stream_reader
from tillroll.sources.staging import write_staging_files
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import ingest, reports, sessions

log = logging.getLogger("tillroll")

Command = Callable[[SparkSession, argparse.Namespace], None]

# Streaming jobs that read a Parquet directory: job name -> (job builder, input schema).
_LINE_STREAMS = {
    "clean-sales": (ingest.clean_sales, RAW_LINES_SCHEMA),
    "sales-by-country": (reports.sales_by_country, RAW_LINES_SCHEMA),
    "customer-summary": (reports.customer_summary, RAW_LINES_SCHEMA),
    "clock-hour-sales": (reports.clock_hour_sales, RAW_LINES_SCHEMA),
    "order-sessions": (sessions.order_sessions, RAW_LINES_SCHEMA),
    "delivery-quality": (reports.delivery_quality, DELIVERED_LINES_SCHEMA),
    "latest-invoices": (reports.latest_invoices, DELIVERED_LINES_SCHEMA),
}
_WORKBOOK_STREAM = "load-workbooks"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        args.command(spark, args)
    except TillrollError as exc:
        log.error("%s", exc)
        return 1
    finally:
        cleanup_scratch(spark)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline, from loading invoice lines to publishing reports and chart data."""
    warehouse = _get_warehouse(spark, args)
    load = partial(_load, spark, args)
    database = Database.from_session(spark) if args.to_database else None
    stages = full_run.build_report_stages(warehouse, load, database, args.single_file)
    full_run.run_stages(warehouse, stages, args.run_id)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the raw table with the source data."""
    warehouse = _get_warehouse(spark, args)
    source = args.source
    by_month = args.by_month
    match args.format:
        case "xlsx":
            loading.load_workbooks(warehouse, source, args.date_layouts, by_month)
        case "tsv":
            loading.bulk_load(warehouse, source, args.strict, by_month)
        case "parquet":
            source_dfs = [spark.read.parquet(source, mergeSchema=True)]
            loading.load_frames(warehouse, source_dfs, args.date_layouts, by_month)
        case "jdbc":
            raw_df = loading.extract_raw_table(
                spark, Database.from_session(spark), source
            )
            loading.replace_raw_table(warehouse, raw_df, by_month)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw table as tab-separated staging files."""
    write_staging_files(read_raw_table(_get_warehouse(spark, args)), args.folder)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store and log data quality metrics for the raw table."""
    warehouse = _get_warehouse(spark, args)
    cleaning.store_profile(warehouse, read_raw_table(warehouse))


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the clean table from the raw table."""
    warehouse = _get_warehouse(spark, args)
    cleaning.store_clean_table(warehouse, read_raw_table(warehouse))
    if args.quarantine:
        cleaning.store_rejected_lines(warehouse, read_raw_table(warehouse))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the five reports and the chart data from the clean table."""
    warehouse = _get_warehouse(spark, args)
    publishing.publish_reports(warehouse, args.single_file)
    publishing.store_charts(warehouse)
    if args.to_database:
        publishing.copy_to_database(warehouse, Database.from_session(spark))


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile each report with its CSV export and the clean table, failing on a mismatch."""
    if not publishing.verify_reports(_get_warehouse(spark, args)):
        raise DataQualityError("The published reports do not reconcile")


def _star_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the fact and dimension tables from the clean table."""
    warehouse = _get_warehouse(spark, args)
    star_schema.publish_star_schema(warehouse, warehouse.read(CLEAN))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the reports and chart data from changes to the clean table."""
    warehouse = _get_warehouse(spark, args)
    refreshing.refresh_reports(warehouse, single_file=args.single_file)
    publishing.store_charts(warehouse)
    if args.to_database:
        publishing.copy_to_database(warehouse, Database.from_session(spark))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert delivered invoices into the clean table and refresh the reports."""
    incremental.upsert_invoices(
        _get_warehouse(spark, args), _read_deliveries(spark, args)
    )
    _refresh(spark, args)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back merged deliveries that arrived after a timestamp and refresh the reports."""
    _write_or_show(
        incremental.roll_back_merges(_get_warehouse(spark, args), args.time), args
    )
    _refresh(spark, args)


def _as_of(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the clean table, excluding merged deliveries that arrived after a timestamp."""
    _write_or_show(incremental.read_as_of(_get_warehouse(spark, args), args.time), args)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the customer IDs listed in erasure requests from the stored tables and reports."""
    erasure.erase_customers(
        _get_warehouse(spark, args), spark.read.parquet(args.requests)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the clean table's small files into larger ones."""
    compaction.compact(_get_warehouse(spark, args), CLEAN, args.target_bytes)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append delivered lines that are not already in the clean table."""
    appended_df = incremental.append_new_lines(
        _get_warehouse(spark, args), _read_deliveries(spark, args)
    )
    log.info("Added %d lines", appended_df.count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from new files in a directory."""
    if args.job == _WORKBOOK_STREAM:
        job = ingest.load_workbooks(spark, args.folder, args.location)
    else:
        build_job, schema = _LINE_STREAMS[args.job]
        job = build_job(
            create_file_stream_reader(spark, schema).parquet(args.folder), args.location
        )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        _write_or_show(job.catch_up(), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _read_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(DELIVERED_LINES_SCHEMA).parquet(args.deliveries)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=50)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="NAME=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of all tables and exports"
    )
    warehouse_parser.add_argument(
        "--namespace", default=Warehouse.namespace, help="their catalog namespace"
    )
    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "source", help="a folder of files, or for jdbc the name of a table"
    )
    load_parser.add_argument(
        "--format", choices=["xlsx", "tsv", "parquet", "jdbc"], default="xlsx"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad line of a tsv file"
    )
    load_parser.add_argument(
        "--by-month", action="store_true", help="partition the raw table"
    )
    load_parser.add_argument(
        "--date-layouts",
        nargs="+",
        choices=DATE_LAYOUTS,
        default=(),
        help="also read such dates",
    )
    publish_parser = argparse.ArgumentParser(add_help=False)
    publish_parser.add_argument(
        "--single-file", action="store_true", help="one CSV file per report"
    )
    publish_parser.add_argument(
        "--to-database", action="store_true", help="also copy over JDBC"
    )
    deliveries_parser = argparse.ArgumentParser(add_help=False)
    deliveries_parser.add_argument(
        "deliveries", help="Parquet files of delivered lines"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the whole result, in place of a preview"
    )

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser, epilog=None
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_run_arg = add_command(
        "run", _run, warehouse_parser, load_parser, publish_parser
    )
    add_run_arg(
        "--run-id", help="a name for this run; give it again to resume after a failure"
    )

    add_export_arg = add_command("export", _export, warehouse_parser)
    add_export_arg("folder", help="the folder whose earlier export is replaced")

    add_clean_arg = add_command("clean", _clean, warehouse_parser)
    add_clean_arg(
        "--quarantine",
        action="store_true",
        help="also store the removed rows with reasons",
    )

    add_roll_back_arg = add_command(
        "roll-back", _roll_back, warehouse_parser, publish_parser, output_parser
    )
    add_roll_back_arg(
        "time",
        type=datetime.fromisoformat,
        help="the restore point, as 2025-03-15T08:00",
    )

    add_as_of_arg = add_command("as-of", _as_of, warehouse_parser, output_parser)
    add_as_of_arg(
        "time",
        type=datetime.fromisoformat,
        help="the earlier time, as 2025-03-15T08:00",
    )

    add_erase_arg = add_command("erase", _erase, warehouse_parser)
    add_erase_arg("requests", help="Parquet files with a customer_id column")

    add_compact_arg = add_command("compact", _compact, warehouse_parser)
    add_compact_arg(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="the file size",
    )

    add_command("load", _load, warehouse_parser, load_parser)
    add_command("profile", _profile, warehouse_parser)
    add_command("publish", _publish, warehouse_parser, publish_parser)
    add_command("verify", _verify, warehouse_parser)
    add_command("star-schema", _star_schema, warehouse_parser)
    add_command("refresh", _refresh, warehouse_parser, publish_parser)
    add_command("merge", _merge, warehouse_parser, deliveries_parser, publish_parser)
    add_command("append", _append, warehouse_parser, deliveries_parser)

    add_stream_arg = add_command("stream", _stream, output_parser)
    add_stream_arg("job", choices=[_WORKBOOK_STREAM, *_LINE_STREAMS])
    add_stream_arg("folder", help="the folder to watch")
    add_stream_arg("location", help="the folder of the job's table and checkpoint")
    add_stream_arg(
        "--every", metavar="INTERVAL", help="keep running, for example every '1 minute'"
    )

    query_help = (
        f"  {name}\n      {query.__doc__}"
        for name, query in sorted(discover_queries().items())
    )
    add_query_arg = add_command(
        "query", _query, output_parser, epilog="\n".join(["queries:", *query_help])
    )
    add_query_arg(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    add_query_arg("data_dir", help="the folder of the input tables")
    return parser
