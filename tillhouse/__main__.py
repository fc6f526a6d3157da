"""Command-line interface. See ``python -m tillhouse --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, localtimestamp

from tillhouse.jobs import all_jobs
from tillhouse.plans.intake.incremental import (
    FILE_LEDGER,
    LOADED_SALES,
    load_folder,
    build_load_report,
)
from tillhouse.plans.layers.bronze import as_records, raw_sales
from tillhouse.plans.layers.refresh import RefreshFailed, refresh, table_totals
from tillhouse.plans.layers.silver import CleaningConfig
from tillhouse.plans.upkeep.releases import (
    ReleaseFailed,
    publish_release,
    get_published_metrics,
    roll_back,
)
from tillhouse.session import build_session
from tillhouse.settings import Period
from tillhouse.sources.bin_packing import compact_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import TARGET_FILE_BYTES, compact
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import start_file_ingest
from tillhouse.streaming.refresh import start_refresh
from tillhouse.streaming.runtime import AVAILABLE_NOW, Trigger, finish


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.name)
    options = {
        "infer_types": args.infer_types,
        "conventions": CleaningConfig(float_money=args.float_money),
    }
    report = refresh(
        warehouse, args.source, args.start_date, args.end_date, args.at, **options
    )
    print(f"kept {report.kept} records and dropped {report.dropped}")
    table_totals(warehouse).show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.name)
    load_folder(warehouse, args.source, args.load_number)
    build_load_report(warehouse).filter(col("load_number") == args.load_number).show(
        truncate=False
    )


def _trigger(args: argparse.Namespace) -> Trigger:
    return {"processingTime": args.every} if args.every else AVAILABLE_NOW


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    finish(
        *start_file_ingest(
            Warehouse(spark, args.warehouse, args.name),
            args.source,
            trigger=_trigger(args),
        )
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.name)
    period = Period.parse(args.start_date, args.end_date)
    finish(
        *start_refresh(
            warehouse,
            args.source,
            period,
            trigger=_trigger(args),
            target_bytes=args.target_bytes,
        )
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.name)
    period = Period.parse(args.start_date, args.end_date)
    run_time = args.at or spark.range(1).select(localtimestamp()).first()[0]
    raw_df = materialize(as_records(raw_sales(spark, args.source, run_time)))
    print(
        f"readers now see release {publish_release(warehouse, raw_df, run_time, period, run_time)}"
    )
    get_published_metrics(warehouse).show()


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"readers now see release {roll_back(Warehouse(spark, args.warehouse, args.name))}"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    report = compact(spark, args.source, args.target, args.target_bytes)
    print(
        f"{report.rows} rows, from {report.files_before} files to {report.files_after}"
    )


def _compact_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.name)
    report = compact_table(
        warehouse, LOADED_SALES, warehouse.last_batch(FILE_LEDGER), args.target_bytes
    )
    print(
        f"rewrote {report.rows} rows, from {report.files_before} files to {report.files_after}"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job, options = all_jobs()[args.job], {}
    if args.warehouse and "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = Warehouse(spark, args.warehouse, args.name)
    result_df = job(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Clean till data and report on it, with Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, description: str, warehouse_required: bool | None = None
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=description, description=description)
        sub.set_defaults(action=action)
        if warehouse_required is not None:
            sub.add_argument(
                "--warehouse",
                required=warehouse_required,
                help="folder that holds the tables",
            )
            sub.add_argument(
                "--name",
                default="tillhouse",
                help="prefix of the databases (default: %(default)s)",
            )
        return sub

    def add_refresh_command(
        name: str, action, description: str
    ) -> argparse.ArgumentParser:
        sub = add_command(name, action, description, warehouse_required=True)
        sub.add_argument("--source", required=True, help="folder of CSV files")
        sub.add_argument(
            "--start-date", required=True, help="first day of the calendar"
        )
        sub.add_argument("--end-date", required=True, help="last day of the calendar")
        return sub

    sub = add_refresh_command(
        "refresh", _refresh, "rebuild all eight tables from a folder of CSV files"
    )
    sub.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="run time, which dates undated sales (default: now)",
    )
    sub.add_argument(
        "--infer-types",
        action="store_true",
        help="type the raw columns; all headers must be equal",
    )
    sub.add_argument(
        "--float-money",
        action="store_true",
        help="hold money as 32-bit floats, not exact decimals",
    )

    sub = add_refresh_command(
        "follow",
        _follow,
        "keep all eight tables current from the CSV files that are new in a folder",
    )
    sub.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )
    sub.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    sub = add_refresh_command(
        "release",
        _release,
        "publish the silver and gold tables of a full reload together",
    )
    sub.add_argument(
        "--at", type=datetime.fromisoformat, help="time of the reload (default: now)"
    )
    add_command(
        "roll-back",
        _rollback,
        "show readers the previous release again",
        warehouse_required=True,
    )

    sub = add_command(
        "load",
        _load,
        "append new CSV files, skipping copies of earlier ones",
        warehouse_required=True,
    )
    sub.add_argument("--source", required=True, help="folder of CSV files")
    sub.add_argument(
        "--load-number",
        type=int,
        required=True,
        help="recorded in the ledger with each file",
    )

    sub = add_command(
        "watch",
        _watch,
        "append the CSV files that are new in a folder, each once",
        warehouse_required=True,
    )
    sub.add_argument("--source", required=True, help="folder of CSV files")
    sub.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )

    sub = add_command(
        "compact",
        _compact,
        "rewrite a folder of small Parquet files as a new one with large files",
    )
    sub.add_argument("source")
    sub.add_argument("target")
    sub.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    description = "fold the small files that loads have appended into large ones"
    sub = add_command(
        "compact-loads", _compact_loads, description, warehouse_required=True
    )
    sub.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    sub = add_command(
        "run", _run, "run a job over a folder of input tables", warehouse_required=False
    )
    sub.add_argument(
        "job", choices=sorted(all_jobs()), metavar="job", help="see the command: jobs"
    )
    sub.add_argument("--data", required=True, help="folder of input tables")
    sub.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )

    add_command("jobs", None, "list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (ValueError, FileExistsError, RefreshFailed, ReleaseFailed) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
