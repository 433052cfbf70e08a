"""Command-line interface. Run with ``python -m tillroll COMMAND`` or through ``spark-submit``."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from inspect import signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.catalog import get_named_queries
from tillroll.operators.constraints import ConstraintError
from tillroll.operators.flatten import flatten_export, inject_defects
from tillroll.plans import erasure, ingest, load, merge, reports, withdrawal
from tillroll.session import get_spark
from tillroll.sources import export_csv
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.stored_model import open_model
from tillroll.streaming.runner import ForeignProgressError

_HELP = {
    "exports": "folder of CSV exports, taken in name order",
    "model": "location of the stored model",
    "reports": "location of the report tables",
    "landing": "location of the landing table and its ledger",
    "destination": "location of the CSV export",
    "published": "a location that a job has published to",
    "table": "name of a table in that location",
    "statement": "Spark SQL over customers, products, invoices and invoice_lines",
    "name": "a name that the list command prints",
    "data_dir": "folder with the input tables as NAME.parquet",
    "location": "where the stream keeps its tables and its progress",
}


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the stored model with one built from CSV exports."""
    audit = load.load_folder(spark, options.exports, options.model, options.strict)
    _warn_rejected_files(spark, options)
    return audit


def _warn_rejected_files(spark: SparkSession, options: Namespace) -> None:
    """Print up to ``options.rows`` warnings for files that the load fully or partially rejected."""
    rejection_counts = (
        Snapshot.latest(spark, options.model)
        .read("refused_records")
        .groupBy("file_no", "problem")
        .count()
    )
    if first_rejections := rejection_counts.orderBy("file_no").take(options.rows):
        file_names = export_csv.list_file_names(spark, options.exports)
        for file_no, problem, count in first_rejections:
            message = (
                "refused for its header"
                if problem == "bad_header"
                else f"{count} ragged record(s) left out"
            )
            print(f"warning: {file_names[file_no - 1]}: {message}", file=sys.stderr)
        print("warning: the table refused_records lists all refusals", file=sys.stderr)


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge invoices from additional CSV exports into the stored model."""
    records = export_csv.read_folder(spark, options.exports)
    export = export_csv.records_to_export(records)
    rejected_records = export_csv.refused_records(records)
    if options.replace_resent:
        return (
            merge.replace_resent_invoices(export, options.model, rejected_records)
            .groupBy("origin")
            .count()
        )
    return merge.merge_export(export, options.model, rejected_records)


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest new records from files added since the last run, and print the ingestion ledger."""
    return (
        ingest.ingest_folder(spark, options.exports, options.landing)
        .drop("digest")
        .orderBy(F.desc("file_no"))
    )


def _withdraw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Roll back the given source files from the stored model, and count the changes."""
    file_names = export_csv.list_file_names(spark, options.exports)
    if missing_files := set(options.files).difference(file_names):
        raise FileNotFoundError(
            f"There is no file {min(missing_files)} in {options.exports}."
        )
    files_to_withdraw = export_csv.number_files(spark, file_names).filter(
        F.col("file_name").isin(options.files)
    )
    changes = withdrawal.withdraw_files(
        export_csv.read_folder(spark, options.exports), files_to_withdraw, options.model
    )
    return changes.groupBy("table_name", "action").count()


def _erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete customers with no invoices since the cutoff, and reassign their invoices to the guest customer."""
    return erasure.erase_inactive_customers(
        spark, options.model, options.cutoff
    ).orderBy("customer_id")


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the nine standard reports."""
    return reports.run_reports(spark, options.model, options.reports)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the model and write the reports; a rerun on the same files skips the load."""
    run_log = reports.run_pipeline_from_folder(
        spark, options.exports, options.model, options.reports
    )
    _warn_rejected_files(spark, options)
    return run_log


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the stored model as a flat CSV export, and print the output directory."""
    model = open_model(spark, options.model)
    export = (
        flatten_export(model)
        if options.defects is None
        else inject_defects(model, options.defects)
    )
    print(export_csv.write_export(export, options.destination))


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement against the stored model."""
    return open_model(spark, options.model).sql(options.statement)


def _show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read a published table, such as a report or the quarantine table, in write order."""
    table = Snapshot.latest(spark, options.published).read(options.table)
    return table.orderBy("_metadata.file_path", "_metadata.row_index")


def _stale(spark: SparkSession, options: Namespace) -> None:
    """Print the directories in a location that the latest snapshot no longer references."""
    for folder in Snapshot.latest(spark, options.published).stale_folders():
        print(folder)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    query_kwargs = {"location": options.location} if options.location else {}
    return get_named_queries()[options.name](spark, options.data_dir, **query_kwargs)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a streaming query's tables from files added since its last run."""
    return _query(spark, options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillroll", description="Load, check and analyse retail invoices on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.set_defaults(output=None, location=None, rows=25)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, help=_HELP[argument])
        return subparser

    add_command("load", _load, "exports", "model").add_argument(
        "--strict",
        action="store_true",
        help="abort on anything malformed instead of quarantining it",
    )
    add_command("merge", _merge, "exports", "model").add_argument(
        "--replace-resent",
        action="store_true",
        help="let a re-sent invoice replace the stored one",
    )
    add_command("ingest", _ingest, "exports", "landing")
    add_command("withdraw", _withdraw, "exports", "model").add_argument(
        "files", nargs="+", help="names of faulty files"
    )
    add_command("erase", _erase, "model").add_argument(
        "cutoff", type=datetime.fromisoformat, help="such as 2023-01-01"
    )
    add_command("report", _report, "model", "reports")
    add_command("run", _run, "exports", "model", "reports")
    add_command("export", _export, "model", "destination").add_argument(
        "--defects",
        type=int,
        metavar="SEED",
        help="add defects at known rates, to test a load with",
    )
    query_parser = add_command("query", _query, "name", "data_dir")
    query_parser.add_argument(
        "--location", help="keep the tables that the query publishes here"
    )
    for command_parser in (
        add_command("show", _show, "published", "table"),
        add_command("sql", _sql, "model", "statement"),
        query_parser,
        add_command("stream", _stream, "name", "data_dir", "location"),
    ):
        command_parser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        command_parser.add_argument(
            "--rows", type=int, default=25, help="how many rows to print otherwise"
        )
    add_command("stale", _stale, "published")
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the command or any report failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0
    if "name" in options and options.name not in get_named_queries():
        parser.error(f"there is no query named {options.name!r}")
    if options.command == "stream" and not options.name.startswith("stream_"):
        parser.error(f"{options.name} isn't a stream; run it with the query command")
    if (
        options.location
        and "location" not in signature(get_named_queries()[options.name]).parameters
    ):
        parser.error(
            f"{options.name} publishes no tables; keep its result with --output"
        )

    try:
        result = options.action(get_spark(options.master), options)
    except (
        load.MalformedExportError,
        ConstraintError,
        ForeignProgressError,
        AnalysisException,
        OSError,
    ) as error:
        print(f"{parser.prog}: error: {error}", file=sys.stderr)
        return 1
    if options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
    return int(
        options.command in ("report", "run")
        and not result.filter(F.isnotnull("error")).isEmpty()
    )
