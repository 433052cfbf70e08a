"""Read and write CSV exports with headers, preserving field text exactly.

``spark.read.csv`` applies one column order to all files, doesn't number records and can't distinguish a missing
field from an empty one. Ingestion needs all three, so files are read as text and parsed by ``csv_text``.

The readers return *records*: ``file_no``, ``record_no``, the eight fields and, for invalid records, ``problem``
and ``record_text``. Record 0 is the header and represents the file itself, even when the file is empty.
"""

import codecs
import math
import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.generators import with_pushdown_barrier
from tillroll.functions.numbers import zero_if_null
from tillroll.functions.windows import rows_before
from tillroll.operators.combine import broadcast_if_small, union_by_name
from tillroll.operators.ordering import with_weighted_range_bucket
from tillroll.schema import EXPORT_FIELDS, EXPORT_HEADER
from tillroll.session import (
    get_broadcast_threshold,
    saturates_cluster,
    get_shuffle_partitions,
)
from tillroll.sources import csv_text, files
from tillroll.sources.scratch import materialize
from tillroll.sources.snapshots import Snapshot

# Files above this size are read in parallel input splits rather than by a single task. The result is the same.
WHOLE_FILE_BYTES = 32 * 1024**2

# Size of the ``src_seq`` range that ``records_to_export`` reserves for each file.
_RECORDS_PER_FILE = 10**15

# Spark pads part file numbers to five digits. Beyond that, file name order would no longer match row order.
_MAX_PART_FILES = 100_000

# Folders created by ``write_export`` in this run. It never deletes any others.
_written_folders: set[str] = set()


def parse_files(export_files: DataFrame) -> DataFrame:
    """Parse files, given as rows of ``file_no`` and ``csv_text``, into records.

    Large tables are parsed without a shuffle. Small ones may be a single row group, so they are repartitioned first.
    """
    if not saturates_cluster(export_files):
        export_files = export_files.repartition(
            export_files.sparkSession.sparkContext.defaultParallelism, "file_no"
        )
    return _parse_whole_files(export_files)


def _parse_whole_files(export_files: DataFrame) -> DataFrame:
    record_arrays = export_files.select(
        "file_no", csv_text.split_records(F.col("csv_text")).alias("texts")
    )
    with_layout = record_arrays.withColumn(
        "header", csv_text.split_fields(F.get("texts", 0))
    ).withColumn("layout", _header_field_positions())
    records = with_layout.select(
        "file_no",
        "layout",
        F.posexplode_outer("texts").alias("record_no", "record_text"),
    )
    return _extract_fields(records.fillna(0, "record_no"))


def resolve_export_folder(spark: SparkSession, folder: str) -> str:
    """Return the latest export folder that ``write_export`` published under ``folder``, or else ``folder`` itself."""
    snapshot = Snapshot.latest(spark, folder)
    return snapshot.paths("export")[0] if "export" in snapshot else folder


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's file names, sorted. Like Spark, skip names that start with an underscore or a dot."""
    paths = spark.read.text(resolve_export_folder(spark, folder)).inputFiles()
    return sorted(unquote(path.rpartition("/")[2]) for path in paths)


def number_files(
    spark: SparkSession, names: Sequence[str], first: int = 1
) -> DataFrame:
    """Return a DataFrame of ``file_no`` and ``file_name``, numbering the names sequentially from ``first``."""
    return spark.createDataFrame(
        pa.table({"file_no": range(first, first + len(names)), "file_name": names})
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    names: Sequence[str] | None = None,
    first: int = 1,
) -> DataFrame:
    """Read a folder's UTF-8 CSV files of any size into records, numbering the files in name order.

    If ``names`` is given, only those files are read, in that order.
    """
    folder = resolve_export_folder(spark, folder)
    paths = (
        [folder]
        if names is None
        else [f"{folder}/{_escape_glob(name)}" for name in names]
    )
    names = list_file_names(spark, folder) if names is None else names
    if not names:
        raise FileNotFoundError(f"There are no files to read in {folder}.")
    file_index = number_files(spark, names, first)
    is_large = F.col("_metadata.file_size") > max(
        whole_file_bytes, len(codecs.BOM_UTF8)
    )
    small_files = (
        spark.read.text(paths, wholetext=True)
        .filter(~is_large)
        .select(_decode_file_name(), "value")
    )
    # Spark's file scans skip empty files, but those must be reported too.
    scanned_files = (
        spark.read.format("binaryFile").load(paths).select(_decode_file_name())
    )
    empty_files = file_index.join(scanned_files, "file_name", "left_anti").withColumn(
        "value", F.lit("")
    )
    if len(names) <= _MAX_PART_FILES and get_broadcast_threshold(spark) >= 0:
        # Without the broadcast hint, joining to a long file list would shuffle all the file contents.
        file_index = F.broadcast(file_index)
    whole_files = union_by_name(
        [small_files.join(file_index, "file_name"), empty_files]
    ).withColumnRenamed("value", "csv_text")
    records = _parse_whole_files(whole_files)

    large_file_lines = spark.read.text(paths, lineSep="\n").filter(is_large)
    if large_file_lines.isEmpty():
        return records
    lines = large_file_lines.select(
        _decode_file_name(), "value", *csv_text.line_position_columns()
    ).join(file_index, "file_name")
    raw_records = csv_text.assemble_records(lines.drop("file_name"))
    headers = raw_records.filter(F.col("record_no") == 0).withColumn(
        "header", csv_text.split_fields(F.col("record_text"))
    )
    layouts = materialize(
        headers.select("file_no", _header_field_positions().alias("layout"))
    )
    return union_by_name(
        [records, _extract_fields(raw_records.join(layouts, "file_no"))]
    )


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that Spark treats the file name literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def _decode_file_name() -> Column:
    return F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _header_field_positions() -> Column:
    """Return each export field's 1-based position in ``header``, or null unless it has exactly those eight fields."""
    header_names = F.transform("header", csv_text.unquoted)
    positions = F.array(
        *(
            F.array_position(header_names, header_name).cast("int")
            for header_name in EXPORT_HEADER.values()
        )
    )
    return F.when(
        (F.size("header") == len(EXPORT_HEADER)) & (F.array_min(positions) > 0),
        positions,
    )


def _extract_fields(records: DataFrame) -> DataFrame:
    has_bad_header = F.isnull("layout")
    problem = F.when(has_bad_header, "bad_header").when(
        F.size("fields") != len(EXPORT_FIELDS), "ragged_record"
    )
    return (
        records.filter(~has_bad_header | (F.col("record_no") == 0))
        .select(
            "*",
            with_pushdown_barrier(fields=csv_text.split_fields(F.col("record_text"))),
        )
        .withColumns(
            {
                name: F.try_element_at("fields", F.col("layout")[i])
                for i, name in enumerate(EXPORT_FIELDS)
            }
        )
        .select(
            "file_no",
            F.col("record_no").cast("long"),
            *(csv_text.unquoted(F.col(name)).alias(name) for name in EXPORT_FIELDS),
            problem.alias("problem"),
            F.when(problem.isNotNull(), F.coalesce("record_text", F.lit(""))).alias(
                "record_text"
            ),
        )
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the data records with eight fields and a valid file header. Values are unquoted but otherwise raw."""
    valid_records = records.filter(F.isnull("problem") & (F.col("record_no") > 0))
    return valid_records.select("file_no", "record_no", *EXPORT_FIELDS)


def refused_records(records: DataFrame) -> DataFrame:
    """Return the rejects: empty files, files with an invalid header and records with the wrong field count."""
    return records.filter(F.isnotnull("problem")).select(
        "file_no", "record_no", "problem", "record_text"
    )


def records_to_export(records: DataFrame) -> DataFrame:
    """Combine the valid records into one export, with a ``src_seq`` that orders them by file and then by record."""
    src_seq = F.col("file_no").cast("decimal(19,0)") * _RECORDS_PER_FILE + F.col(
        "record_no"
    )
    return filter_valid_records(records).withColumn("src_seq", src_seq)


def with_source_position(rows: DataFrame) -> DataFrame:
    """Recover ``file_no`` and ``record_no`` from the ``src_seq`` assigned by ``records_to_export``."""
    record_no = F.pmod("src_seq", F.lit(_RECORDS_PER_FILE))
    file_no = F.call_function(
        "div", F.col("src_seq") - record_no, F.lit(_RECORDS_PER_FILE)
    )
    return rows.withColumns({"file_no": file_no, "record_no": record_no.cast("long")})


def write_export(export: DataFrame, location: str) -> str:
    """Publish an export as CSV files, replacing the previous export at ``location``, and return the output folder.

    Reading the files in name order yields rows by ascending ``src_seq``. Nulls are written as empty strings.
    A previous export from this run is deleted. One from an earlier run is no longer read and is listed as stale.
    """
    spark = export.sparkSession
    sorted_export = _partition_by_file_size(export).sortWithinPartitions("src_seq")
    snapshot = Snapshot.latest(spark, location)
    folder = snapshot.fresh_folder("export")
    output_df = sorted_export.select(
        *(F.col(name).alias(header_name) for name, header_name in EXPORT_HEADER.items())
    )
    output_df.write.csv(
        f"{location}/{folder}",
        header=True,
        encoding="UTF-8",
        lineSep="\n",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    superseded_paths = snapshot.paths("export") if "export" in snapshot else []
    snapshot.define("export", [folder], output_df.schema)
    snapshot.publish()
    _written_folders.update(snapshot.paths("export"))
    for stale_path in _written_folders.intersection(superseded_paths):
        file_system, hadoop_path = files.get_fs_and_path(spark, stale_path)
        file_system.delete(hadoop_path, True)
    return f"{location}/{folder}"


def _partition_by_file_size(export: DataFrame) -> DataFrame:
    """Range-partition by ``src_seq``, targeting half of ``WHOLE_FILE_BYTES`` per file so that reads need no shuffle.

    By default, Spark balances partitions by row count, not bytes. The other half is headroom for quoting and variance.
    """
    spark = export.sparkSession
    row_bytes = sum(zero_if_null(F.octet_length(name)) + 1 for name in EXPORT_FIELDS)
    (total_bytes,) = export.agg(zero_if_null(F.sum(row_bytes))).first()
    num_partitions = math.ceil(2 * total_bytes / WHOLE_FILE_BYTES)
    if num_partitions <= 1 and get_shuffle_partitions(spark) <= _MAX_PART_FILES:
        return export.repartitionByRange("src_seq")
    num_partitions = min(
        max(num_partitions, spark.sparkContext.defaultParallelism), _MAX_PART_FILES
    )
    return with_weighted_range_bucket(
        export, "src_seq", row_bytes, total_bytes, num_partitions, "_file"
    ).repartitionById(num_partitions, "_file")


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest export published by ``write_export``, with ``record_no`` numbered consecutively across files."""
    records = read_folder(spark, location)
    preceding_files = rows_before([], "file_no")
    record_counts = records.groupBy("file_no").agg(F.max("record_no").alias("size"))
    offsets = record_counts.select(
        "file_no", zero_if_null(F.sum("size").over(preceding_files)).alias("offset")
    )
    rows = filter_valid_records(records).join(
        broadcast_if_small(offsets, _MAX_PART_FILES), "file_no"
    )
    return rows.select(
        (F.col("offset") + F.col("record_no")).alias("record_no"), *EXPORT_FIELDS
    )
