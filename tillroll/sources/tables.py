"""Readers for the input tables. Each is stored in the data directory as a ``NAME.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import Model
from tillroll.schema import MODEL_SCHEMAS, SCHEMAS

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export to be loaded."""
    return read_table(spark, data_dir, "raw_export")


def read_model(spark: SparkSession, data_dir: str) -> Model:
    """Read the four model tables."""
    return Model(**{name: read_table(spark, data_dir, name) for name in MODEL_SCHEMAS})


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of its existing files and any added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source requires a directory or a glob. This glob matches both single-file and directory tables.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
