"""Readers for the corpus tables, stored as ``NAME.parquet`` in a single directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` belongs to the given fold. Uses CRC32 so that other tools can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding held-out documents."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )
