"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, allows column pruning in later steps, and gives
the optimizer accurate size statistics. Only directories created here, with a unique random name, are ever deleted.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.session import configured
from tillroll.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, label: str, scoped: bool = True) -> str:
    """Create an empty folder that is deleted on application exit or, if ``scoped``, when the enclosing ``scope`` ends."""
    folder = f"{_shared_root(spark).rstrip('/')}/tillroll-{label}-{uuid4().hex}"
    file_system, hadoop_path = files.get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if scoped and (exit_stack := _cleanup_stack.get()) is not None:
        exit_stack.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Intended for jobs that publish their results."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table and return a DataFrame that reads from it."""
    return _write(rows, create_scratch_folder(rows.sparkSession, "rows"))


def _write(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    table = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    _scratch_folders[table] = folder
    return table


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed, such as a previous iteration's. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            file_system, hadoop_path = files.get_fs_and_path(table.sparkSession, folder)
            file_system.delete(hadoop_path, True)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate data.

    Each step's shuffle files are deleted as soon as its scratch table is written. The scratch tables are deleted
    once the final result is written.
    """
    folder = create_scratch_folder(spark, "rows")
    with scope(), configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return _write(job(), folder)
