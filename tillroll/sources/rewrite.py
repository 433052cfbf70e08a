"""Copy-on-write deletes for published tables, rewriting only the files that contain matching rows."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.snapshots import Snapshot


def delete_keys(snapshot: Snapshot, keys_by_table: Mapping[str, DataFrame]) -> None:
    """Delete the rows matching each table's given keys from the next snapshot version.

    A single scan of the key column finds the affected files, so a small correction rewrites only a few of them.
    All other files are shared with the previous version.
    """
    deletions = {
        table: partial(_delete_from_table, snapshot, table, keys)
        for table, keys in keys_by_table.items()
    }
    run_concurrently(snapshot.spark, deletions)


def _delete_from_table(snapshot: Snapshot, table: str, keys: DataFrame) -> None:
    table_df = snapshot.read(table)
    matched_df = table_df.select(*keys.columns, "_metadata.file_path").join(
        keys, keys.columns, "left_semi"
    )
    affected_files = {
        _url_to_hadoop_path(row.file_path)
        for row in matched_df.select("file_path").distinct().collect()
    }
    if not affected_files:
        return

    paths, affected_folders = [], {file.rpartition("/")[0] for file in affected_files}
    for path in snapshot.paths(table):
        paths += (
            map(_url_to_hadoop_path, snapshot.read(table, [path]).inputFiles())
            if path in affected_folders
            else [path]
        )
    if unmatched_files := affected_files.difference(paths):
        raise ValueError(
            f"{min(unmatched_files)} holds rows of {table!r}, but isn't found among its files."
        )
    location_prefix = f"{files.qualify_path(snapshot.spark, snapshot.location)}/"
    snapshot.define(
        table,
        [
            path.removeprefix(location_prefix)
            for path in paths
            if path not in affected_files
        ],
        table_df.schema,
    )
    snapshot.append(
        table,
        snapshot.read(table, sorted(affected_files)).join(
            keys, keys.columns, "left_anti"
        ),
    )


def _url_to_hadoop_path(url: str) -> str:
    """Convert a file URL reported by Spark to the Hadoop path format it expects as input."""
    return unquote(url).replace(":///", ":/", 1)
