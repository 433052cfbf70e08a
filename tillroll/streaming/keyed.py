"""Merge-on-read upserts on plain Parquet: each batch appends its changes, and readers take the latest row per key.

Rows are sorted by key and written in small pages. Each batch pushes its keys down to the scan and Parquet
statistics skip the other pages, so the cost depends on the keys affected rather than on the size of the table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.combine import union_by_name
from tillroll.sources.scratch import materialize
from tillroll.sources.snapshots import Snapshot

# Tiered compaction factor: this many changelog folders in one tier are merged into one folder in the next.
FOLD_EVERY = 8

# Up to this many keys are pushed down as IN lists. Larger sets are pushed down as ``_NUM_KEY_RANGES`` ranges.
MAX_LISTED_KEYS = 250
_NUM_KEY_RANGES = 32
# For longer IN lists, Parquet only filters on the minimum and maximum key.
_KEYS_PER_IN_LIST = 10

# Keep pages and dictionaries small: Parquet skips whole pages, and reads the dictionary of every unskipped column chunk.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": "16384",
}


def append_sorted(
    snapshot: Snapshot, table: str, rows: DataFrame, *keys: str
) -> DataFrame:
    """Append rows sorted by ``keys`` in small pages, for efficient lookups on the first key."""
    return snapshot.append(table, rows.orderBy(*keys), SMALL_PAGE_OPTIONS)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose ``key`` is in ``keys_df`` using predicate pushdown. The result may include other rows."""
    keys = keys_df.select(key).distinct()
    key_values = [value for (value,) in keys.limit(MAX_LISTED_KEYS + 1).collect()]
    if len(key_values) <= MAX_LISTED_KEYS:
        chunks = (
            key_values[start : start + _KEYS_PER_IN_LIST]
            for start in range(0, len(key_values), _KEYS_PER_IN_LIST)
        )
        return table.filter(reduce(or_, map(F.col(key).isin, chunks), F.lit(False)))
    ranges = (
        keys.repartitionByRange(_NUM_KEY_RANGES, key)
        .groupBy(F.spark_partition_id())
        .agg(F.min(key), F.max(key))
    )
    return table.filter(
        reduce(
            or_, (F.col(key).between(low, high) for _, low, high in ranges.collect())
        )
    )


def get_cached_static_rows(
    snapshot: Snapshot, table: str, source: Callable[[], DataFrame], keys_df: DataFrame
) -> DataFrame:
    """Apply ``prefilter_by_keys`` to a static table, which is copied on first use and sorted by its first column."""
    if table not in snapshot:
        rows = source()
        append_sorted(snapshot, table, rows, rows.columns[0])
    cached = snapshot.read(table)
    return prefilter_by_keys(cached, keys_df, cached.columns[0])


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Call ``upsert`` or ``accumulate`` on it at most once per batch."""

    name: str
    keys: tuple[str, ...]

    @property
    def log(self) -> str:
        """The name of the changelog table in the snapshot."""
        return f"{self.name}_changes"

    def read(
        self,
        snapshot: Snapshot,
        among: DataFrame | None = None,
        since: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``among`` on the leading key columns.

        ``since`` is a predicate that lets the scan skip old files. Once true for a key, it must remain true.
        """
        changes = snapshot.read(self.log)
        if since is not None:
            changes = changes.filter(since)
        if among is not None:
            changes = prefilter_by_keys(changes, among, self.keys[0])
            changes = changes.join(among, among.columns, "left_semi").select(
                *changes.columns
            )
        if len(snapshot.folders[self.log]) > 1:
            changes = self._latest(changes)
        return changes.filter("_present").drop("_version", "_present")

    def upsert(
        self, snapshot: Snapshot, rows: DataFrame, instead_of: DataFrame | None = None
    ) -> DataFrame:
        """Insert or replace rows and return the written rows. Keys found only in ``instead_of`` are deleted."""
        version = F.lit(snapshot.version + 1)
        changes = rows.withColumns({"_version": version, "_present": F.lit(True)})
        if instead_of is not None:
            tombstones = instead_of.withColumns(
                {"_version": version, "_present": F.lit(False)}
            )
            changes = self._latest(union_by_name([changes, tombstones]))
        written = append_sorted(snapshot, self.log, changes, *self.keys)
        self._fold(snapshot)
        return written.filter("_present").drop("_version", "_present")

    def accumulate(
        self, snapshot: Snapshot, rows: DataFrame, *aggregates: Column
    ) -> DataFrame:
        """Aggregate each row with the stored row for its key, summing by default, and upsert the result."""
        if self.log in snapshot:
            aggregates = aggregates or [
                F.sum(name).alias(name) for name in rows.drop(*self.keys).columns
            ]
            rows = materialize(rows)
            stored = self.read(snapshot, among=rows.select(*self.keys))
            rows = union_by_name([rows, stored]).groupBy(*self.keys).agg(*aggregates)
        return self.upsert(snapshot, rows)

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_struct = F.struct(*changes.drop(*self.keys).columns)
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(value_struct, F.struct("_version", "_present")).alias("row")
        )
        return latest.select(*self.keys, "row.*").select(*changes.columns)

    def _fold(self, snapshot: Snapshot) -> None:
        """Merge the newest changelog folders using tiered compaction, which limits write amplification."""
        counter_key = f"{self.name}_upserts"
        upsert_count = snapshot.notes[counter_key] = (
            snapshot.notes.get(counter_key, 0) + 1
        )
        num_to_compact = 1
        while upsert_count % FOLD_EVERY == 0:
            upsert_count //= FOLD_EVERY
            num_to_compact += FOLD_EVERY - 1
        if num_to_compact > 1:
            changes = snapshot.read(
                self.log, snapshot.paths(self.log)[-num_to_compact:]
            )
            snapshot.define(
                self.log, snapshot.folders[self.log][:-num_to_compact], changes.schema
            )
            append_sorted(snapshot, self.log, self._latest(changes), *self.keys)
