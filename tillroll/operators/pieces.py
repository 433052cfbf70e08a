"""Collect groups into arrays of bounded length to limit skew.

Most groups, such as the products on an invoice, fit in one short array. Larger groups are hash-partitioned into
chunks, indexed by the ``piece`` column, so they are never collected into one row or processed by a single task.
Joins to chunks use a sort-merge hint, because size estimates ignore exploded rows and would trigger a broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.combine import join_summary, repartition_by_keys
from tillroll.sources.scratch import materialize, materialize_with_metrics

CHUNK_SIZE = 256


def chunk_groups(
    rows: DataFrame,
    group: str,
    member_col: str,
    chunk_size: int = CHUNK_SIZE,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Collect each group's distinct ``members`` into at most ``pieces`` sorted arrays, indexed by ``piece`` from 0.

    Computing group sizes takes an extra pass. ``sized_by`` may be a superset of ``rows`` that is cheaper to scan.
    """
    sized_by = rows if sized_by is None else sized_by
    large_groups, metrics = materialize_with_metrics(
        sized_by.groupBy(group).count().filter(F.col("count") > chunk_size),
        count=F.count("*"),
    )
    if not metrics["count"]:
        grouped = rows.groupBy(group).agg(_collect_members(member_col))
        return grouped.select(
            group, F.lit(1).alias("pieces"), F.lit(0).alias("piece"), "members"
        )

    # Grouping by a struct instead of the join key forces a separate shuffle for the aggregate. Without it, adaptive
    # query execution cannot split a skewed partition in the preceding join.
    distinct_members = (
        sized_by.join(large_groups, group)
        .select(F.struct(group, member_col).alias("row"))
        .distinct()
    )
    chunk_counts = distinct_members.groupBy(f"row.{group}").agg(
        F.ceil(F.count("*") / chunk_size).cast("int").alias("pieces")
    )
    joined = rows.join(materialize(chunk_counts), group, "left").fillna(1, "pieces")
    return collect_chunks(
        joined.withColumn("piece", F.pmod(F.hash(member_col), F.col("pieces"))),
        group,
        member_col,
    )


def collect_chunks(rows: DataFrame, group: str, member_col: str) -> DataFrame:
    """Collect members into one array per chunk. ``rows`` must already have ``pieces`` and ``piece`` columns."""
    chunks = rows.groupBy(F.struct(group, "pieces", "piece").alias("place")).agg(
        _collect_members(member_col)
    )
    return chunks.select("place.*", "members")


def _collect_members(member_col: str) -> Column:
    return F.sort_array(F.collect_set(member_col)).alias("members")


def join_members(
    rows: DataFrame, pieces: DataFrame, group: str, name: str
) -> DataFrame:
    """Join each row to every member of its group, as column ``name``. Large groups are distributed by chunk."""
    with_chunk_counts = join_summary(
        rows, pieces.select(group, "pieces").distinct(), group
    )
    replicated = with_chunk_counts.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    joined = repartition_by_keys(replicated, group, "piece").join(
        pieces.hint("merge"), [group, "piece"]
    )
    return joined.select(*rows.columns, F.explode("members").alias(name))


def generate_array_pairs(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Generate all (``low``, ``high``) pairs within each sorted ``members`` array. Array length must be bounded."""
    exploded = rows.select(
        *extra_cols, "members", F.posexplode("members").alias("at", "low")
    )
    higher_members = F.slice("members", F.col("at") + 2, F.size("members"))
    return exploded.select(*extra_cols, "low", F.explode(higher_members).alias("high"))


def generate_chunk_pairs(pieces: DataFrame, group: str, *extra_cols: str) -> DataFrame:
    """Generate all member pairs ``low`` < ``high`` within each group, passing through the group's ``extra_cols``.

    Large groups are paired chunk by chunk to distribute the work. The output is still quadratic in
    group size, so callers should first filter out members that they can prune or handle separately.
    """
    multi_chunk_groups = pieces.filter(F.col("pieces") > 1)
    earlier_chunk_id = F.explode(F.sequence(F.lit(0), F.col("piece") - 1)).alias(
        "piece"
    )
    replicated = multi_chunk_groups.filter(F.col("piece") > 0).select(
        group, earlier_chunk_id, F.col("members").alias("visitors")
    )
    cross_chunk_pairs = (
        repartition_by_keys(replicated, group, "piece")
        .join(multi_chunk_groups.hint("merge"), [group, "piece"])
        .select(*extra_cols, F.explode("visitors").alias("one"), "members")
        .select(*extra_cols, "one", F.explode("members").alias("other"))
        .select(
            *extra_cols,
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
        )
    )
    return generate_array_pairs(pieces, *extra_cols).unionByName(cross_chunk_pairs)
