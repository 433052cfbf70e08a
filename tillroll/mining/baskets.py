"""Market basket analysis: products that are ordered together.

A *basket* is the set of distinct products in a sale, including guest sales. Baskets of every size are included and all
counts are exact. Baskets of up to ``CHUNK_SIZE`` products are expanded into pairs locally, with bounded work per line.
Larger baskets are *oversized* and are handled with lookups instead of pair generation wherever possible.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.model import Model
from tillroll.operators.combine import union_by_name
from tillroll.operators.pieces import (
    CHUNK_SIZE,
    chunk_groups,
    generate_array_pairs,
    generate_chunk_pairs,
    collect_chunks,
)
from tillroll.sources.scratch import materialize, materialize_with_metrics


def build_baskets(model: Model, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Materialize the non-empty baskets, keyed by ``invoice_no``, in the ``chunk_groups`` output format."""
    sale_lines = model.product_lines().join(model.sales(), "invoice_no")
    return materialize(
        chunk_groups(
            sale_lines,
            "invoice_no",
            "stock_code",
            chunk_size,
            sized_by=model.invoice_lines,
        )
    )


def basket_items(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per basket and ``stock_code``."""
    return baskets.withColumn("stock_code", F.explode("members")).drop("members")


def count_baskets_per_product(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each stock code."""
    return (
        basket_items(baskets).groupBy("stock_code").agg(F.count("*").alias("baskets"))
    )


def count_baskets(baskets: DataFrame) -> DataFrame:
    """Return a single row with the total number of baskets."""
    is_single_chunk = F.col("pieces") == 1
    return baskets.agg(
        F.count_if(is_single_chunk)
        + F.count_distinct(F.when(~is_single_chunk, F.col("invoice_no")))
    )


def select_largest_baskets(items: DataFrame, top_n: int) -> DataFrame:
    """Return each product's rows for its ``top_n`` largest baskets, using the same ordering for all products."""
    window = Window.partitionBy("stock_code").orderBy(F.desc("pieces"), "invoice_no")
    return (
        items.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
        .drop("place")
    )


def count_shared_baskets(baskets: DataFrame, min_shared: int) -> DataFrame:
    """Return stock code pairs (``low`` < ``high``) whose ``shared`` basket count is at least ``min_shared``.

    Uses prefix filtering: each product's ``min_shared - 1`` largest oversized baskets are excluded from pair
    generation. A qualifying pair is still generated from its smallest shared basket, so none is missed, and the
    excluded baskets are then looked up for each candidate pair. This avoids expanding an invoice that contains
    the whole catalogue into pairs.
    """
    regular = baskets.filter(F.col("pieces") == 1)
    oversized = basket_items(baskets.filter(F.col("pieces") > 1))
    if oversized.isEmpty():
        pair_counts = (
            generate_array_pairs(regular)
            .groupBy("low", "high")
            .agg(F.count("*").alias("shared"))
        )
        return pair_counts.filter(F.col("shared") >= min_shared)

    item_keys = ["invoice_no", "stock_code"]
    excluded = materialize(
        select_largest_baskets(oversized, min_shared - 1).select(*item_keys)
    )
    included = materialize(oversized.join(excluded, item_keys, "left_anti"))
    pairs = generate_chunk_pairs(
        union_by_name([regular, collect_chunks(included, *item_keys)]), "invoice_no"
    )
    candidates = materialize(
        pairs.groupBy("low", "high").agg(F.count("*").alias("shared"))
    )

    def find_uncounted(
        excluded_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        probes = candidates.join(
            excluded.withColumnRenamed("stock_code", excluded_col), excluded_col
        )
        matches = probes.join(
            other_items.withColumnRenamed("stock_code", other_col),
            ["invoice_no", other_col],
            "left_semi",
        )
        return matches.select("low", "high", F.lit(1).alias("shared"))

    # A basket excluded for both products is counted only by the first lookup.
    partial_counts = union_by_name(
        [
            candidates,
            find_uncounted("low", "high", oversized),
            find_uncounted("high", "low", included),
        ]
    )
    pair_counts = partial_counts.groupBy("low", "high").agg(
        F.sum("shared").alias("shared")
    )
    return pair_counts.filter(F.col("shared") >= min_shared)


def with_basket_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Rename pair columns to ``code_a``, ``code_b`` and ``baskets_both``, and join each product's basket count."""
    renamed = pairs.withColumnsRenamed(
        {"low": "code_a", "high": "code_b", "shared": "baskets_both"}
    )
    return (
        renamed.join(counts.toDF("code_a", "baskets_a"), "code_a")
        .join(counts.toDF("code_b", "baskets_b"), "code_b")
        .select(*renamed.columns, "baskets_a", "baskets_b")
    )


def product_pair_affinity(baskets: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return product pairs with their association rule confidence in each direction and their lift."""
    count_both, count_a, count_b = (
        F.col(f"baskets_{side}").cast("double") for side in ("both", "a", "b")
    )
    pairs = with_basket_counts(
        count_shared_baskets(baskets, min_shared),
        materialize(count_baskets_per_product(baskets)),
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": count_both / count_a,
            "confidence_b_to_a": count_both / count_b,
            "lift": count_both * count_baskets(baskets).scalar() / (count_a * count_b),
        }
    )


def frequent_product_sets(
    baskets: DataFrame,
    min_baskets: int = 10,
    min_support: float = 0.001,
    max_size: int = 5,
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` products that meet both ``min_baskets`` and ``min_support``.

    Itemsets grow by one product per pass (Apriori-style), by combining two frequent itemsets in the same basket that
    differ only in their last product. Only frequent products are considered, and their number is at most the mean
    basket size divided by ``min_support``, which bounds every array here. MLlib's FP-growth is not used because it
    has no itemset size limit and would enumerate every subset of a large recurring order.
    """
    (num_baskets,) = count_baskets(baskets).first()
    min_count = max(min_baskets, ceil(num_baskets * Fraction(str(min_support))))
    candidates = basket_items(baskets).select(
        "invoice_no",
        F.array().cast("array<string>").alias("stem"),
        F.col("stock_code").alias("last"),
    )
    levels = []
    for _ in range(max_size):
        counts = candidates.groupBy("stem", "last").agg(
            F.count("*").alias("basket_count")
        )
        frequent, metrics = materialize_with_metrics(
            counts.filter(F.col("basket_count") >= min_count), sets=F.count("*")
        )
        levels.append(frequent)
        if metrics["sets"] < 2 or len(levels) == max_size:
            break
        extensions = (
            candidates.join(frequent, ["stem", "last"], "left_semi")
            .groupBy("invoice_no", "stem")
            .agg(F.sort_array(F.collect_list("last")).alias("members"))
            .filter(F.size("members") > 1)
        )
        candidates = generate_array_pairs(
            materialize(extensions), "invoice_no", "stem"
        ).select(
            "invoice_no",
            F.array_append("stem", F.col("low")).alias("stem"),
            F.col("high").alias("last"),
        )

    itemset = F.array_append("stem", F.col("last"))
    return (
        union_by_name(levels)
        .filter(F.size("stem") > 0)
        .select(
            F.array_join(itemset, "|").alias("stock_codes"),
            F.size(itemset).cast("long").alias("set_size"),
            "basket_count",
            (F.col("basket_count") / num_baskets).alias("support"),
        )
    )
