"""Product co-occurrence counts, stored without expanding oversized baskets into product pairs.

Products that appear in exactly the same oversized baskets and have the same total basket count form an equivalence
class (``kind``). Co-occurrence in oversized baskets depends only on the classes, so it is stored once per class pair.
Individual product pairs are stored only if they also co-occur in a regular basket. All counts are exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import group_fingerprint
from tillroll.functions.numbers import zero_if_null
from tillroll.mining.baskets import (
    count_baskets_per_product,
    basket_items,
    count_shared_baskets,
    with_basket_counts,
)
from tillroll.operators.combine import join_summary
from tillroll.operators.pieces import collect_chunks
from tillroll.sources.scratch import materialize


@dataclass(frozen=True)
class Overlaps:
    """Co-occurrence counts for products that share at least ``min_shared`` baskets.

    ``kinds`` maps each ``stock_code`` in an oversized basket to its ``kind``, the lowest code in its class. The other
    two tables have ``code_a`` <= ``code_b``, ``baskets_a``, ``baskets_b`` and ``baskets_both``. ``between_kinds``
    counts only oversized baskets and includes self-pairs. ``between_products`` counts all baskets and reports how
    many of them are ``oversized``.
    """

    kinds: DataFrame
    between_kinds: DataFrame
    between_products: DataFrame
    min_shared: int

    @classmethod
    def of(cls, baskets: DataFrame, min_shared: int) -> "Overlaps":
        """Compute co-occurrence counts from the output of ``build_baskets``."""
        basket_counts = materialize(count_baskets_per_product(baskets))
        regular_baskets = baskets.filter(F.col("pieces") == 1)
        oversized_items = basket_items(baskets.filter(F.col("pieces") > 1))
        if oversized_items.isEmpty():
            pairs = with_basket_counts(
                count_shared_baskets(regular_baskets, min_shared), basket_counts
            )
            empty_classes = basket_counts.select(
                "stock_code", F.col("stock_code").alias("kind")
            ).limit(0)
            return cls(
                empty_classes,
                pairs.limit(0),
                pairs.withColumn("oversized", F.lit(0)),
                min_shared,
            )

        signature_aggs = [
            group_fingerprint("invoice_no").alias("set"),
            F.count("*").alias("size"),
        ]
        signatures = materialize(
            oversized_items.groupBy("stock_code")
            .agg(*signature_aggs)
            .join(basket_counts, "stock_code")
        )
        class_ids = signatures.groupBy("set", "baskets").agg(
            F.min("stock_code").alias("kind")
        )
        classes = materialize(
            join_summary(signatures, class_ids, ["set", "baskets"]).select(
                "stock_code", "kind", "size"
            )
        )
        representatives = classes.filter(F.col("stock_code") == F.col("kind"))
        class_baskets = materialize(
            collect_chunks(
                oversized_items.join(representatives, "stock_code", "left_semi"),
                "invoice_no",
                "stock_code",
            )
        )

        self_pairs = representatives.filter(F.col("size") >= min_shared)
        class_pairs = with_basket_counts(
            count_shared_baskets(class_baskets, min_shared).union(self_pairs),
            basket_counts,
        )
        pairs = _add_oversized_counts(
            count_shared_baskets(regular_baskets, 1),
            classes,
            basket_items(class_baskets),
        )
        product_pairs = with_basket_counts(
            pairs.filter(F.col("shared") >= min_shared), basket_counts
        )
        return cls(
            classes.drop("size"), materialize(class_pairs), product_pairs, min_shared
        )

    def weights(
        self, weight_fn: Callable[[Column], Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``weight`` from ``code_a`` to ``code_b`` as two additive parts: per product and per class.

        ``weight_fn`` takes the shared basket count, may reference ``baskets_a`` and ``baskets_b``, and returns null
        for no weight.
        """

        def weight_or_zero(count_col: str) -> Column:
            return zero_if_null(
                F.when(F.col(count_col) >= self.min_shared, weight_fn(F.col(count_col)))
            )

        def build_edges(pairs: DataFrame, weight: Column) -> DataFrame:
            return (
                _symmetrize_pairs(pairs)
                .select("code_a", "code_b", weight.alias("weight"))
                .filter(F.col("weight") != 0)
            )

        total_weight = weight_or_zero("baskets_both")
        return build_edges(
            self.between_products, total_weight - weight_or_zero("oversized")
        ), build_edges(self.between_kinds, total_weight)


def _add_oversized_counts(
    pairs: DataFrame, classes: DataFrame, items: DataFrame
) -> DataFrame:
    """Add each pair's shared ``oversized`` baskets to its count, scanning the class with fewer baskets."""
    class_sizes = classes.select("stock_code", F.struct("size", "kind"))
    classified_pairs = pairs.join(class_sizes.toDF("low", "one"), "low", "left").join(
        class_sizes.toDF("high", "other"), "high", "left"
    )
    both_have_class = F.isnotnull("one") & F.isnotnull("other")
    less_frequent, more_frequent = (
        F.when(both_have_class, fn("one", "other")["kind"])
        for fn in (F.least, F.greatest)
    )
    classified_pairs = materialize(
        classified_pairs.select(
            *pairs.columns,
            less_frequent.alias("rarer"),
            more_frequent.alias("commoner"),
        )
    )
    memberships = items.select("invoice_no", "stock_code")
    oversized_counts = (
        classified_pairs.select("rarer", "commoner")
        .distinct()
        .join(memberships.toDF("invoice_no", "rarer"), "rarer")
        .join(
            memberships.toDF("invoice_no", "commoner"),
            ["invoice_no", "commoner"],
            "left_semi",
        )
        .groupBy("rarer", "commoner")
        .agg(F.count("*").alias("oversized"))
    )
    pair_counts = join_summary(
        classified_pairs, oversized_counts, ["rarer", "commoner"], "left"
    ).fillna(0, "oversized")
    return pair_counts.select(
        "low",
        "high",
        (F.col("shared") + F.col("oversized")).alias("shared"),
        "oversized",
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, emitting self-pairs only once."""
    directions = [
        F.struct(
            *(
                F.col(f"{name}_{src}").alias(f"{name}_a")
                for name in ("code", "baskets")
            ),
            *(
                F.col(f"{name}_{dst}").alias(f"{name}_b")
                for name in ("code", "baskets")
            ),
        )
        for src, dst in ("ab", "ba")
    ]
    passthrough_cols = [
        name for name in pairs.columns if not name.endswith(("_a", "_b"))
    ]
    return pairs.select(
        F.inline(F.array_distinct(F.array(*directions))), *passthrough_cols
    )
