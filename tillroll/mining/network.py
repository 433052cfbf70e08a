"""Analysis of the co-purchase graph, in which products are nodes and shared baskets define the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import group_fingerprint
from tillroll.functions.numbers import zero_if_null
from tillroll.mining.basket_blocks import neighbour_sums
from tillroll.mining.baskets import (
    count_baskets_per_product,
    basket_items,
    select_largest_baskets,
)
from tillroll.mining.overlaps import Overlaps
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.operators.components import connected_components
from tillroll.operators.linear import solve_conjugate_gradient
from tillroll.operators.pieces import join_members, generate_array_pairs
from tillroll.sources.scratch import materialize


def product_families(
    baskets: DataFrame, products: DataFrame, min_shared: int = 3, min_pct: int = 20
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products are linked if they share at least ``min_shared`` baskets and at least ``min_pct`` percent of each
    one's baskets. A family is identified by its lowest stock code; an isolated product forms its own family.
    """
    is_linked = 100 * F.col("baskets_both") >= min_pct * F.greatest(
        "baskets_a", "baskets_b"
    )
    overlaps = Overlaps.of(baskets, min_shared)
    # A product class (``kind``) with any link also links to itself, so edges to its representative are sufficient.
    linked_classes = overlaps.between_kinds.filter(
        is_linked & (F.col("code_a") == F.col("code_b"))
    )
    class_members = overlaps.kinds.join(
        linked_classes.withColumnRenamed("code_a", "kind"), "kind", "left_semi"
    )
    linked_pairs = (
        union_by_name([overlaps.between_products, overlaps.between_kinds])
        .filter(is_linked)
        .select("code_a", "code_b")
    )
    edges = (
        linked_pairs.union(class_members.select("kind", "stock_code"))
        .toDF("low", "high")
        .filter(F.col("low") < F.col("high"))
    )
    members = connected_components(edges).toDF("stock_code", "family_code")
    families = join_summary(
        members, members.groupBy("family_code").count(), "family_code"
    )
    return products.join(families, "stock_code", "left").select(
        "stock_code",
        F.coalesce("family_code", "stock_code").alias("family_code"),
        F.coalesce("count", F.lit(1)).alias("family_size"),
    )


def product_centrality(
    baskets: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return the neighbour count and PageRank of each ordered product, weighting edges by shared baskets."""
    ranks = page_rank(baskets, damping, tolerance).join(
        count_neighbours(baskets), "stock_code", "left"
    )
    return ranks.select(
        "stock_code", zero_if_null("neighbours").alias("neighbour_count"), "centrality"
    )


def page_rank(baskets: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute each product's PageRank as ``centrality``, within a relative error of about ``tolerance``.

    Edges are never materialized: the weighted sum over a product's neighbours equals the sum of its baskets' totals
    minus its own contribution, so each iteration is linear in the number of lines regardless of basket size. With
    weights W and degrees D, the ranks are proportional to D x, where (D - damping W) x = 1. This system is symmetric,
    and the conjugate gradient method solves it in far fewer iterations than power iteration would need.
    """
    value, total = F.col("value"), F.sum("value")
    oversized_baskets = baskets.filter(F.col("pieces") > 1)
    has_oversized = not oversized_baskets.isEmpty()

    def with_neighbour_sums(vector: DataFrame) -> DataFrame:
        values = vector.select("stock_code", value)
        sums = compute_regular_sums(values)
        if has_oversized:
            oversized_items = basket_items(oversized_baskets).join(values, "stock_code")
            items = join_summary(
                oversized_items,
                oversized_items.groupBy("invoice_no").agg(total.alias("total")),
                "invoice_no",
            )
            partial_sums = union_by_name(
                [
                    sums,
                    items.select(
                        "stock_code", (F.col("total") - value).alias("around")
                    ),
                ]
            )
            sums = partial_sums.groupBy("stock_code").agg(
                F.sum("around").alias("around")
            )
        return vector.join(sums.hint("merge"), "stock_code")

    def multiply(vector: DataFrame) -> DataFrame:
        product = F.col("diagonal") * value - damping * F.col("around")
        return with_neighbour_sums(vector).select(
            *vector.columns, product.alias("product")
        )

    with neighbour_sums(baskets.filter(F.col("pieces") == 1)) as compute_regular_sums:
        ones = materialize(
            count_baskets_per_product(baskets).withColumn("value", F.lit(1.0))
        )
        nodes = materialize(
            with_neighbour_sums(ones).select(
                "stock_code", F.col("around").alias("diagonal")
            )
        )
        solution = solve_conjugate_gradient(
            nodes.filter(F.col("diagonal") > 0), multiply, tolerance
        )
    connected_scores = solution.select(
        "stock_code", (F.col("diagonal") * F.col("x")).alias("visits")
    )
    scores = connected_scores.union(
        nodes.filter(F.col("diagonal") == 0).select("stock_code", F.lit(1.0))
    )
    return scores.select(
        "stock_code",
        (F.col("visits") / scores.agg(F.sum("visits")).scalar()).alias("centrality"),
    )


def count_neighbours(baskets: DataFrame) -> DataFrame:
    """Return the exact number of other products that share a basket with each product, as ``neighbours``."""
    endpoints = F.explode(F.array(F.array("low", "high"), F.array("high", "low")))
    edges = (
        generate_array_pairs(baskets.filter(F.col("pieces") == 1))
        .distinct()
        .select(endpoints.alias("ends"))
        .select(F.col("ends")[0].alias("stock_code"), F.col("ends")[1].alias("other"))
    )
    oversized_baskets = baskets.filter(F.col("pieces") > 1)
    partial_counts = (
        edges.withColumn("neighbours", F.lit(1))
        if oversized_baskets.isEmpty()
        else _count_neighbours_with_oversized(edges, oversized_baskets)
    )
    return partial_counts.groupBy("stock_code").agg(
        F.sum("neighbours").alias("neighbours")
    )


def _count_neighbours_with_oversized(
    edges: DataFrame, oversized_baskets: DataFrame
) -> DataFrame:
    """Return partial ``neighbours`` counts to sum per product, without expanding oversized baskets into pairs.

    A product's largest oversized basket (``home``) is counted from its size alone. Additional neighbours from the
    others are computed once per class (``kind``) of products that appear in exactly the same oversized baskets.
    """
    items = basket_items(oversized_baskets)
    classes = items.groupBy("stock_code").agg(
        group_fingerprint("invoice_no").alias("kind")
    )
    largest_baskets = select_largest_baskets(items, 1).select(
        "stock_code", F.col("invoice_no").alias("home")
    )
    products = materialize(classes.join(largest_baskets, "stock_code"))
    basket_members = items.select(
        F.col("invoice_no").alias("home"), F.col("stock_code").alias("other")
    )

    extra_neighbours = materialize(
        items.join(products, "stock_code")
        .filter(F.col("invoice_no") != F.col("home"))
        .select("kind", "home", "invoice_no")
        .distinct()
        .transform(join_members, oversized_baskets, "invoice_no", "other")
        .drop("invoice_no")
        .distinct()
        .join(basket_members, ["home", "other"], "left_anti")
    )
    regular_only_edges = (
        edges.join(products, "stock_code", "left")
        .join(basket_members, ["home", "other"], "left_anti")
        .join(extra_neighbours, ["kind", "other"], "left_anti")
    )
    partial_counts = [
        join_summary(
            products,
            basket_members.groupBy("home").agg((F.count("*") - 1).alias("neighbours")),
            "home",
        ),
        join_summary(
            products,
            extra_neighbours.groupBy("kind").agg(F.count("*").alias("neighbours")),
            "kind",
        ),
        regular_only_edges.withColumn("neighbours", F.lit(1)),
    ]
    return union_by_name(df.select("stock_code", "neighbours") for df in partial_counts)
