"""Find customers with similar product sets, using MinHash LSH followed by exact verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import group_fingerprint
from tillroll.model import Model
from tillroll.operators.combine import (
    join_summary,
    find_duplicate_keys,
    repartition_by_keys,
)
from tillroll.operators.ordering import with_preceding_aggregates
from tillroll.operators.pieces import (
    CHUNK_SIZE,
    chunk_groups,
    join_members,
    generate_array_pairs,
)
from tillroll.operators.twins import (
    expand_to_member_pairs,
    select_representatives,
    with_representative,
)
from tillroll.sources.scratch import materialize


def similar_customers(
    model: Model,
    min_pct: int = 70,
    min_products: int = 10,
    bands: int = 40,
    band_size: int = 6,
    crowd: int = 64,
) -> DataFrame:
    """Return customer pairs whose sets of ordered products have a Jaccard similarity of at least ``min_pct`` percent.

    There are no false positives and the reported metrics are exact. A pair with similarity s is missed with
    probability (1 - s ** band_size) ** bands: by default 0.7% at the threshold and under 0.001% for s >= 0.8.
    Customers with identical product sets are deduplicated before the search, and buckets with more than ``crowd``
    customers are prefix-filtered instead of expanded into all pairs.
    """
    product_sets = materialize(
        model.product_lines()
        .join(model.orders(), "invoice_no")
        .select("customer_id", "stock_code")
        .distinct()
    )
    set_stats = product_sets.groupBy("customer_id").agg(
        F.count("*").alias("size"), group_fingerprint("stock_code").alias("range")
    )
    customers = with_representative(
        set_stats.filter(F.col("size") >= min_products), "customer_id", "range"
    )
    sizes = select_representatives(customers, "customer_id").select(
        "customer_id", "size"
    )
    distinct_sets = product_sets.join(sizes, "customer_id")

    buckets = materialize(
        find_duplicate_keys(
            _min_hash_buckets(distinct_sets, bands, band_size), ["bucket"]
        )
    )
    small_buckets = buckets.filter(F.col("repeats") <= crowd)
    large_buckets = buckets.filter(F.col("repeats") > crowd)
    pairs = generate_array_pairs(
        small_buckets.groupBy("bucket").agg(
            F.sort_array(F.collect_list("customer_id")).alias("members")
        )
    )
    if not large_buckets.isEmpty():
        pairs = pairs.union(_prefix_filter_pairs(large_buckets, distinct_sets, min_pct))

    verified = _verify_candidate_pairs(
        materialize(pairs.distinct()), product_sets, sizes, min_pct
    )
    expanded = expand_to_member_pairs(
        customers,
        "customer_id",
        verified,
        shared_products=F.col("size"),
        similarity=F.lit(1.0),
    )
    return expanded.withColumnsRenamed({"low": "customer_a", "high": "customer_b"})


def _min_hash_buckets(product_sets: DataFrame, bands: int, band_size: int) -> DataFrame:
    """Return one LSH ``bucket`` per customer and band. Customers share it if all the band's MinHash values match."""
    # Co-locate each customer's products in chunks so the minimum hashes are pre-aggregated before the next shuffle.
    chunk_id = F.pmod(F.xxhash64("stock_code"), F.ceil(F.col("size") / CHUNK_SIZE))
    min_hashes = [F.min(F.xxhash64("seed", F.lit(i))) for i in range(band_size)]
    return (
        repartition_by_keys(
            product_sets.withColumn("piece", chunk_id), "customer_id", "piece"
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(bands))))
        .withColumn("seed", F.xxhash64("stock_code", "band"))
        .groupBy("customer_id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _prefix_filter_pairs(
    large_buckets: DataFrame, product_sets: DataFrame, min_pct: int
) -> DataFrame:
    """Return the pairs in large buckets (caused by best sellers) that also share one of their rarest products.

    Prefix filtering drops no similar pair: at similarity s, the products that are rarer than the rarest shared
    product make up at most 1 - s of the larger set, and at most (1 - s) / (1 + s) of the smaller.
    """
    candidate_sets = materialize(
        product_sets.join(large_buckets, "customer_id", "left_semi")
    )
    with_counts = join_summary(
        candidate_sets, candidate_sets.groupBy("stock_code").count(), "stock_code"
    )
    ranked = with_preceding_aggregates(
        with_counts, ["customer_id"], ["count", "stock_code"], sums={"rarer": F.lit(1)}
    )
    rarity_rank = F.col("rarer")
    prefix_bound = (100 - min_pct) * F.col("size")
    prefixes = large_buckets.join(
        ranked.filter(100 * rarity_rank <= prefix_bound), "customer_id"
    )
    probe_prefixes = materialize(
        prefixes.withColumn("bucket", F.xxhash64("bucket", "stock_code"))
    )
    index_prefixes = materialize(
        chunk_groups(
            probe_prefixes.filter((100 + min_pct) * rarity_rank <= prefix_bound),
            "bucket",
            "customer_id",
        )
    )
    matches = join_members(
        probe_prefixes.select("bucket", "customer_id"),
        index_prefixes,
        "bucket",
        "other",
    )
    id_cols = ("customer_id", "other")
    return matches.select(
        F.least(*id_cols).alias("low"), F.greatest(*id_cols).alias("high")
    ).filter(F.col("low") < F.col("high"))


def _verify_candidate_pairs(
    pairs: DataFrame, product_sets: DataFrame, sizes: DataFrame, min_pct: int
) -> DataFrame:
    """Return the pairs that meet the exact Jaccard threshold, with their overlap. Prunes by set size ratio first."""
    overlap = F.col("shared_products")
    size_cols = ("low_size", "high_size")
    union_size = F.col("low_size") + F.col("high_size") - overlap
    return (
        pairs.join(sizes.toDF("low", "low_size"), "low")
        .join(sizes.toDF("high", "high_size"), "high")
        .filter(100 * F.least(*size_cols) >= min_pct * F.greatest(*size_cols))
        .join(product_sets.toDF("low", "stock_code"), "low")
        .join(
            product_sets.toDF("high", "stock_code"), ["high", "stock_code"], "left_semi"
        )
        .groupBy("low", "high", *size_cols)
        .agg(F.count("*").alias("shared_products"))
        .filter(100 * overlap >= min_pct * union_size)
        .select("low", "high", overlap, (overlap / union_size).alias("similarity"))
    )
