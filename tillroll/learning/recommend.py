"""Recommend products using association rules mined from co-purchases."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.clock import clock_time
from tillroll.functions.numbers import zero_if_null
from tillroll.mining.baskets import build_baskets
from tillroll.mining.overlaps import Overlaps
from tillroll.model import Model
from tillroll.operators.combine import (
    broadcast_if_small,
    join_summary,
    repartition_by_keys,
    union_by_name,
)
from tillroll.operators.ordering import with_row_number
from tillroll.operators.pieces import CHUNK_SIZE
from tillroll.schema import QUARTER_START
from tillroll.sources.scratch import materialize, materialize_with_metrics

# Pseudo-count added to the antecedent's basket count to smooth rule confidence.
_PRIOR_BASKETS = 10

# A vote is a bit-packed long: a product's popularity rank (``place``) in the high bits and a fixed-point confidence
# with seven decimal places in the low bits. A packed row holds a customer's ``votes`` array and a ``points`` offset
# added to each vote's score. ``points`` is null for rows that do not contribute to the score.
_SCORE_SCALE = 10**7
_SCORE_BITS = _SCORE_SCALE.bit_length()

# Target number of votes per task. Customers who need more than ``WIDE_RANGE`` candidates are salted across tasks.
_VOTES_PER_TASK = 1_000_000
WIDE_RANGE = 5_000
_MAX_BROADCAST_CUSTOMERS = 1_000_000


def mine_association_rules(
    overlaps: Overlaps, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Return the product and product class rules that meet ``min_confidence``, in ``Overlaps.weights`` format.

    Confidence is the smoothed probability that a basket containing one product also contains the other.
    A product's confidences sum to roughly its mean basket size, so even a best seller has few rules.
    They are stored as decimals so that their sums, and hence the recommendations, don't depend on partitioning.
    """

    def compute_confidence(shared_baskets: Column) -> Column:
        confidence = shared_baskets / (F.col("baskets_a") + _PRIOR_BASKETS)
        return F.when(confidence >= min_confidence, confidence.cast("decimal(8,7)"))

    return overlaps.weights(compute_confidence)


def recommend_products(
    model: Model,
    cutoff: str = QUARTER_START,
    count: int = 10,
    min_confidence: float = 0.03,
    min_shared: int = 3,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Recommend the top ``count`` not-yet-purchased products for each customer with purchases before ``cutoff``.

    A product's score is the total confidence of the rules from ``mine_association_rules`` whose antecedent the
    customer has bought. Ties, and products with no matching rule, are ranked by number of buyers.
    """
    is_past = F.col("invoice_date") < clock_time(cutoff)
    purchases = materialize(
        model.product_lines()
        .join(model.orders(), "invoice_no")
        .groupBy("customer_id", "stock_code")
        .agg(
            F.bool_or(is_past).alias("owned"),
            F.bool_or(~is_past).cast("int").alias("bought_later"),
        )
    )
    buyer_counts = purchases.filter("owned").groupBy("stock_code").count()
    # From here on, products are keyed by popularity rank, which is compact and doubles as the tiebreaker.
    ranked_products = materialize(
        with_row_number(buyer_counts, [F.desc("count"), "stock_code"], "place")
    )
    rank_lookup = ranked_products.drop("count")
    past_baskets = build_baskets(
        replace(model, invoices=model.orders().filter(is_past)), piece_size
    )
    overlaps = Overlaps.of(past_baskets, min_shared)
    product_rules, class_rules = mine_association_rules(overlaps, min_confidence)
    packed_rules, rule_metrics = materialize_with_metrics(
        product_rules.join(rank_lookup.toDF("suggestion", "code_b"), "code_b")
        .groupBy(F.col("code_a").alias("stock_code"))
        .agg(
            F.collect_list(
                _encode_vote("suggestion") + _quantize_confidence("weight")
            ).alias("votes")
        )
        .join(ranked_products, "stock_code"),
        votes=zero_if_null(F.sum(F.col("count") * F.size("votes"))),
    )

    ranked_purchases = materialize(
        purchases.join(rank_lookup, "stock_code").drop("stock_code")
    )
    owned = ranked_purchases.filter("owned")
    rule_votes = owned.join(packed_rules, "place").select(
        "customer_id", "votes", F.lit(0).alias("points")
    )
    # Take enough popular products that ``count`` remain even after excluding everything the customer already owns.
    candidate_limits, fallback_metrics = materialize_with_metrics(
        owned.groupBy("customer_id").agg((F.count("*") + count).alias("needed")),
        votes=zero_if_null(F.sum("needed")),
    )
    fallback_candidates = _explode_range(
        candidate_limits, F.lit(1), F.col("needed")
    ).toDF("customer_id", "place")
    packed_votes = union_by_name(
        [rule_votes, _pack_votes(fallback_candidates.withColumn("points", F.lit(0)))]
    )
    if not class_rules.isEmpty():
        class_members = overlaps.kinds.join(rank_lookup, "stock_code").select(
            "kind", "place"
        )
        class_votes = _compute_product_class_votes(
            owned,
            class_rules,
            class_members,
            candidate_limits,
            _explode_votes(packed_votes),
        )
        packed_votes = union_by_name(
            [
                packed_votes,
                _pack_votes(
                    class_votes.select(
                        "customer_id", "place", _quantize_confidence("confidence")
                    )
                ),
            ]
        )
    ranking_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return (
        _explode_votes(
            _repartition_by_salted_customer(
                union_by_name([packed_votes, _pack_votes(ranked_purchases)]),
                candidate_limits,
                rule_metrics["votes"] + fallback_metrics["votes"],
            )
        )
        .groupBy("customer_id", "lane", "place")
        .agg(
            F.sum("points").alias("score"),
            *(F.max(name).alias(name) for name in ("owned", "bought_later")),
        )
        .fillna({"owned": False, "bought_later": 0})
        .filter(F.isnotnull("score") & ~F.col("owned"))
        .withColumn("list_rank", F.row_number().over(ranking_window))
        .filter(F.col("list_rank") <= count)
        .join(rank_lookup, "place")
        .select(
            "customer_id", F.col("list_rank").cast("long"), "stock_code", "bought_later"
        )
    )


def _encode_vote(place: str) -> Column:
    return F.shiftleft(F.col(place).cast("long"), _SCORE_BITS)


def _quantize_confidence(confidence_col: str) -> Column:
    return (F.col(confidence_col) * _SCORE_SCALE).cast("long").alias("points")


def _pack_votes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("votes", F.array(_encode_vote("place"))).drop("place")


def _explode_votes(packed_votes: DataFrame) -> DataFrame:
    """Explode packed rows into one row per vote, decoding its ``place`` and total ``points``."""
    vote = F.col("vote")
    decoded_columns = {
        "place": F.shiftright(vote, _SCORE_BITS),
        "points": F.col("points") + vote.bitwiseAND(2**_SCORE_BITS - 1),
    }
    return (
        packed_votes.withColumn("vote", F.explode("votes"))
        .withColumns(decoded_columns)
        .drop("votes", "vote")
    )


def _repartition_by_salted_customer(
    packed_votes: DataFrame, candidate_limits: DataFrame, vote_count: int
) -> DataFrame:
    """Repartition still-packed votes by customer and salt (``lane``), so each task can aggregate and rank its rows.

    Most customers have a single salt value. Skewed customers are salted by product and get one row per vote.
    """
    skewed_customers = broadcast_if_small(
        candidate_limits.filter(F.col("needed") > WIDE_RANGE), _MAX_BROADCAST_CUSTOMERS
    )
    is_skewed = F.isnotnull("needed")
    vote_chunks = F.when(
        is_skewed, F.transform("votes", lambda vote: F.array(vote))
    ).otherwise(F.array("votes"))
    salt = F.when(is_skewed, F.shiftright(F.get("votes", 0), _SCORE_BITS)).otherwise(0)
    salted_votes = (
        packed_votes.join(skewed_customers, "customer_id", "left")
        .withColumn("votes", F.explode(vote_chunks))
        .withColumn("lane", salt)
    )
    num_partitions = max(
        math.ceil(vote_count / _VOTES_PER_TASK),
        packed_votes.sparkSession.sparkContext.defaultParallelism,
    )
    return salted_votes.drop("needed").repartition(
        num_partitions, "customer_id", "lane"
    )


def _compute_product_class_votes(
    owned: DataFrame,
    class_rules: DataFrame,
    class_members: DataFrame,
    candidate_limits: DataFrame,
    other_votes: DataFrame,
) -> DataFrame:
    """Compute the confidence that product class rules add to each of a customer's candidate products.

    All members of a class get the same amount, so only its most popular members and those with other votes can
    be recommended.
    """
    class_members = materialize(
        with_row_number(class_members, ["kind", "place"], "number")
    )
    owned_class_counts = (
        owned.join(class_members, "place")
        .groupBy("customer_id", F.col("kind").alias("code_a"))
        .count()
    )
    class_scores = materialize(
        owned_class_counts.join(class_rules, "code_a")
        .groupBy("customer_id", F.col("code_b").alias("kind"))
        .agg(
            F.sum(F.col("count") * F.col("weight"))
            .cast("decimal(20,7)")
            .alias("confidence")
        )
    )
    class_bounds = class_members.groupBy("kind").agg(
        F.min("number").alias("start"), F.max("number").alias("end")
    )
    candidate_ranges = join_summary(
        join_summary(class_scores, class_bounds, "kind"),
        candidate_limits,
        "customer_id",
    )
    top_members = _explode_range(
        candidate_ranges,
        F.col("start"),
        F.least("end", F.col("start") + F.col("needed")),
    )
    candidates = union_by_name(
        [
            top_members.join(class_members, "number"),
            other_votes.join(class_members, "place"),
        ]
    )
    distinct_candidates = candidates.select("customer_id", "kind", "place").distinct()
    return distinct_candidates.join(class_scores, ["customer_id", "kind"]).drop("kind")


def _explode_range(customers: DataFrame, first: Column, last: Column) -> DataFrame:
    """Pair each ``customer_id`` with every ``number`` in an inclusive range, splitting long ranges across tasks."""
    chunk_starts = F.explode(F.sequence(first, last, F.lit(CHUNK_SIZE)))
    chunks = customers.select(
        "customer_id", last.alias("last"), chunk_starts.alias("first")
    )
    numbers = F.sequence("first", F.least("last", F.col("first") + CHUNK_SIZE - 1))
    return repartition_by_keys(chunks, "customer_id", "first").select(
        "customer_id", F.explode(numbers).alias("number")
    )
