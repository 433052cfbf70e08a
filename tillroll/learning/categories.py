"""Infer product categories, which the data model lacks, from descriptions and co-purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import zero_if_null
from tillroll.learning.clusters import with_clusters
from tillroll.mining.baskets import build_baskets
from tillroll.mining.overlaps import Overlaps
from tillroll.model import Model
from tillroll.operators.combine import join_summary, union_by_name
from tillroll.sources.scratch import materialize

# Each embedding dimension corresponds to one bit of a word's hash.
_EMBEDDING_COLUMNS = [f"axis_{bit}" for bit in range(48)]

# Minimum shared basket count and cosine similarity for two products to count as co-purchased.
_MIN_SHARED_BASKETS = 3
_MIN_SIMILARITY = 0.1

UNCATEGORIZED = "UNCATEGORIZED"


def categorize_products(
    model: Model, categories: int = 12, co_purchase_weight: float = 1.0, seed: int = 42
) -> DataFrame:
    """Return every product with its inferred category, category label and net revenue.

    A product's embedding combines its own description with those of co-purchased products, so a product without
    a description can still be categorized from its co-purchases. Products with neither get category 0.
    """
    word_weights = _compute_word_weights(model.goods())
    # Random sign projection makes word vectors nearly orthogonal, regardless of vocabulary size.
    signs = [
        2 * F.bit_get(F.xxhash64("word"), F.lit(bit)) - 1
        for bit in range(len(_EMBEDDING_COLUMNS))
    ]
    text_vectors = materialize(
        _sum_and_normalize_vectors(
            word_weights, [sign * F.col("weight") for sign in signs]
        )
    )

    co_purchase_vectors = _embed_co_purchases(
        text_vectors, Overlaps.of(build_baskets(model), _MIN_SHARED_BASKETS)
    )
    weighted_vectors = union_by_name(
        [
            text_vectors.withColumn("weight", F.lit(1.0)),
            co_purchase_vectors.withColumn("weight", F.lit(co_purchase_weight)),
        ]
    )
    embeddings = materialize(
        _sum_and_normalize_vectors(
            weighted_vectors,
            [F.col(dim) * F.col("weight") for dim in _EMBEDDING_COLUMNS],
        )
    )
    assignments = with_clusters(
        embeddings,
        [F.col(dim) for dim in _EMBEDDING_COLUMNS],
        "category_id",
        categories,
        seed,
    )
    assignments = materialize(assignments.select("stock_code", "category_id"))

    revenues = model.invoice_lines.groupBy("stock_code").agg(
        F.sum("line_revenue").alias("net_revenue")
    )
    return (
        model.goods()
        .join(
            assignments.join(
                F.broadcast(_build_category_labels(word_weights, assignments)),
                "category_id",
                "left",
            ),
            "stock_code",
            "left",
        )
        .join(revenues, "stock_code", "left")
        .fillna({"category_id": 0, "category_label": UNCATEGORIZED, "net_revenue": 0})
        .select(
            "stock_code", "description", "category_id", "category_label", "net_revenue"
        )
    )


def _compute_word_weights(products: DataFrame) -> DataFrame:
    """Return each product's description words with IDF weights, dropping words that occur in only one product."""
    distinct_words = F.array_distinct(
        F.regexp_extract_all("description", F.lit(r"\p{L}{2,}"), 0)
    )
    words = products.select("stock_code", F.explode(distinct_words).alias("word"))
    doc_frequencies = (
        words.groupBy("word")
        .agg(F.count("*").alias("products"))
        .filter(F.col("products") > 1)
    )
    idf = F.log1p(products.agg(F.count("*")).scalar() / F.col("products"))
    return materialize(
        join_summary(words, doc_frequencies, "word").withColumn("weight", idf)
    )


def _embed_co_purchases(text_vectors: DataFrame, overlaps: Overlaps) -> DataFrame:
    """Embed each product as the normalized, similarity-weighted sum of its co-purchased products' text vectors."""

    def cosine_similarity(shared_baskets: Column) -> Column:
        cosine = shared_baskets / F.sqrt(
            F.col("baskets_a").cast("double") * F.col("baskets_b")
        )
        return F.when(cosine >= _MIN_SIMILARITY, cosine)

    def sum_weighted_vectors(weights: DataFrame, vectors: DataFrame) -> DataFrame:
        key = F.col("code_a").alias(vectors.columns[0])
        grouped = weights.join(
            vectors.toDF("code_b", *_EMBEDDING_COLUMNS), "code_b"
        ).groupBy(key)
        return grouped.agg(
            *(
                F.sum(F.col(dim) * F.col("weight")).alias(dim)
                for dim in _EMBEDDING_COLUMNS
            )
        )

    product_weights, class_weights = overlaps.weights(cosine_similarity)
    class_vectors = (
        overlaps.kinds.join(text_vectors, "stock_code")
        .groupBy("kind")
        .agg(*map(F.sum, _EMBEDDING_COLUMNS))
    )
    class_contributions = join_summary(
        overlaps.kinds, sum_weighted_vectors(class_weights, class_vectors), "kind"
    )
    # A product class's vector includes the product's own vector, so subtract that contribution.
    intra_class_weights = class_weights.filter(
        F.col("code_a") == F.col("code_b")
    ).select(F.col("code_a").alias("kind"), "weight")
    self_corrections = overlaps.kinds.join(intra_class_weights, "kind").select(
        "stock_code", "stock_code", -F.col("weight")
    )
    contributions = union_by_name(
        [
            sum_weighted_vectors(product_weights.union(self_corrections), text_vectors),
            class_contributions,
        ]
    )
    return _sum_and_normalize_vectors(
        contributions, [F.col(dim) for dim in _EMBEDDING_COLUMNS]
    )


def _sum_and_normalize_vectors(df: DataFrame, vector: Sequence[Column]) -> DataFrame:
    """Sum the vectors for each stock code and L2-normalize the result."""
    sums = df.groupBy("stock_code").agg(
        *(F.sum(value).alias(dim) for value, dim in zip(vector, _EMBEDDING_COLUMNS))
    )
    with_norm = sums.withColumn(
        "length", F.sqrt(sum(F.col(dim) * F.col(dim) for dim in _EMBEDDING_COLUMNS))
    )
    return with_norm.select(
        "stock_code",
        *(
            zero_if_null(F.try_divide(dim, "length")).alias(dim)
            for dim in _EMBEDDING_COLUMNS
        ),
    )


def _build_category_labels(
    word_weights: DataFrame, assignments: DataFrame, num_words: int = 3
) -> DataFrame:
    """Label each category with the top words that are both frequent in it and specific to it."""
    word_counts = (
        word_weights.join(assignments, "stock_code")
        .groupBy("category_id", "word", "products")
        .count()
    )
    relevance = F.col("count") * F.col("count") / F.col("products")
    rank = F.row_number().over(
        Window.partitionBy("category_id").orderBy(relevance.desc(), "word")
    )
    top_words = word_counts.withColumn("place", rank).filter(
        F.col("place") <= num_words
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("category_id").agg(
        F.array_join(sorted_words, " / ").alias("category_label")
    )
