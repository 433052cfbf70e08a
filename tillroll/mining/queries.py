"""Named queries for basket and similarity mining. Each takes a Spark session and the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.mining import baskets, look_alikes, near_texts, network
from tillroll.sources.tables import read_model


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least three baskets, with confidence and lift."""
    return baskets.product_pair_affinity(
        baskets.build_baskets(read_model(spark, data_dir))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to five products."""
    return baskets.frequent_product_sets(
        baskets.build_baskets(read_model(spark, data_dir))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalogue into families of products that are purchased together."""
    model = read_model(spark, data_dir)
    return network.product_families(baskets.build_baskets(model), model.goods())


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return network.product_centrality(
        baskets.build_baskets(read_model(spark, data_dir))
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs whose sets of purchased products overlap by at least 70%."""
    return look_alikes.similar_customers(read_model(spark, data_dir))


def similar_product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs whose descriptions are identical or within two edits."""
    return near_texts.similar_product_descriptions(read_model(spark, data_dir).goods())
