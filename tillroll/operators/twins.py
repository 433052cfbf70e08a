"""Deduplication for similarity search: search one representative per duplicate group, then expand its matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.combine import join_summary
from tillroll.operators.pieces import chunk_groups, generate_chunk_pairs
from tillroll.sources.scratch import materialize


def with_representative(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Add the lowest key among rows with identical content as ``representative``, and the group size as ``twins``."""
    groups = df.groupBy(content_col).agg(
        F.min(key).alias("representative"), F.count("*").alias("twins")
    )
    return materialize(join_summary(df, groups, content_col))


def select_representatives(members: DataFrame, key: str) -> DataFrame:
    """Filter the output of ``with_representative`` to the representative row of each group."""
    return members.filter(F.col(key) == F.col("representative"))


def expand_to_member_pairs(
    members: DataFrame, key: str, similar_pairs: DataFrame, **duplicate_metrics: Column
) -> DataFrame:
    """Expand matches between representatives into member key pairs ``low`` < ``high``, with their metrics.

    ``similar_pairs`` holds the (``low``, ``high``) matches between representatives and their metrics.
    ``duplicate_metrics`` gives each metric's value for two exact duplicates. No generated pair is discarded.
    """
    member_keys = members.select("representative", key)
    cross_group_pairs = (
        similar_pairs.join(member_keys.toDF("low", "one"), "low")
        .join(member_keys.toDF("high", "other"), "high")
        .select(
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high"),
            *duplicate_metrics
        )
    )
    duplicates = members.filter(F.col("twins") > 1)
    group_metrics = (
        select_representatives(duplicates, key)
        .withColumns(duplicate_metrics)
        .select("representative", *duplicate_metrics)
    )
    chunks = materialize(
        chunk_groups(duplicates, "representative", key).join(
            group_metrics, "representative"
        )
    )
    return cross_group_pairs.unionByName(
        generate_chunk_pairs(chunks, "representative", *duplicate_metrics)
    )
