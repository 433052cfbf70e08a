"""Near-duplicate product detection based on the edit distance between descriptions.

Each text is split into ``NUM_SEGMENTS`` equal segments. Two edits affect at most two segments, so the others appear
unchanged in any text within two edits, offset by any insertions or deletions. For every choice of two masked segments
(the *gaps*), the remaining text forms a blocking key, and only texts that share a key are compared.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.combine import repartition_by_keys, union_by_name
from tillroll.operators.twins import (
    expand_to_member_pairs,
    select_representatives,
    with_representative,
)
from tillroll.sources.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2
NUM_SEGMENTS = 6

# Possible changes in the lengths of the two gaps when two edits turn a text into one that is at least as long.
# (-1, 1) is omitted because it is equivalent to (1, -1) with the two texts swapped.
_GAP_LENGTH_DELTAS = ((0, 0), (0, 1), (1, 0), (0, 2), (2, 0), (1, 1), (1, -1))


def similar_product_descriptions(
    products: DataFrame, max_block_size: int = 256
) -> DataFrame:
    """Return all product pairs whose non-empty descriptions are within two edits, with their edit distance.

    Descriptions are compared in full, regardless of length. Blocks with more than ``max_block_size`` texts are
    subdivided before comparison; this setting affects performance only, not the result.
    """
    with_description = products.filter(F.col("description") != "").select(
        "stock_code", "description"
    )
    members = with_representative(with_description, "stock_code", "description")
    texts = select_representatives(members, "stock_code").select(
        "stock_code", "description"
    )
    similar_pairs = (
        _generate_candidate_pairs(texts.toDF("id", "text"), max_block_size)
        .join(texts.toDF("low", "one"), "low")
        .join(texts.toDF("high", "other"), "high")
        .select(
            "low",
            "high",
            F.levenshtein("one", "other", MAX_EDITS)
            .cast("long")
            .alias("edit_distance"),
        )
        .filter(F.col("edit_distance") > 0)
    )
    pairs = expand_to_member_pairs(
        members, "stock_code", similar_pairs, edit_distance=F.lit(0)
    )
    return pairs.withColumnsRenamed({"low": "code_a", "high": "code_b"})


def _generate_candidate_pairs(texts: DataFrame, max_block_size: int) -> DataFrame:
    """Return distinct candidate id pairs (``low`` < ``high``), including every pair of texts within two edits.

    Texts in an oversized block are identical outside the gaps, so blocking is repeated on the gaps alone, which are
    a third as long. In the worst case, iteration stops when a gap is a single character.
    """
    texts = texts.withColumn("key", F.lit(0).cast("long"))
    pairs = []
    while True:
        texts = repartition_by_keys(texts, "key", "id")
        index_keys = _build_blocking_keys(texts, _GAP_LENGTH_DELTAS[:1])
        probe_keys = _build_blocking_keys(texts, _GAP_LENGTH_DELTAS)
        splittable_blocks = (
            index_keys.filter(F.col("length") > NUM_SEGMENTS).groupBy("key").count()
        )
        oversized_blocks, metrics = materialize_with_metrics(
            splittable_blocks.filter(F.col("count") > max_block_size), keys=F.count("*")
        )
        small_blocks = index_keys.join(oversized_blocks, "key", "left_anti").select(
            "key", F.col("id").alias("other")
        )
        # Force a sort-merge join: size estimates ignore the many keys per text and would trigger a broadcast.
        matches = probe_keys.join(small_blocks.hint("merge"), "key")
        pairs.append(
            matches.filter(F.col("id") != F.col("other")).select("id", "other")
        )
        if not metrics["keys"]:
            break
        texts = materialize(
            probe_keys.join(oversized_blocks, "key", "left_semi")
            .select("key", "id", "text")
            .distinct()
        )
    ordered_pairs = union_by_name(pairs).select(
        F.least("id", "other").alias("low"), F.greatest("id", "other").alias("high")
    )
    return materialize(ordered_pairs.distinct())


def _build_blocking_keys(
    texts: DataFrame, length_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Return the ``key`` and ``length`` to match on per text, gap pair and length delta, with the gaps as ``text``."""
    gap_pairs = F.lit([list(pair) for pair in combinations(range(NUM_SEGMENTS), 2)])
    variants = (
        texts.withColumn(
            "growth", F.explode(F.lit([list(delta) for delta in length_deltas]))
        )
        .withColumn(
            "length", F.length("text") - F.col("growth")[0] - F.col("growth")[1]
        )
        .withColumn("gaps", F.explode(gap_pairs))
    )
    gap, delta = F.col("gaps"), F.col("growth")

    def segment_offset(segment: Column) -> Column:
        return F.floor(segment * F.col("length").cast("long") / NUM_SEGMENTS).cast(
            "int"
        )

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("text", start + 1, end - start)

    first_start = segment_offset(gap[0])
    first_end = segment_offset(gap[0] + 1) + delta[0]
    second_start = segment_offset(gap[1]) + delta[0]
    second_end = segment_offset(gap[1] + 1) + delta[0] + delta[1]
    unmasked_parts = (
        slice_text(F.lit(0), first_start),
        slice_text(first_end, second_start),
        F.substr("text", second_end + 1),
    )
    return variants.filter(
        (first_start <= first_end)
        & (second_start <= second_end)
        & (F.col("length") >= 0)
    ).select(
        F.xxhash64("key", "length", "gaps", *unmasked_parts).alias("key"),
        "id",
        "length",
        F.concat(
            slice_text(first_start, first_end), slice_text(second_start, second_end)
        ).alias("text"),
    )
