"""Build training sequences from raw documents: filter, deduplicate, decontaminate, pseudonymize and pack.

Each stage takes the previous stage's output and the directory containing the other input tables. All stages except
the last preserve their input columns.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, jaccard, packing, surrogates, toxicity
from tillroll.llm.subwords import Subwords
from tillroll.llm.tables import in_fold, read_corpus_table, read_training_labels
from tillroll.session import get_spark
from tillroll.sources import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    labels = read_training_labels(spark, sf_dir, "toxic", held_out=in_fold(5, 0))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, min_percent=80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for the texts that changed."""
    return surrogates.pseudonymize(
        docs, surrogates.get_secret_key(spark), length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ``ids`` and their positions in the 2,048-token training sequences."""
    chunks_df = packing.chunk_documents(docs, Subwords.load())
    packed_df = packing.pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")))
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = scratch.materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir)
        )
        scratch.drop_scratch_tables(previous_docs)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the training sequences, as Parquet"
    )
    options = parser.parse_args()
    packing.assemble_sequences(run(get_spark(), options.data_dir)).write.parquet(
        options.output
    )
