"""Named queries that run the corpus operators, given a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    jaccard,
    language_model,
    packing,
    quality,
    surrogates,
    top_k,
    toxicity,
    url_filter,
)
from tillroll.llm.subwords import Subwords
from tillroll.llm.tables import in_fold, read_corpus_table, read_training_labels
from tillroll.llm.word_pieces import WordPieces

# URL filter rules as (verdict, host, path) tuples.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences, returning each chunk's position and ID checksum."""
    chunks = packing.chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), Subwords.load()
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity(
        docs, read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _with_prediction(toxicity.score_toxicity(docs, model), held_out, "passages")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contaminated(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, using a model trained on two of three folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = quality.fit_quality(
        docs, read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _with_prediction(quality.score_quality(docs, model), held_out)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus mention counts per entity type."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = surrogates.pseudonymize(
        docs, surrogates.get_secret_key(spark), counts="mentions"
    )
    count_cols = (
        F.col("mentions")[entity_type].alias(f"n_{entity_type}")
        for entity_type in surrogates.ENTITY_TYPES
    )
    return pseudonymized.select("doc_id", "text", *count_cols)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        url_filter.build_rule_entries(spark, URL_RULES),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under attention and word-count models trained on nine of ten folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return language_model.score_corpus(docs, in_fold(10, 0), WordPieces.load())


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.find_similarity_components(
        docs, jaccard.SimilarityConfig(shingle_words=4, min_percent=85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th vector, searching all other vectors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k.exact_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def _with_prediction(
    scores: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
