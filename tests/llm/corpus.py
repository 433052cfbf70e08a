"""Helpers for building small test corpora. All texts are synthetic."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import plain_sql

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ph ön ré".split()
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ["", *_SYLLABLES[:4]]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one",
    "ONE\x0btwo",
    "見本 \U0001f600 a\x00b",
    "İstanbul ẞ\xa0x",
    "x" * 20_000,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    doc row row_key text_id blob_id copy rules set size tokens words ids length item piece score verdict label names
    key kind entity count counts version spans at shard batch host path a.b
""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    sentences = (
        " ".join(rng.choices(WORDS, k=10)).capitalize() + "."
        for _ in range(num_words // 10)
    )
    return " ".join(sentences)


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return table(spark, {"doc_id": pa.int64(), "label": pa.int32()}, rows)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)], 9000),
        (9003, "one"),
        (9003, "other"),
        (None, "no id at all"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def fetch_sql_rows(data_dir: str, query_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for view in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        return connection.sql(plain_sql.statement(query_name)).fetchall()
