"""End-to-end pipeline tests with injected test documents. All PII in them is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpus
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.sources import scratch


def write_inputs(target_dir, source_dir: str, docs: pa.Table) -> str:
    pq.write_table(docs, target_dir / "documents.parquet")
    for table_name in ("labels", "benchmark"):
        (target_dir / f"{table_name}.parquet").symlink_to(
            f"{source_dir}/{table_name}.parquet"
        )
    return str(target_dir)


def test_applies_every_stage_and_keeps_clean_and_edge_case_documents(
    spark, medium_dir, tmp_path, subwords
):
    benchmark_text = corpus.read(medium_dir, "benchmark")[0]["text"]
    original_text = corpus.generate_text(11, 300)
    toxic_text = f"{corpus.generate_text(12)} idiot stupid moron loser"
    pii_text = f"{corpus.generate_text(14)} jo@example.com"
    texts_to_drop = [
        toxic_text,
        original_text,
        f"{original_text} again",
        f"{corpus.generate_text(13)} {benchmark_text}",
    ]
    injected_rows = [
        (5000, original_text),
        (5001, pii_text),
        *enumerate(texts_to_drop, 6000),
        *corpus.make_edge_case_rows(),
    ]
    rows = corpus.read(medium_dir, "documents") + [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_rows
    ]
    conflicting_columns = dict.fromkeys(corpus.CONFLICTING_COLUMNS, "other")
    input_dir = write_inputs(
        tmp_path,
        medium_dir,
        pa.Table.from_pylist([row | conflicting_columns for row in rows]),
    )

    tokenizer = Tokenizer.from_str(subwords.definition)
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, input_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(memoryview(row.ids).cast("I"))
    assert tokenizer.decode(
        tokens_by_doc[5000][:-1]
    ) == original_text and not tokens_by_doc.keys() & {6000, 6001, 6002, 6003, 9004}
    assert "@" in tokenizer.decode(
        tokens_by_doc[5001]
    ) and "jo@example.com" not in tokenizer.decode(tokens_by_doc[5001])
    assert (
        tokens_by_doc[9000] == tokens_by_doc[9001] == [0]
        and {9003, 9009, None} <= tokens_by_doc.keys()
        and len(tokens_by_doc) > 750
    )


def test_empty_input_produces_no_sequences(spark, small_dir, tmp_path):
    input_dir = write_inputs(
        tmp_path, small_dir, pq.read_table(f"{small_dir}/documents.parquet")[:0]
    )
    assert corpus_pipeline.run(spark, input_dir).isEmpty()


def test_cli_runs_query(spark, small_dir, tmp_path):
    main(["url_verdicts", small_dir, str(tmp_path / "verdicts")])
    assert pq.read_table(tmp_path / "verdicts").num_rows == len(
        corpus.read(small_dir, "pages")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.pseudonymized_documents,
        queries.url_verdicts,
    ],
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, capsys, query
):
    original_write = scratch._write
    monkeypatch.setattr(
        scratch, "_write", lambda df, path: df.explain() or original_write(df, path)
    )
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not any(
        node in plans
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
