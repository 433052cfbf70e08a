"""Decontamination tests that inject synthetic benchmark items into synthetic documents."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tillroll.llm import decontamination, queries

WORD_PROBLEM_TEMPLATE = (
    "{a} walks {x} {unit} to the market with {b} every morning. On the way back {a} carries the bags for {y} {unit} "
    "and then {b} takes them. How far does {b} carry the bags, and how far does {a} walk without them?"
)
WORD_PROBLEM_ITEM = WORD_PROBLEM_TEMPLATE.format(
    a="Tom", b="Ann", x=12, y=5, unit="miles"
)
ARITHMETIC_ITEM = "What is 12 + 34 * 56 - 78 / 90 + 21?"
SHORT_ITEM = "name the largest rocky planet"
BENCHMARK_ITEMS = [
    *enumerate(
        [
            WORD_PROBLEM_ITEM,
            ARITHMETIC_ITEM,
            SHORT_ITEM,
            "yes or no",
            None,
            "",
            WORD_PROBLEM_ITEM,
        ],
        1,
    ),
    (1, WORD_PROBLEM_ITEM),
    (None, "北京是中国的首都吗"),
]

# Maps each text to the ID of the item it contains and the number of substituted values.
CONTAMINATED_TEXTS = {
    WORD_PROBLEM_ITEM: (1, 0),
    WORD_PROBLEM_ITEM.lower(): (1, 0),
    WORD_PROBLEM_ITEM.upper().replace(" ", "!!\n"): (1, 0),
    WORD_PROBLEM_ITEM.title(): (1, 0),
    WORD_PROBLEM_TEMPLATE.format(
        a="Xiomara", b="Björn", x="1,250.5", y="seven", unit="km"
    ): (1, 5),
    WORD_PROBLEM_ITEM.replace("and then", "and a little later"): (1, 0),
    " ".join(WORD_PROBLEM_ITEM.split()[:14]): (1, 0),
    ARITHMETIC_ITEM: (2, 0),
    SHORT_ITEM: (3, 0),
    "请问北京是中国的首都吗": (None, 0),
}
CLEAN_TEXTS = [
    WORD_PROBLEM_TEMPLATE.replace("{a}", "{}")
    .replace("{b}", "{}")
    .format("Al", "Bo", "Cy", "Di", "Ed", "Flo", x=1, y=2, unit="km"),
    WORD_PROBLEM_TEMPLATE.format(a="Tom", b="Tom", x=3, y=3, unit="km"),
    " ".join(WORD_PROBLEM_ITEM.split()[:9]),
    "What is 98 + 76 * 54 - 32 / 10 + 11?",
    "yes or no",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return corpus.with_conflicting_columns(
        corpus.table(spark, {"item_id": pa.int64(), "text": pa.string()}, items)
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_flags_only_copies_and_consistent_variants(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    texts = [
        f"{corpus.generate_text(seed)} and {text} {corpus.generate_text(-seed)}"
        for seed, text in enumerate([*CONTAMINATED_TEXTS, *CLEAN_TEXTS])
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, enumerate(texts)))
    marked_df = decontamination.mark_contaminated(docs, benchmark(spark)).orderBy(
        "doc_id"
    )
    expected = [(True, 1, *match) for match in CONTAMINATED_TEXTS.values()] + [
        (False, 0, None, 0)
    ] * len(CLEAN_TEXTS)
    assert (
        collect_rows(
            marked_df.select("contaminated", "n_items", "item_id", "changed_slots")
        )
        == expected
    )


def test_preserves_edge_case_documents_and_detects_leak_at_end_of_long_document(spark):
    clean_df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    contaminated_rows = [
        (9003, corpus.generate_text(3, 60_000) + " " + WORD_PROBLEM_ITEM),
        (None, WORD_PROBLEM_ITEM * 200),
    ] * 2
    docs = clean_df.union(
        corpus.with_conflicting_columns(corpus.documents(spark, contaminated_rows))
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs, benchmark(spark)), clean_df
    )


def test_ignores_shared_instruction_but_flags_shared_template(spark):
    instruction = "read the question with care and answer it in as few words as you can without giving any reasons"
    instruction_items = [
        f"{instruction} {corpus.generate_text(seed, 10)}" for seed in range(30)
    ]
    template_items = [
        WORD_PROBLEM_TEMPLATE.format(a="Tom", b="Ann", x=100 + i, y=5, unit="miles")
        for i in range(30)
    ]
    texts = [
        f"{instruction} please",
        instruction_items[7],
        WORD_PROBLEM_TEMPLATE.format(a="Al", b="Bo", x=1, y=2, unit="km"),
    ]
    marked_df = decontamination.mark_contaminated(
        corpus.documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(instruction_items + template_items)),
    )
    assert_same_rows(
        marked_df.select("doc_id", "n_items", "item_id"),
        [(0, 0, None), (1, 1, 7), (2, 30, 30)],
    )


def marks(spark, texts, items, *columns):
    docs = corpus.documents(spark, enumerate(texts))
    marked_df = decontamination.mark_contaminated(
        docs, benchmark(spark, enumerate(items))
    )
    return collect_rows(marked_df.orderBy("doc_id").select(*columns))


@pytest.mark.parametrize("count", [20, 21, 60])
def test_detects_shared_passage_regardless_of_item_count(spark, count):
    passage = corpus.generate_text(500, 40)
    prefixes = [corpus.generate_text(seed, 10 + seed % 3 * 10) for seed in range(count)]
    items = [
        f"{prefix} {passage} {corpus.generate_text(seed, 10)}"
        for seed, prefix in enumerate(prefixes, 100)
    ]
    actual = marks(
        spark,
        [f"we read {passage} today", items[7], corpus.generate_text(501)],
        items,
        "n_items",
        "item_id",
    )
    assert actual == [(count, 0), (count, 7), (0, None)]


def test_detects_unseen_variant_when_each_item_has_a_unique_window(spark):
    template = "{a} wants to know how far {b} must still walk to the market after going {x} + {y} + {z} + 9 miles"
    items = [
        template.format(a="Tom", b="Tom", x=100 + i, y=200 + i, z=5) for i in range(25)
    ]
    texts = [
        template.format(a="Al", b="Al", x=1, y=2, z=3),
        template.format(a="Al", b="Bo", x=1, y=1, z=1),
    ]
    assert marks(spark, texts, items, "n_items", "item_id") == [(25, 0), (0, None)]


def test_detects_variants_dense_in_numbers_names_and_units(spark):
    items = [
        "Tom runs 12 miles in 3 hours. Ann runs 5 miles in 2 hours. Who is faster?",
        "Find the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12",
        "1, 2, 3, 4, 5, 6, 7, 8, 9, 10: which number comes next?",
    ]
    expected = {
        "Bob runs 20 km in 4 days. Eve runs 9 km in 6 days. Who is faster?": (
            0,
            1.0,
            8,
        ),
        "Find the mean of 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33": (
            1,
            1.0,
            12,
        ),
        "see 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30: which number comes next? guess": (
            2,
            1.0,
            10,
        ),
        "Bob runs 4 km in 4 days. Bob runs 4 feet in 4 weeks. Who is faster?": (
            None,
            0.0,
            0,
        ),
        "Bob swims 20 km in 4 days. Eve rows 9 km in 6 days. Who is older?": (
            None,
            0.0,
            0,
        ),
        " ".join(str(number) for number in range(100, 20_000))
        + " and so it goes on": (None, 0.0, 0),
    }
    assert marks(
        spark, expected, items, "item_id", "coverage", "changed_slots"
    ) == list(expected.values())


def test_shared_text_is_indexed_once(spark):
    items = [
        f"{corpus.generate_text(500, 40)} {'x' * length}".lower()
        for length in range(1, 51)
    ]
    segments, _ = decontamination._build_benchmark_segments(
        benchmark(spark, enumerate(items)), decontamination.MatchConfig()
    )
    keys = collect_rows(decontamination._index(segments).select("key"))
    assert len(keys) == len(set(keys)) == 33 + len(items)


def test_empty_inputs_produce_no_matches(spark):
    docs = corpus.documents(spark, [(1, WORD_PROBLEM_ITEM), (2, None)])
    expected = [(doc_id, False, 0, None, 0.0, 0) for doc_id in (1, 2)]
    assert_same_rows(
        decontamination.mark_contaminated(docs, benchmark(spark, [])), expected
    )
    assert decontamination.mark_contaminated(docs.limit(0), benchmark(spark)).isEmpty()


def test_query_matches_naive_ngram_search(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = "".join(
            character if character.isalnum() else " " for character in text.lower()
        ).split()
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in corpus.read(medium_dir, "benchmark"))
    )
    expected = [
        (doc["doc_id"], bool(benchmark_ngrams & extract_ngrams(doc["text"])))
        for doc in corpus.read(medium_dir, "documents")
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
    assert any(is_contaminated for _, is_contaminated in expected)
