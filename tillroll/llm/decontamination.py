"""Benchmark decontamination using only DataFrame operations, robust to changed numbers, names and units.

A text's *template* is its lowercased tokens, with each number, name and unit replaced by a typed placeholder, or *slot*.
Every window (n-gram) of a document's template is hashed and joined to the benchmark's windows. Matches with the same
relative offset form an *alignment*. An alignment counts only if its slots are consistent: values that are equal in the
item must be equal in the document, and values that differ in the item must differ in the document.

Consecutive windows shared by the same number of items form a *segment* (the ``stretch`` column). Each segment is
indexed and matched once, however many items share it. Only the resulting *segment matches* are joined to those items.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.combine import broadcast_if_small, join_summary
from tillroll.sources.scratch import materialize, materialize_with_metrics

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money with regular plurals, followed by abbreviations and irregular forms.
_PLURALIZABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ounce pound ton
    tonne milliliter millilitre liter litre cup pint gallon second minute hour day week month year cent dollar euro
    rupee degree
""".split()
_OTHER_UNITS = (
    "mm cm km ft mg kg oz lb lbs ml mph inch inches foot feet yen percent".split()
)
UNITS = [
    *_PLURALIZABLE_UNITS,
    *(f"{unit}s" for unit in _PLURALIZABLE_UNITS),
    *_OTHER_UNITS,
]
# Words that often start a sentence. Any other mixed-case word is treated as a name, regardless of position.
SENTENCE_STARTERS = """
    after all an and are as at before but by calculate can did do does each every find for from given he her his how if
    in is it its of on she so suppose that the their then there these they this to was we what when where which who why
    with you
""".split()

# A token is a number with its separators, a run of letters, or one character of a script written without spaces.
_CJK_RANGES = r"\u3040-\u30ff\u4e00-\u9fff"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++)*+|[\p{{N}}{_CJK_RANGES}]"
_LITERAL, _NUMBER, _NAME, _UNIT = range(4)

# Broadcast thresholds for benchmark windows and contaminated texts. Larger inputs fall back to a shuffle join.
_MAX_BROADCAST_WINDOWS = 2_000_000
_MAX_BROADCAST_TEXTS = 500_000


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting a benchmark leak.

    Windows are ``window`` tokens long. A shorter item forms a single window, and an item with fewer than
    ``min_literals`` tokens is too short to distinguish from a chance match. A window with fewer than ``min_literals``
    literal words matches on its exact values, or on any values once it is expanded to contain that many. Exact values
    are therefore required only for items with too few literals overall. A text contains an item if consistent
    alignments cover at least ``min_tokens`` of the item's tokens, or at least the fraction ``min_coverage``.

    Wording shared by more than ``max_sharing`` items may be boilerplate instructions, so if an item also has more
    distinctive wording, those two thresholds apply to that wording only. A text also contains the item if, including
    shared wording, it matches ``min_shared_tokens`` of its tokens (a long passage) or the fraction
    ``min_shared_coverage`` (most of the template).
    """

    window: int = 8
    min_literals: int = 4
    min_consistency: float = 0.8
    min_tokens: int = 13
    min_coverage: float = 0.6
    max_sharing: int = 20
    min_shared_tokens: int = 26
    min_shared_coverage: float = 0.8


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per distinct text (``text_id``) and benchmark item (``item_id``) that it contains.

    ``matched_tokens`` and ``coverage`` measure how much of the item matched, and ``changed_slots`` counts its replaced
    values. They refer to the whole item or to its distinctive wording, whichever meets its threshold with higher
    coverage. Items are deduplicated by text, keeping the lowest id, and items without text are ignored.
    """
    segments_df, widths = _build_benchmark_segments(benchmark_df, config)
    fixed_widths = F.lit([width for width in widths if width <= config.window]).cast(
        "array<int>"
    )
    windows_df = _explode_windows(
        _build_templates(docs_df, _text_id()), fixed_widths, config
    ).filter(F.col("width").isin(widths))
    keyed_df = windows_df.select(
        "text_id",
        "at",
        _window_key(config).alias("key"),
        _slice_window("values").alias("values"),
    )
    window_matches_df = keyed_df.join(
        broadcast_if_small(_index(segments_df), _MAX_BROADCAST_WINDOWS), "key"
    )
    segment_matches_df = (
        _aggregate_segment_matches(window_matches_df)
        .join(segments_df, "stretch")
        .filter(F.col("quoted") >= F.col("needed"))
    )
    return _select_leaks(
        _find_consistent_alignments(segment_matches_df, config), config
    )


def mark_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of matched items, ``n_items``.

    ``item_id``, ``coverage`` and ``changed_slots`` describe the item with the highest coverage, with ties broken by
    lowest id. For a clean document they are null, 0 and 0. Empty or null text is clean.
    """
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "changed_slots", "coverage")
    ).alias("best")
    leak_summary_df = (
        find_leaks(docs_df, benchmark_df, config)
        .groupBy("text_id")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    joined_df = docs_df.select("doc_id", _text_id()).join(
        broadcast_if_small(leak_summary_df, _MAX_BROADCAST_TEXTS), "text_id", "left"
    )
    is_contaminated = F.col("best").isNotNull().alias("contaminated")
    report_df = joined_df.select(
        "doc_id",
        is_contaminated,
        "n_items",
        "best.item_id",
        "best.coverage",
        "best.changed_slots",
    )
    return report_df.fillna(0, ["n_items", "coverage", "changed_slots"])


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item."""
    contaminated_ids_df = broadcast_if_small(
        find_leaks(docs_df, benchmark_df, config).select("text_id").distinct(),
        _MAX_BROADCAST_TEXTS,
    )
    return (
        docs_df.select(_text_id(), F.struct("*").alias("doc"))
        .join(contaminated_ids_df, "text_id", "left_anti")
        .select("doc.*")
    )


def _build_benchmark_segments(
    benchmark_df: DataFrame, config: MatchConfig
) -> tuple[DataFrame, list[int]]:
    """Return one row per item segment, with its ``windows``, token kinds and values, and the distinct window widths.

    A segment counts toward its item only in texts that share at least ``needed`` tokens with the benchmark.
    """
    items_df = benchmark_df.groupBy("text").agg(F.min("item_id").alias("item_id"))
    # Also index each item in lowercase, where no token is a name, so that copies are found regardless of case.
    case_variants = F.posexplode(F.array("text", F.lower("text"))).alias(
        "spelling", "text"
    )
    templates_df = _build_templates(
        items_df.select("item_id", _text_id().alias("item"), case_variants),
        "item_id",
        "item",
        "spelling",
    )
    width = F.least(F.size("values"), F.lit(config.window))
    join_keys = F.array_distinct(
        F.array(_window_key(config), F.xxhash64(_slice_window("values")))
    )
    windows_df, metrics = materialize_with_metrics(
        _explode_windows(
            templates_df, F.array(F.when(width >= config.min_literals, width)), config
        ).select(
            "item",
            "spelling",
            "at",
            "width",
            F.posexplode(join_keys).alias("keying", "key"),
        ),
        widths=F.collect_set("width"),
    )

    runs_df = materialize(_find_window_runs(windows_df, config))
    positions = F.sequence(F.col("offset") + 1, F.col("offset") + F.col("length"))
    distinctive_counts_df = (
        runs_df.filter("telling")
        .groupBy("item")
        .agg(F.size(_collect_array_union(positions)).alias("telling_tokens"))
    )
    shared_threshold = F.least(
        F.lit(max(config.min_shared_tokens, config.min_tokens)),
        max(config.min_shared_coverage, config.min_coverage) * F.size("values"),
    )
    segments_df = runs_df.join(
        templates_df.join(distinctive_counts_df, "item"), ["item", "spelling"]
    ).select(
        *(
            F.xxhash64("windows").alias("stretch"),
            "windows",
            "item_id",
            "item",
            "offset",
            "telling",
            "telling_tokens",
        ),
        *(F.size("values").alias("item_tokens"), shared_threshold.alias("bar")),
        F.when(F.col("telling"), 0).otherwise(shared_threshold).alias("needed"),
        F.slice("kinds", F.col("offset") + 1, F.col("length")).alias("kinds"),
        F.slice("values", F.col("offset") + 1, F.col("length")).alias("item_values"),
    )
    return materialize(segments_df), sorted(metrics["widths"])


def _find_window_runs(windows_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Group each item's consecutive windows into runs shared by the same number of items.

    A run starts after ``offset`` tokens. ``telling`` flags the item's distinctive wording.
    """
    counted_df = join_summary(
        windows_df,
        windows_df.groupBy("key").agg(F.count_distinct("item").alias("sharing")),
        "key",
    )
    window_frequency = F.max("sharing").over(
        Window.partitionBy("item", "spelling", "at", "width")
    )
    min_frequency = F.min("holders").over(Window.partitionBy("item", "spelling"))
    group_cols = ["item", "spelling", "keying", "sharing", "telling"]
    return (
        counted_df.withColumn("holders", window_frequency)
        .withColumn(
            "telling",
            F.col("holders") <= F.greatest(min_frequency, F.lit(config.max_sharing)),
        )
        .withColumn(
            "run",
            F.col("at")
            - F.dense_rank().over(Window.partitionBy(*group_cols).orderBy("at")),
        )
        .withColumn(
            "offset", F.min("at").over(Window.partitionBy(*group_cols, "run")) - 1
        )
        .withColumn("step", F.col("at") - F.col("offset") - 1)
        .groupBy(*group_cols, "offset")
        .agg(
            F.sort_array(F.collect_set(F.struct("step", "key"))).alias("windows"),
            F.max(F.col("step") + F.col("width")).alias("length"),
        )
    )


def _index(segments_df: DataFrame) -> DataFrame:
    """Index the windows of each distinct segment by ``key``, with the minimum ``needed`` across the segment's items."""
    deduplicated_df = segments_df.groupBy("stretch").agg(
        F.min("needed").alias("needed"), F.first("windows").alias("windows")
    )
    return deduplicated_df.select("stretch", "needed", F.inline("windows"))


def _text_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_id")


def _classify_token(token: Column, word: Column) -> Column:
    is_mixed_case = (token != word) & (token != F.upper(token))
    return (
        F.when((token < ":") | word.isin(NUMBER_WORDS), _NUMBER)
        .when(word.isin(UNITS), _UNIT)
        .when(is_mixed_case & ~word.isin(SENTENCE_STARTERS), _NAME)
        .otherwise(_LITERAL)
    )


def _build_templates(texts_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Tokenize each text and return its token ``kinds``, hashed ``values`` and the ``template`` that combines them."""
    tokens = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_TOKEN_PATTERN), 0
    )
    template = F.zip_with(
        "kinds",
        "values",
        lambda kind, value: F.when(kind == _LITERAL, value).otherwise(kind),
    )
    return (
        texts_df.select(*passthrough_cols, tokens.alias("tokens"))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("kinds", F.zip_with("tokens", "words", _classify_token))
        .withColumn("values", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("template", template)
        .drop("tokens", "words")
    )


def _explode_windows(
    templates_df: DataFrame, widths: Column, config: MatchConfig
) -> DataFrame:
    """Return one row per window of the given ``widths`` and per expanded window, with its ``width`` and start (``at``)."""
    fixed_ranges = F.transform(
        widths,
        lambda width: _window_range(F.lit(1), F.size("kinds") - width + 1, width),
    )
    literal_positions = F.filter(
        F.sequence(F.lit(0), F.size("kinds") + 1), _is_literal_or_boundary
    )
    return (
        templates_df.withColumn("literals", literal_positions)
        .withColumn("spans", F.concat(fixed_ranges, _expand_windows(config)))
        # With a non-outer generator, Spark would infer a filter that tokenizes the text a second time.
        .select(*templates_df.columns, F.inline_outer("spans"))
        .withColumn(
            "at",
            F.explode(
                F.when(F.col("last") >= F.col("first"), F.sequence("first", "last"))
            ),
        )
    )


def _window_range(first_start: Column, last_start: Column, width: Column) -> Column:
    """Build a struct describing the windows of one width that start from ``first_start`` to ``last_start``, inclusive."""
    return F.struct(
        first_start.alias("first"), last_start.alias("last"), width.alias("width")
    )


def _is_literal_or_boundary(place: Column) -> Column:
    return F.coalesce(F.get("kinds", place - 1), F.lit(_LITERAL)) == _LITERAL


def _expand_windows(config: MatchConfig) -> Column:
    """Expand each window with too few literal words, to the right and to the left, until it contains enough.

    The ``literals`` column holds the positions of those words, with a sentinel just outside each end of the text.
    """

    def expand_after(index: Column) -> Column:
        offsets = (0, 1, config.min_literals, config.min_literals + 1)
        prev_pos, first_pos, last_pos, next_pos = (
            F.get("literals", index + offset) for offset in offsets
        )
        right_expanded = F.transform(
            F.sequence(prev_pos + 1, first_pos),
            lambda start: _window_range(start, start, last_pos - start + 1),
        )
        left_expanded = F.transform(
            F.sequence(last_pos, next_pos - 1),
            lambda end: _window_range(first_pos, first_pos, end - first_pos + 1),
        )
        return F.filter(
            F.concat(right_expanded, left_expanded),
            lambda span: span["width"] > config.window,
        )

    def expand_if_sparse(prev_pos: Column, index: Column) -> Column:
        return F.when(
            F.get("literals", index + (config.min_literals + 1)) - prev_pos
            > config.window + 1,
            expand_after(index),
        )

    return F.flatten(F.array_compact(F.transform("literals", expand_if_sparse)))


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("at"), F.col("width"))


def _window_key(config: MatchConfig) -> Column:
    literal_count = F.col("width") - F.size(
        F.array_remove(_slice_window("kinds"), _LITERAL)
    )
    return F.xxhash64(
        F.when(
            literal_count >= config.min_literals, _slice_window("template")
        ).otherwise(_slice_window("values"))
    )


def _collect_array_union(array_col: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _aggregate_segment_matches(window_matches_df: DataFrame) -> DataFrame:
    """Collect the matched ``tokens`` per text, segment and ``start``, with the text's total matched count (``quoted``).

    Matches that can't produce a leak are pruned, so boilerplate alone is never joined to all the items that share it.
    """
    start = (F.col("at") - F.col("step")).alias("start")
    tokens_df = window_matches_df.select(
        "text_id",
        "stretch",
        "needed",
        start,
        "step",
        F.posexplode("values").alias("nth", "value"),
    )
    token = F.struct((F.col("step") + F.col("nth")).alias("step"), "value")
    grouped_tokens = tokens_df.groupBy("text_id", "stretch", "needed", "start")
    segment_matches_df = materialize(
        grouped_tokens.agg(F.collect_set(token).alias("tokens"))
    )
    totals_df = segment_matches_df.groupBy("text_id").agg(
        F.size(_collect_array_union(_token_positions("start"))).alias("quoted")
    )
    return (
        join_summary(segment_matches_df, totals_df, "text_id")
        .filter(F.col("quoted") >= F.col("needed"))
        .drop("needed")
    )


def _token_positions(offset_col: str) -> Column:
    return F.transform("tokens", lambda token: F.col(offset_col) + token["step"])


def _find_consistent_alignments(
    segment_matches_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return consistent alignments with their item positions (``places``), ``text_places`` and distinct ``slots``.

    These arrays are bounded by the item's length. Each text is aligned with the ``whole`` item and, separately, with
    only its distinctive wording.
    """

    def pair_with_item_token(token: Column) -> Column:
        item_fields = (
            F.get(name, token["step"]).alias(name) for name in ("kinds", "item_values")
        )
        return F.struct(*item_fields, token["value"].alias("values"))

    slots = F.filter(
        F.transform("tokens", pair_with_item_token),
        lambda slot: slot["kinds"] != _LITERAL,
    )
    shift = (F.col("start") - F.col("offset")).alias("shift")
    size = (
        F.when(F.col("whole"), F.col("item_tokens"))
        .otherwise(F.col("telling_tokens"))
        .alias("size")
    )
    scoped_matches_df = segment_matches_df.withColumn(
        "whole", F.explode(F.lit([True, False]))
    ).filter("whole OR telling")
    alignments_df = scoped_matches_df.groupBy(
        "text_id", "item_id", "item", "whole", size, "bar", shift
    ).agg(
        _collect_array_union(_token_positions("offset")).alias("places"),
        _collect_array_union(_token_positions("start")).alias("text_places"),
        _collect_array_union(slots).alias("slots"),
    )
    # In a one-to-one mapping, each side has as many distinct values as there are distinct pairs.
    min_distinct_values = F.least(
        *(
            F.size(F.array_distinct(f"slots.{side}"))
            for side in ("item_values", "values")
        )
    )
    return alignments_df.filter(
        min_distinct_values >= config.min_consistency * F.size("slots")
    )


def _select_leaks(alignments_df: DataFrame, config: MatchConfig) -> DataFrame:
    changed_values = F.filter(
        "slots", lambda slot: slot["item_values"] != slot["values"]
    )["item_values"]
    candidates_df = alignments_df.groupBy(
        "text_id", "item_id", "item", "whole", "size", "bar"
    ).agg(
        F.size(_collect_array_union("places")).cast("long").alias("matched_tokens"),
        F.size(_collect_array_union("text_places")).alias("text_tokens"),
        F.size(_collect_array_union(changed_values))
        .cast("long")
        .alias("changed_slots"),
    )
    coverage = F.col("matched_tokens") / F.col("size")
    is_distinctive_match = (F.col("matched_tokens") >= config.min_tokens) | (
        coverage >= config.min_coverage
    )
    # Check the token count in the text too, or an instruction repeated within an item would count as a long passage.
    is_whole_match = F.least("matched_tokens", "text_tokens") >= F.col("bar")
    leaks_df = candidates_df.filter(
        F.when(F.col("whole"), is_whole_match).otherwise(is_distinctive_match)
    )
    best_match = F.max(
        F.struct(coverage.alias("coverage"), "matched_tokens", "changed_slots")
    ).alias("best")
    best_matches_df = leaks_df.groupBy("text_id", "item_id", "item").agg(best_match)
    return best_matches_df.select(
        "text_id",
        "item_id",
        "best.matched_tokens",
        "best.coverage",
        "best.changed_slots",
    )
