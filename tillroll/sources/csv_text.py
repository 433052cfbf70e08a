"""Parse CSV text into records and fields, either as whole files (small) or per input split (large).

Both paths follow the same rules. A leading byte order mark is skipped, and only LF or CRLF terminates a line.
A quote opens a quoted field only at the start of a field, and only if its closing quote is at the end of a field.
Any other quote is a literal, as in 12" PLATE or "OPEN MUG, so an unclosed quote does not corrupt other records.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.numbers import zero_if_null
from tillroll.functions.windows import rows_before, cumulative_window
from tillroll.operators.combine import union_by_name
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import materialize

# Possessive quantifiers prevent backtracking and keep the regex engine from recursing on long fields.
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++(?=,|\r?\n|\r?\z)'
_UNCLOSED_QUOTE_PATTERN = r'(?:"[^"]*+")*+"[^"]*+\z'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\n]*+"
_RECORD_PATTERN = rf"(?!\r?\n|\r?\z|\A\ufeff){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_ENDS_IN_QUOTES_PATTERN = (
    rf"\A(?:(?!{_UNCLOSED_QUOTE_PATTERN}){_FIELD_PATTERN},)*+{_UNCLOSED_QUOTE_PATTERN}"
)


def split_records(text: Column) -> Column:
    """Split a whole file's text into an array of records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",")
    )


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.endswith('"') & (field != '"'), unescaped
    ).otherwise(field)


def line_position_columns() -> list[Column]:
    """Return the columns that locate a scanned line: ``task`` ID, ``split`` offset and ``line`` order in the split."""
    return [
        F.spark_partition_id().alias("task"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    ]


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records with ``file_no``, a zero-based ``record_no`` per file and ``record_text``.

    The input needs ``file_no``, ``value`` and the columns from ``line_position_columns``.

    A line starts a record unless it begins inside quotes, but a split's initial quote state depends on earlier splits.
    Each split is therefore evaluated for both states (0 = outside quotes, 1 = inside), and the actual state is then
    resolved from one summary row per split. A file with only empty lines yields a record 0 with null text.
    """
    value = F.col("value")
    split_keys = ["task", "file_no", "split"]
    is_non_empty = ~value.isin("", "\r")
    line_variants = (value, F.concat(F.lit('"'), value))
    ends_in_quotes = F.array(
        *(
            F.col("closed_later") & line.rlike(_ENDS_IN_QUOTES_PATTERN)
            for line in line_variants
        )
    )
    starts_record = {
        state: is_non_empty & (F.col(f"begins_{state}") == 0) for state in (0, 1)
    }
    lines_with_counts = materialize(
        _with_quote_lookahead(lines, split_keys)
        .withColumn(
            "ends",
            F.when(value.contains('"'), ends_in_quotes.cast("array<int>")).otherwise(
                F.lit([0, 1])
            ),
        )
        .transform(_propagate_quote_state, rows_before(split_keys, "line"))
        .withColumns(
            {
                f"records_{state}": F.count_if(starts_record[state]).over(
                    cumulative_window(split_keys, "line")
                )
                for state in starts_record
            }
        )
    )

    preceding_splits = rows_before(["file_no"], "split")
    splits = materialize(
        lines_with_counts.groupBy("file_no", "split")
        .agg(
            F.array(F.max_by("ends_0", "line"), F.max_by("ends_1", "line")).alias(
                "ends"
            ),
            *(F.max(name).alias(name) for name in ("records_0", "records_1")),
        )
        .transform(_propagate_quote_state, preceding_splits)
        .withColumnRenamed("begins_0", "case")
        .select(
            "file_no", "split", "case", _select_by_quote_state("records").alias("size")
        )
        .withColumn("offset", zero_if_null(F.sum("size").over(preceding_splits)))
    )

    record_no = F.col("offset") + _select_by_quote_state("records") - 1
    numbered_lines = lines_with_counts.join(splits, ["file_no", "split"]).withColumn(
        "record_no", record_no
    )
    is_single_line = (_select_by_quote_state("begins") == 0) & (
        _select_by_quote_state("ends") == 0
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("split", "line", "value")))[
        "value"
    ]
    single_line_records = numbered_lines.filter(is_single_line & is_non_empty).select(
        "file_no", "record_no", value.alias("record_text")
    )
    multiline_records = (
        numbered_lines.filter(~is_single_line)
        .groupBy("file_no", "record_no")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    blank_files = (
        splits.groupBy("file_no")
        .agg(F.sum("size").alias("record_no"))
        .filter(F.col("record_no") == 0)
    )
    return union_by_name([single_line_records.union(multiline_records), blank_files])


def _with_quote_lookahead(lines: DataFrame, split_keys: list[str]) -> DataFrame:
    """Add ``closed_later``: whether a quoted field left open at the end of the line has a valid closing quote later.

    This is determined by the next line with an unescaped quote, looking into later splits if the current one has none.
    """
    continuation_line = F.concat(F.lit('"'), "value")
    has_unescaped_quote = F.col("value").contains('"') & ~continuation_line.rlike(
        rf"\A{_UNCLOSED_QUOTE_PATTERN}"
    )
    lines = lines.withColumn(
        "closes",
        F.when(
            has_unescaped_quote, continuation_line.rlike(rf"\A{_QUOTED_FIELD_PATTERN}")
        ),
    )
    next_quote_closes = F.last("closes", ignorenulls=True)

    splits = lines.groupBy("file_no", "split").agg(
        F.min_by("closes", F.when(has_unescaped_quote, F.col("line"))).alias("closes")
    )
    following_splits = rows_before(["file_no"], F.desc("split"))
    split_lookahead = splits.select(
        "file_no", "split", next_quote_closes.over(following_splits).alias("beyond")
    )
    closed_later = F.coalesce(
        next_quote_closes.over(rows_before(split_keys, F.desc("line"))),
        "beyond",
        F.lit(False),
    )
    return (
        lines.join(materialize(split_lookahead), ["file_no", "split"])
        .repartitionById(get_shuffle_partitions(lines.sparkSession), "task")
        .withColumn("closed_later", closed_later)
        .drop("closes", "beyond")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return F.when(F.col("case") == 0, F.col(f"{prefix}_0")).otherwise(
        F.col(f"{prefix}_1")
    )


def _propagate_quote_state(parts: DataFrame, earlier: WindowSpec) -> DataFrame:
    """Propagate the quote state across consecutive parts of a text (lines or splits).

    ``ends[n]`` is a part's end state given start state n. Adds ``begins_n`` and ``ends_n``, each part's start and end
    states when the first part starts in state n. A part either preserves the state, flips it or resets it to a
    constant, so the current state is the last reset value, flipped once for each subsequent flip.
    """
    end_states = F.col("ends")
    flip_count = F.col("flips")
    last_reset = F.last(
        F.when(end_states[0] == end_states[1], end_states[0] + flip_count),
        ignorenulls=True,
    ).over(earlier)
    return (
        parts.withColumn(
            "flips", F.count_if(end_states[0] > end_states[1]).over(earlier)
        )
        .withColumns(
            {
                f"begins_{state}": (F.coalesce(last_reset, F.lit(state)) + flip_count)
                % 2
                for state in (0, 1)
            }
        )
        .withColumns(
            {f"ends_{state}": end_states[F.col(f"begins_{state}")] for state in (0, 1)}
        )
        .drop("ends", "flips")
    )
