"""URL classification against an allow/block list of any size, using only DataFrame operations.

A list has two kinds of *entries*. A *rule* matches a host and its subdomains by path prefix. An *exact entry* matches
any URL with the same canonical form. Each URL is expanded into the few lookup keys that could match an entry. A blocked
Bloom filter over the list's keys discards nearly all of them without a shuffle, and the remaining candidates are
hash-joined with the list to remove false positives.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.generators import with_pushdown_barrier
from tillroll.llm.bloom import BlockedBloomFilter
from tillroll.operators.combine import broadcast_if_small, join_summary
from tillroll.sources.scratch import materialize_with_metrics

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|fbclid|gclid|msclkid|mc_[ce]id|ref)(=|$)"

# Lists up to this size are broadcast for the exact join. Larger lists are shuffled along with the candidates.
_MAX_BROADCAST_ENTRIES = 200_000


def build_rule_entries(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build list entries from rules given as ``verdict`` (allow or block), ``host`` and ``path`` tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1).select(F.inline(typed_rows), F.lit(False).alias("exact"))


def build_url_entries(urls: DataFrame, verdict: str = "block") -> DataFrame:
    """Build exact-match list entries from the ``url`` column, dropping URLs without a host."""
    canonical = _with_url_forms(urls.select("url")).select(
        F.lit(verdict).alias("verdict"), "canonical.*"
    )
    entries = canonical.select(
        "verdict",
        "host",
        F.concat("path", "query").alias("path"),
        F.lit(True).alias("exact"),
    )
    return entries.filter(F.col("host") != "")


def classify_urls(
    pages: DataFrame, entries: DataFrame, default: str = "allow", bits_per_key: int = 16
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, and the result of the list lookup.

    ``rule`` is the longest rule that matches the raw URL. ``verdict`` comes from the entry ``listed_as``, which is, in
    order of precedence: an exact entry, that rule, or the longest rule that matches the canonical URL (so a port or
    percent-encoding cannot bypass the list). If nothing matches, the verdict is ``default``. Ties between rules of
    equal length go to the longer host, then to block. Entries with a null are ignored and duplicates count once.

    A null URL, or one without ``://``, has an empty host and path.
    """
    key = _build_rule_key(_ascii_lower(F.col("host")), F.col("path"), F.col("exact"))
    host_depth = F.size(F.split("host", r"\."))
    is_rule = ~F.col("exact")
    entries, metrics = materialize_with_metrics(
        entries.dropna(subset=["verdict", "host", "path", "exact"])
        .groupBy(
            key.alias("key"), _ascii_lower(F.col("host")).alias("host"), "path", "exact"
        )
        .agg(F.max("verdict").alias("verdict")),
        count=F.count("*"),
        depths=F.collect_set(F.when(is_rule, host_depth)),
        lengths=F.collect_set(F.when(is_rule, F.length("path"))),
    )
    urls = _with_url_forms(pages.select("url"))
    probes = urls.select(
        "url",
        F.inline(
            _build_lookup_keys(sorted(metrics["depths"]), sorted(metrics["lengths"]))
        ),
    )
    candidates = BlockedBloomFilter.of(
        entries, "key", metrics["count"], bits_per_key
    ).possible_hits(probes, "key")
    matches = candidates.join(
        broadcast_if_small(entries, _MAX_BROADCAST_ENTRIES, otherwise="shuffle_hash"),
        "key",
    )

    entry = F.concat("host", "path")
    rank_cols = [
        F.length(entry),
        F.length("host"),
        F.col("verdict"),
        entry.alias("entry"),
    ]
    best_matches = matches.groupBy("url").agg(
        F.max(F.when(F.col("as_written"), F.struct(*rank_cols)))["entry"].alias("rule"),
        F.max(F.struct("exact", "as_written", *rank_cols)).alias("decisive"),
    )
    return join_summary(
        pages.select("page_id", "url"), best_matches, "url", "left"
    ).select(
        "page_id",
        *_extract_host_and_path(F.col("url")),
        "rule",
        F.coalesce("decisive.verdict", F.lit(default)).alias("verdict"),
        F.col("decisive.entry").alias("listed_as"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _part(url: Column, group: int) -> Column:
    """Extract a URL component by regex group: 1 for the host, 2 for the path, 3 for the query."""
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*+)([^?#]*+)\??+([^#]*+)", group
    )


def _extract_host_and_path(url: Column) -> list[Column]:
    return [_ascii_lower(_part(url, 1)).alias("host"), _part(url, 2).alias("path")]


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _with_url_forms(urls: DataFrame) -> DataFrame:
    """Add the raw (``written``) and ``canonical`` forms of each ``url``.

    Canonicalization removes the scheme, user info, port, ``www.``, dot segments, repeated slashes, tracking parameters
    and fragment, percent-decodes the host and path, and sorts the remaining query parameters.
    """
    url = F.col("url")
    host = F.regexp_replace(
        F.lower(_percent_decode(F.substring_index(_part(url, 1), "@", -1))),
        r":\d*+\z",
        "",
    )
    host = F.regexp_replace(F.btrim(host, F.lit(". ")), r"\Awww\.(?=.*\.)", "")

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    path = _percent_decode(_part(url, 2))
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    segments = F.when(path.contains(".."), resolved).otherwise(segments)
    trailing_segment = F.when(path.rlike(r"(\A|/\.{0,2})\z"), "")
    path = F.concat(F.lit("/"), F.concat_ws("/", segments, trailing_segment))

    query_params = F.filter(
        F.split(_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAM_PATTERN),
    )
    query = F.concat_ws(
        "?",
        F.lit(""),
        F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit("")),
    )
    canonical = F.struct(host.alias("host"), path.alias("path"), query.alias("query"))
    return urls.select(
        "url",
        with_pushdown_barrier(
            written=F.struct(*_extract_host_and_path(url)), canonical=canonical
        ),
    )


def _build_rule_key(host: Column, path: Column, exact: Column) -> Column:
    return F.concat(host, F.when(exact, "#=").otherwise("#^"), path)


def _build_lookup_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build the keys that could match a URL, given the host label counts and path lengths that occur in the rules."""

    def build_keys_for_form(form: str) -> Column:
        def build_keys_for_depth(depth: Column) -> Column:
            host = F.call_function(
                "substring_index", F.col(f"{form}.host"), F.lit("."), -depth
            )
            prefixes = F.transform(
                F.lit(path_lengths).cast("array<int>"),
                lambda length: F.left(f"{form}.path", length),
            )
            return F.transform(
                F.array_distinct(prefixes),
                lambda prefix: _build_rule_key(host, prefix, F.lit(False)),
            )

        return F.array_distinct(
            F.flatten(
                F.transform(F.lit(host_depths).cast("array<int>"), build_keys_for_depth)
            )
        )

    def tag_keys(keys: Column, as_written: bool) -> Column:
        return F.transform(
            keys,
            lambda key: F.struct(
                key.alias("key"), F.lit(as_written).alias("as_written")
            ),
        )

    exact_key = _build_rule_key(
        F.col("canonical.host"),
        F.concat("canonical.path", "canonical.query"),
        F.lit(True),
    )
    canonical_keys = F.array_append(
        F.array_except(
            build_keys_for_form("canonical"), build_keys_for_form("written")
        ),
        exact_key,
    )
    return F.concat(
        tag_keys(build_keys_for_form("written"), True), tag_keys(canonical_keys, False)
    )
