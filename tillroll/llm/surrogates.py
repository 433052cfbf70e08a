"""Pseudonymize PII with synthetic values of the same type, using only DataFrame operations.

Each *mention* is normalized to an *entity*, such as a phone number's digits or a lowercased surname. Every entity in
the corpus is assigned one *surrogate*, generated from a secret key and formatted to match each mention. This keeps
texts readable and preserves references to the same person or number. A candidate that collides with a real entity or
another entity's surrogate is rejected and regenerated, so distinct entities remain distinct.
"""

import hmac

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.generators import with_pushdown_barrier
from tillroll.llm import personal_data
from tillroll.llm.personal_data import (
    CAPITALIZED_WORD_PATTERN,
    PATTERNS,
    PERSON_PATTERN,
)
from tillroll.operators.combine import union_by_name
from tillroll.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
)

ENTITY_TYPES = (*PATTERNS, "name")
SECRET_CONF_KEY = "spark.tillroll.surrogates.secret"

# The first round draws one candidate per entity, and each retry draws this many. From the third round on, surrogates
# grow by one character per round, so that assignment finishes even if a format has too few values for its entities.
_DRAWS_PER_ROUND = 8
_MAX_ROUNDS = 12

_NUMERIC_PII_PATTERN = "|".join(
    pattern for kind, pattern in PATTERNS.items() if kind != "email"
)
_MENTION_PATTERN = rf"{PATTERNS['email']}|(?=[\d+(])(?:{_NUMERIC_PII_PATTERN})"
_COUNTRY_CODE_PATTERN = r"\A\+(?:\d{1,3}(?=\D)|[17]|\d\d)"
_GENDERED_SUFFIX_PATTERN = rf"(?<=..)(?:{'|'.join(personal_data.GENDERED_ENDINGS)})\z"


def get_secret_key(spark: SparkSession) -> str:
    """Return the key set in ``SECRET_CONF_KEY``. The fallback key is public, so it allows dictionary attacks."""
    return spark.conf.get(SECRET_CONF_KEY, "public key for trial runs")


def pseudonymize(
    docs: DataFrame,
    secret_key: str,
    counts: str | None = None,
    length: str | None = None,
) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers, SSNs, phone numbers and names with surrogates.

    A person is detected by a title or a known given name followed by a surname. Each part of that name is then
    replaced throughout the document, including where it appears alone. Surrogates are deterministic for a given
    ``secret_key`` and corpus. Texts without PII, including empty and null ones, are unchanged.

    ``counts`` optionally names an output column of mention counts per entity type, overwriting any existing column
    with that name. If ``length`` names an existing column, it is set to the new character count of each rewritten text.
    """
    text = F.coalesce("text", F.lit(""))
    has_pii = (text.contains("@") | text.rlike(r"\d[ .-]?\d")) & text.rlike(
        _MENTION_PATTERN
    ) | text.rlike(PERSON_PATTERN)
    # Only documents that contain PII are materialized and shuffled.
    split_docs = materialize(_split_at_mentions(docs.filter(has_pii)))
    mentions = materialize(_extract_mentions(split_docs))
    surrogates = assign_surrogates(
        mentions.filter(F.col("kind").isNotNull()), secret_key
    )
    replacements = (
        mentions.join(surrogates, ["kind", "entity"], "left")
        .withColumn("shown", _format_surrogate())
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "shown")))["shown"].alias(
                "shown"
            ),
            F.struct(
                *(
                    F.count_if(F.col("kind") == kind).alias(kind)
                    for kind in ENTITY_TYPES
                )
            ).alias("counts"),
        )
    )

    new_text = _interleave(F.col("gaps"), F.col("shown"))
    rewritten = F.col("doc").withField("text", new_text)
    unchanged = F.struct("*")
    if length in docs.columns:
        rewritten = rewritten.withField(length, F.length(new_text))
    if counts:
        rewritten = rewritten.withField(counts, F.col("counts"))
        unchanged = unchanged.withField(
            counts,
            F.struct(*(F.lit(0).cast("long").alias(kind) for kind in ENTITY_TYPES)),
        )
    rewritten_docs = split_docs.join(replacements, "row").select(rewritten.alias("doc"))
    return rewritten_docs.union(
        docs.filter(~has_pii).select(unchanged.alias("doc"))
    ).select("doc.*")


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) pair a ``surrogate`` that is unique within its kind.

    Known given names are permuted within the same script and gender. No other surrogate equals a real entity of its
    kind.
    """
    entities = materialize(entities.select("kind", "entity").distinct())
    name_mapping = _build_given_name_mapping(secret_key)
    is_given_name = (F.col("kind") == "name") & F.col("entity").isin(list(name_mapping))
    name_lookup = F.map_from_arrays(
        F.lit(list(name_mapping)), F.lit(list(name_mapping.values()))
    )
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", name_lookup[F.col("entity")]
        )
    ]

    pending = entities.filter(~is_given_name)
    draws = [0]
    for round_idx in range(_MAX_ROUNDS):
        seed = F.sha2(
            F.concat(
                F.lit(secret_key),
                F.sha2(
                    F.concat_ws("\0", F.lit(secret_key), "kind", "entity", "draw"), 256
                ),
            ),
            256,
        )
        seeded = pending.withColumn("draw", F.explode(F.lit(draws))).select(
            "*", with_pushdown_barrier(seed=seed)
        )
        candidates = seeded.select(
            "kind",
            "entity",
            "draw",
            with_pushdown_barrier(surrogate=_generate_surrogate(max(round_idx - 1, 0))),
        )
        reserved = union_by_name(
            [entities.withColumn("surrogate", F.col("entity")), *assigned]
        ).select("kind", "surrogate")
        available = candidates.filter(
            ~F.col("surrogate").isin(list(name_mapping))
        ).join(reserved, ["kind", "surrogate"], "left_anti")
        deduplicated = available.groupBy("kind", "surrogate").agg(
            F.min(F.struct("draw", "entity")).alias("first")
        )
        accepted = deduplicated.groupBy("kind", "first.entity").agg(
            F.min_by("surrogate", "first.draw").alias("surrogate")
        )
        assigned.append(materialize(accepted))

        previous_pending = pending
        unassigned = pending.join(assigned[-1], ["kind", "entity"], "left_anti")
        pending, metrics = materialize_with_metrics(unassigned, count=F.count("*"))
        drop_scratch_tables(previous_pending)
        if not metrics["count"]:
            return union_by_name(assigned)
        draws = list(range(draws[-1] + 1, draws[-1] + 1 + _DRAWS_PER_ROUND))
    raise RuntimeError(f"No free surrogate was found for {metrics['count']} entities.")


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Return each ``doc`` with its name parts (``names``), candidate ``mentions`` and surrounding text (``gaps``)."""
    person_names = F.array_join(
        F.regexp_extract_all("text", F.lit(PERSON_PATTERN), 0), " "
    )
    name_parts = F.array_except(
        F.regexp_extract_all(person_names, F.lit(CAPITALIZED_WORD_PATTERN), 0),
        F.lit(personal_data.TITLES),
    )
    docs_with_names = docs.select(F.struct("*").alias("doc"), name_parts.alias("names"))
    has_names = F.size("names") > 0
    text = F.col("doc.text")
    mention_or_word_pattern = f"{_MENTION_PATTERN}|{CAPITALIZED_WORD_PATTERN}"
    mentions = [
        F.regexp_extract_all(text, F.lit(pattern), 0)
        for pattern in (mention_or_word_pattern, _MENTION_PATTERN)
    ]
    return docs_with_names.select(
        F.monotonically_increasing_id().alias("row"),
        "doc",
        "names",
        F.when(has_names, mentions[0]).otherwise(mentions[1]).alias("mentions"),
        F.when(has_names, F.split(text, mention_or_word_pattern))
        .otherwise(F.split(text, _MENTION_PATTERN))
        .alias("gaps"),
    )


def _extract_mentions(split_docs: DataFrame) -> DataFrame:
    """Return one row per candidate ``mention`` with its ``kind`` and ``entity``. Non-name words have a null kind."""
    mention, kind = F.col("mention"), F.col("kind")
    matched_kind = F.coalesce(
        *(
            F.when(mention.rlike(rf"\A(?:{pattern})\z"), name)
            for name, pattern in PATTERNS.items()
        )
    )
    digits = F.regexp_replace(
        F.regexp_replace(mention, _COUNTRY_CODE_PATTERN, ""), r"\D", ""
    )
    entity = F.when(kind.isin("card", "ssn", "phone"), digits).otherwise(
        F.lower(mention)
    )
    candidates = split_docs.select(
        "row", F.posexplode_outer("mentions").alias("place", "mention")
    )
    candidates = candidates.withColumn("kind", matched_kind).withColumn(
        "entity", entity
    )

    name_parts = F.explode(
        F.array_distinct(F.transform("names", lambda part: F.lower(part)))
    )
    names = split_docs.select(
        "row", name_parts.alias("entity"), F.lit("name").alias("as_name")
    )
    return (
        candidates.join(names, ["row", "entity"], "left")
        .withColumn("kind", F.coalesce(kind, "as_name"))
        .drop("as_name")
    )


def _build_given_name_mapping(secret_key: str) -> dict[str, str]:
    """Map each known given name to another of the same script and gender, using a keyed cyclic permutation."""
    mapping = {}
    for names in personal_data.GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        mapping |= dict(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def _seeded_random_int(limit: Column | int, salt: Column | int) -> Column:
    """Return a pseudorandom integer in ``[0, limit)`` derived from the ``seed`` column and ``salt``."""
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(limit)).cast("int")


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _randomize_chars(text: Column) -> Column:
    """Replace each digit with a random digit, and each letter with a random vowel or consonant of the same script."""

    def replace_char(char: Column, position: Column) -> Column:
        cases = (
            F.when(char.rlike(pattern), letters)
            for pattern, letters in personal_data.ALPHABETS.items()
        )
        alphabet = F.coalesce(*cases, char)
        return F.substring(
            alphabet, _seeded_random_int(F.length(alphabet), position) + 1, 1
        )

    return F.array_join(F.transform(_split_chars(text), replace_char), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(char: Column, position: Column) -> Column:
        value = char.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(
        F.transform(_split_chars(F.reverse(digits)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _generate_surrogate(extra_chars: int) -> Column:
    """Generate a surrogate for the ``entity`` column, lengthened by ``extra_chars`` where the format allows.

    Email addresses keep their top-level domain and surnames keep their gendered suffix. Card numbers keep the leading
    digit, which identifies the network, and have a valid Luhn check digit if the original does.
    """
    entity = F.col("entity")
    letter_padding = F.lit(("an" * extra_chars)[:extra_chars])
    digit_padding = F.lit("0" * extra_chars)

    def randomize_stem(suffix_pattern: str) -> Column:
        stem = F.concat(letter_padding, F.regexp_replace(entity, suffix_pattern, ""))
        return F.concat(
            _randomize_chars(stem), F.regexp_extract(entity, suffix_pattern, 0)
        )

    card_payload = F.concat(
        F.left(entity, F.lit(1)),
        _randomize_chars(F.concat(F.substr(entity, F.lit(3)), digit_padding)),
    )
    check_digit = F.pmod(
        _luhn_sum(entity) - _luhn_sum(F.concat(card_payload, F.lit("0"))), F.lit(10)
    )
    surrogate_by_kind = {
        "email": randomize_stem(r"\.[^.]++\z"),
        "name": randomize_stem(_GENDERED_SUFFIX_PATTERN),
        "ip": F.concat_ws(
            ".",
            _seeded_random_int(223, 0) + 1,
            _seeded_random_int(256, 1),
            _seeded_random_int(256, 2),
            _seeded_random_int(254, 3) + 1,
        ),
        "card": F.concat(card_payload, check_digit.cast("string")),
    }
    cases = (
        F.when(F.col("kind") == kind, surrogate)
        for kind, surrogate in surrogate_by_kind.items()
    )
    return F.coalesce(*cases, _randomize_chars(F.concat(entity, digit_padding)))


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def _format_surrogate() -> Column:
    """Format the ``surrogate`` with the country code, separators and letter case of the original ``mention``."""
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    kind = F.col("kind")
    separators = F.split(F.regexp_replace(mention, _COUNTRY_CODE_PATTERN, ""), r"\d")
    formatted_number = F.concat(
        F.regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0),
        _interleave(separators, _split_chars(surrogate)),
    )
    return (
        F.when(kind.isNull(), mention)
        .when(kind.isin("card", "ssn", "phone"), formatted_number)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .when(kind == "name", F.initcap(surrogate))
        .otherwise(surrogate)
    )
