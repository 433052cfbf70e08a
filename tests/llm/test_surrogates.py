"""Tests for PII pseudonymization. All names, addresses and numbers here are synthetic."""

import ipaddress
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm import corpus
from tillroll.llm import queries, surrogates
from tillroll.llm.personal_data import GIVEN_NAMES

TEXTS = {
    "people": "Mary Quill met John Quill and Dr. Vance. Later Mary told VANCE that Quill was late. Paris was not.",
    "elsewhere": "Ask Mary Quill.",
    "russian": "Анна Иванова и Иван Петров",
    "phones": "+1 (212) 555-0147 or 212.555.0147 or 212-555-0148 or +442079460000",
    "cards": "4111 1111 1111 1111, 4111111111111111, 4111111111111112",
    "others": "jo.7@mail.example.com JO.7@MAIL.EXAMPLE.COM 192.0.2.17. 078-05-1120",
    "harmless": "Version 2.0.1 of 2023-01-05 cost 1,234.56 in May; see 999.1.1.1 and 1.2.3.4.5. Anna Anna Anna a@b",
    "long": corpus.generate_text(5, 30_000) + " 192.0.2.17 and" * 3000,
}


def pseudonymize_texts(spark, key: str, names=TEXTS) -> dict[str, str]:
    docs = corpus.table(
        spark,
        {"name": pa.string(), "text": pa.string()},
        [(name, TEXTS[name]) for name in names],
    )
    return dict(surrogates.pseudonymize(docs, key).collect())


def layout(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def has_valid_check_digit(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def rewritten(spark):
    return pseudonymize_texts(spark, "one key")


def test_names_preserve_gender_case_and_coreference(rewritten):
    pattern = r"(\w+) (\w+) met (\w+) \2 and Dr\. (\w+)\. Later \1 told (\w+) that \2 was late\. Paris was not\."
    female_name, surname, male_name, doctor, doctor_upper = re.fullmatch(
        pattern, rewritten["people"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
        and doctor_upper == doctor.upper()
    )
    assert (
        not {female_name, surname, male_name, doctor}
        & {"Mary", "Quill", "John", "Vance"}
        and surname.istitle()
    )
    assert rewritten["elsewhere"] == f"Ask {female_name} {surname}."


def test_names_preserve_script_and_gendered_suffix(rewritten):
    pattern = r"(\w+) ([А-Я][а-я]+ова) и (\w+) ([А-Я][а-я]+ов)"
    female_name, female_surname, male_name, male_surname = re.fullmatch(
        pattern, rewritten["russian"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert not {female_name, female_surname, male_name, male_surname} & set(
        TEXTS["russian"].split()
    )


def test_phone_number_gets_same_surrogate_across_formats(rewritten):
    first, second, third, uk_number = (
        re.sub(r"\D", "", number) for number in rewritten["phones"].split(" or ")
    )
    assert layout(rewritten["phones"]) == layout(
        TEXTS["phones"]
    ) and uk_number.startswith("44")
    assert (
        first == "1" + second and len({second, third, "2125550147", "2125550148"}) == 4
    )


def test_card_numbers_preserve_network_and_luhn_validity(rewritten):
    spaced, unspaced, invalid = rewritten["cards"].replace(" ", "").split(",")
    assert (
        layout(rewritten["cards"]) == layout(TEXTS["cards"])
        and spaced == unspaced != "4111111111111111"
    )
    assert (
        unspaced[0] == "4"
        and has_valid_check_digit(unspaced)
        and not has_valid_check_digit(invalid)
    )


def test_emails_ips_and_ssns_preserve_format(rewritten):
    email, email_upper, ip, ssn = rewritten["others"].split()
    assert (
        layout(email) == "aa.0@aaaa.aaaaaaa.aaa"
        and email.endswith(".com")
        and email_upper == email.upper()
    )
    assert ipaddress.ip_address(ip[:-1]) and layout(ssn) == "000-00-0000"
    assert not set(rewritten["others"].split()) & set(TEXTS["others"].split())
    assert rewritten["long"] == TEXTS["long"].replace("192.0.2.17", ip[:-1])
    assert rewritten["harmless"] == TEXTS["harmless"]


def test_surrogates_are_deterministic_per_key(spark, rewritten, no_broadcasts):
    with_same_key, with_other_key = (
        pseudonymize_texts(spark, key, ["people", "phones"])
        for key in ("one key", "another key")
    )
    assert all(
        with_same_key[name] == rewritten[name] != with_other_key[name]
        for name in with_same_key
    )


def test_surrogates_are_unique_and_avoid_real_values_in_dense_value_space(spark):
    entities = [f"{number:03d}" for number in range(700)]
    entities_df = corpus.table(
        spark, {"entity": pa.string()}, zip(entities)
    ).withColumn("kind", F.lit("phone"))
    mapping = {
        row.entity: row.surrogate
        for row in surrogates.assign_surrogates(
            entities_df.union(entities_df), "key"
        ).collect()
    }
    assert (
        sorted(mapping) == entities
        and len(set(mapping.values()) - set(entities)) == 700
    )


def test_edge_case_documents_and_other_columns_are_unchanged(spark):
    pii_rows = [(None, "Call 192.0.2.1")] * 2
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows() + pii_rows)
    ).withColumn("n", F.lit(-1))
    result = surrogates.pseudonymize(docs, "key", counts="found", length="n")
    assert_same_rows(
        result.filter("found.ip = 0").drop("found"),
        docs.filter(~F.col("text").eqNullSafe(pii_rows[0][1])),
    )
    first, second = result.filter("found.ip = 1").collect()
    assert (
        first == second and first.n == len(first.text) and first.text != pii_rows[0][1]
    )
    assert surrogates.pseudonymize(docs.limit(0), "key").dtypes == docs.dtypes


def test_query_replaces_all_pii_and_preserves_other_text(spark, medium_dir):
    pattern = re.compile(
        r"[\w.]+@[\w.]*\w|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}"
    )
    after = {
        row.doc_id: row.text
        for row in queries.pseudonymized_documents(spark, medium_dir).collect()
    }
    before = {
        doc["doc_id"]: doc["text"] for doc in corpus.read(medium_dir, "documents")
    }
    originals, replacements = (
        set(pattern.findall("\n".join(texts.values()))) for texts in (before, after)
    )
    assert (
        originals
        and len(originals) == len(replacements)
        and not originals & replacements
    )
    assert all(
        pattern.split(before[doc_id]) == pattern.split(after[doc_id])
        for doc_id in before
    )
