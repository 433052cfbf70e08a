"""Denormalize the model into a flat export, optionally injecting realistic data quality defects."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import fields
from tillroll.functions.hashing import hash_uniform
from tillroll.functions.text import title_case
from tillroll.model import Model
from tillroll.schema import EXPORT_FIELDS
from tillroll.sources.scratch import materialize

# The canonical name of the home country, followed by the variants found in exports.
UK_SPELLINGS = ("United Kingdom", "UK", "U.K.", "  united kingdom")


@dataclass(frozen=True)
class DefectRates:
    """The fraction of invoices (first two fields) or product lines (the rest) that receive each defect."""

    blank_customer: float = 0.06
    respelled_country: float = 0.15
    lower_case_description: float = 0.08
    title_case_description: float = 0.06
    zero_price: float = 0.01
    padded_stock_code: float = 0.03


def _flatten_lines(model: Model) -> DataFrame:
    """Build export rows with ``is_product``. Headers are formatted once per invoice, before the join to lines."""
    headers = model.invoices.join(model.customers, "customer_id").select(
        "invoice_no",
        fields.format_invoice_date(F.col("invoice_date")).alias("invoice_date"),
        fields.format_customer_id(F.col("customer_id")).alias("customer_id"),
        "country",
    )
    lines = model.invoice_lines.join(headers, "invoice_no").join(
        model.products, "stock_code"
    )
    return lines.withColumns(
        {
            "src_seq": F.col("invoice_line_id"),
            "quantity": F.col("quantity").cast("string"),
            "unit_price": fields.format_unit_price(F.col("unit_price")),
        }
    )


def flatten_export(model: Model) -> DataFrame:
    """Return one export row per invoice line whose invoice, customer and product exist, sequenced by line id."""
    return _flatten_lines(model).select("src_seq", *EXPORT_FIELDS)


def inject_defects(
    model: Model,
    seed: int = 42,
    rates: DefectRates = DefectRates(),
    num_duplicates: int = 25,
) -> DataFrame:
    """Return the flat export with defects injected at known rates, for testing a load at full scale.

    ``num_duplicates`` rows are repeated with ``copy_no`` 1. The choice of affected rows is deterministic for a seed.
    """

    def rand_per_invoice(salt: str) -> Column:
        return hash_uniform(seed, salt, "invoice_no")

    def rand_per_line(salt: str) -> Column:
        return F.when(F.col("is_product") == 1, hash_uniform(seed, salt, "src_seq"))

    def pad(text: Column, padding: str) -> Column:
        return F.concat(F.lit(padding), text, F.lit(padding))

    description = F.col("description")
    description_rand = rand_per_line("description")
    should_respell = (F.col("country") == UK_SPELLINGS[0]) & (
        rand_per_invoice("country") < rates.respelled_country
    )
    spelling = F.lit(list(UK_SPELLINGS))[
        (rand_per_invoice("spelling") * len(UK_SPELLINGS)).cast("int")
    ]
    defects = {
        "customer_id": F.when(rand_per_invoice("customer") < rates.blank_customer, ""),
        "country": F.when(should_respell, spelling),
        "description": F.when(
            description_rand < rates.lower_case_description, F.lower(description)
        ).when(
            description_rand
            < rates.lower_case_description + rates.title_case_description,
            pad(title_case(description), "  "),
        ),
        "unit_price": F.when(rand_per_line("price") < rates.zero_price, "0.0"),
        "stock_code": F.when(
            rand_per_line("code") < rates.padded_stock_code,
            pad(F.col("stock_code"), " "),
        ),
    }
    should_duplicate = F.col("src_seq").isin(
        _sample_line_ids(model, num_duplicates, seed)
    )
    return (
        _flatten_lines(model)
        .withColumns(
            {name: defect.otherwise(F.col(name)) for name, defect in defects.items()}
        )
        .withColumn(
            "copy_no",
            F.when(should_duplicate, F.lit([0, 1]))
            .otherwise(F.lit([0]))
            .cast("array<long>"),
        )
        .select("src_seq", F.explode("copy_no").alias("copy_no"), *EXPORT_FIELDS)
    )


def _sample_line_ids(model: Model, sample_size: int, seed: int) -> list[int]:
    """Return the ids of the ``sample_size`` exported lines with the lowest seeded hash values.

    Nearly every line is exported, so only the candidates with the lowest hashes are joined to check for inclusion.
    """
    line_hash = hash_uniform(seed, "duplicate", "invoice_line_id")
    total_lines = model.invoice_lines.count()
    num_candidates = 4 * sample_size
    while True:
        candidates = materialize(
            model.invoice_lines.filter(line_hash * total_lines < num_candidates)
        )
        exported = (
            _flatten_lines(replace(model, invoice_lines=candidates))
            .orderBy(line_hash, "src_seq")
            .select("src_seq")
        )
        if (
            len(sample := exported.take(sample_size)) == sample_size
            or num_candidates >= total_lines
        ):
            return [line.src_seq for line in sample]
        num_candidates *= 16
