"""Test data builders. All rows are synthetic, and the data quality issues are intentional."""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll import Model
from tillroll.schema import EXPORT_FIELDS, EXPORT_HEADER, FEE_CODES, SCHEMAS

HEADER = list(EXPORT_HEADER.values())

VALID_ROW = dict(
    zip(EXPORT_FIELDS, ("100", "A1", "mug", "2", "01/31/2023 19:00", "2.50", "1", "UK"))
)

# Nine export rows, few enough to compute the expected output of every report by hand.
SAMPLE_EXPORT_ROWS = [
    ("100", "a1", "red  mug", "2", "01/31/2023 19:00", "2.50", "1", "UK"),
    ("100", "a1", "red  mug", "2", "01/31/2023 19:00", "2.50", "1", "UK"),
    ("100", " a1 ", "red  mug", "2", "01/31/2023 19:00", "2.50", "1", "UK"),
    ("100", "POST", "postage", "1", "01/31/2023 19:00", "18.00", "1", "UK"),
    (" 101 ", "B2", "zinc pot", "1", "2/1/2023 8:00", "4.00", "1", "France"),
    ("102", "B2", "alloy pot", "3", "02/10/2023 10:00", "6.00", "", "Germany"),
    ("103", "C3", "sample", "5", "04/05/2023 09:30", "0.0", "", "Spain"),
    ("104", "A1", "red cup", "4", "04/06/2023 12:00", "3.00", "2", "france"),
    ("c105", "A1", "RED MUG", "-1", "11/04/2023 10:00", "3.00", "2", "france"),
]


def row(**fields: str | None) -> tuple:
    """Return a valid export row with the given fields overridden."""
    return tuple({**VALID_ROW, **fields}.values())


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, values, strict=True)) for values in rows], schema
    )


def create_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def export(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a raw export DataFrame, assigning ``src_seq`` in input order."""
    return create_df(
        spark,
        "raw_export",
        [(10 * position, *fields) for position, fields in enumerate(rows, 1)],
    )


def csv_text(records: list, header: list[str] = HEADER, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue()


def line(
    line_id: int, invoice_no: str, stock_code: str, quantity: int, unit_price: str
) -> tuple:
    revenue = (quantity * Decimal(unit_price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return line_id, invoice_no, stock_code, quantity, Decimal(unit_price), revenue


def build_tables(invoices: list[tuple]) -> dict[str, list[tuple]]:
    """Build the rows of each model table from (invoice_no, customer_id, timestamp, lines) tuples.

    Each line is either a stock code or a (stock_code, quantity, unit_price) tuple.
    """
    line_items = [
        (invoice_no, *((item, 1, "1") if isinstance(item, str) else item))
        for invoice_no, *_, items in invoices
        for item in items
    ]
    return {
        "customers": [
            (customer_id, "Ruritania")
            for customer_id in sorted({invoice[1] for invoice in invoices})
        ],
        "products": [
            (code, code, int(code not in FEE_CODES), None)
            for code in sorted({item[1] for item in line_items})
        ],
        "invoices": [
            (
                invoice_no,
                customer_id,
                datetime.fromisoformat(ts),
                int(invoice_no[0] == "C"),
            )
            for invoice_no, customer_id, ts, _ in invoices
        ],
        "invoice_lines": [
            line(line_id, *item) for line_id, item in enumerate(line_items, 1)
        ],
    }


def build_model(spark: SparkSession, invoices: list[tuple]) -> Model:
    return Model(
        **{
            name: create_df(spark, name, rows)
            for name, rows in build_tables(invoices).items()
        }
    )


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables that have unique keys but satisfy few other constraints.

    The data includes ties, unmatched rows, empty months, incorrect signs, half-cent amounts, timestamps in DST
    gaps, and strings that sort differently by code point and by UTF-16. It is skewed toward one customer and one
    stock code.
    """
    rng = random.Random(seed)
    tables = _generate_edge_case_model(rng)
    rows = [_generate_edge_case_row(rng, tables) for _ in range(900)]
    rows += rng.choices(rows, k=60) + [rows[0]] * 40
    rng.shuffle(rows)
    tables["raw_export"] = [
        (seq, *fields)
        for seq, fields in zip(rng.sample(range(-5000, 10**12), len(rows)), rows)
    ]
    tables["export_files"] = list(
        zip(range(-6, 100, 3), _generate_edge_case_files(rng, rows))
    )
    for name, stored, new_keys in (
        ("staged_invoices", tables["invoices"], [f"N{number}" for number in range(25)]),
        ("staged_lines", tables["invoice_lines"], list(range(10**6, 10**6 + 60))),
    ):
        tables[name] = _generate_edge_case_batch(rng, stored, new_keys)
    tables["staged_lines"] += [
        line(2 * 10**6 + number, f"N{number}", "HOT", 1, "1") for number in range(25)
    ]
    return tables


def _generate_edge_case_model(rng: random.Random) -> dict[str, list[tuple]]:
    countries = ["United Kingdom"] * 4 + [
        "france",
        "France",
        "",
        "ALL",
        "Ånsgard",
        "\U0001d400land",
        "Ａland",
    ]
    codes = [
        "HOT",
        "",
        "\U0001d400",
        "Ａ",
        "A|B",
        *(f"P{number}" for number in range(14)),
    ]
    descriptions = [
        "",
        "RED MUG",
        "RED MUG",
        "RED MUGS",
        "RÉD JUG",
        "BLUE TIN POT",
        "BLUE TIN PAN",
        "\U0001d400",
        "AB",
    ]
    base_times = [
        "2022-03-27 01:15",
        "2022-07-01 00:00",
        "2022-09-29 00:00",
        "2022-10-30 01:30",
        "2022-12-31 23:30",
    ]
    base_times += [
        "2023-02-28 23:00",
        "2023-03-26 00:30",
        "2023-08-15 12:00",
        "2023-09-30 23:30",
        "2023-12-31 23:00",
    ]
    prices = ["1", "1", "2", "2", "3", "2.005", "0.3333", "0.001", "0", "-1", "9", "30"]

    invoices, line_items, basket = [], [], []
    for number in range(95, 395):
        is_cancelled = rng.random() < 0.2
        customer_id = rng.choice(
            [
                1,
                1,
                1,
                -1,
                rng.randrange(2, 8),
                rng.randrange(2, 8),
                rng.randrange(2, 45),
            ]
        )
        ts = datetime.fromisoformat(rng.choice(base_times)) + timedelta(
            minutes=rng.choice([0, 10, 11, 30, 60, 61, 91])
        )
        if invoices and rng.random() < 0.15:
            customer_id = invoices[-1][1]
            ts = invoices[-1][2] + timedelta(minutes=rng.choice([0, 10, 11]))
        else:
            basket_codes = rng.choices(
                [*codes, "HOT", "HOT", "HOT", "POST", "M", "UNLISTED"],
                k=rng.choice([0, 1, 3, 5, 12]),
            )
            sign = -1 if is_cancelled else 1
            basket = [
                (code, sign * rng.choice([1, 1, 2, 3, 0, -1]), rng.choice(prices))
                for code in basket_codes
            ]
        invoices.append(
            (
                f"C{number}" if is_cancelled else str(number),
                customer_id,
                ts,
                int(is_cancelled),
            )
        )
        line_items += [
            (invoices[-1][0], *item) for item in rng.sample(basket, len(basket))
        ]
    line_items += [
        ("ORPHAN", "HOT", 5, "2"),
        ("900", "P1", 1, "1"),
        (invoices[0][0], "FREE", 1, "0"),
    ]
    return {
        "customers": [(customer, rng.choice(countries)) for customer in range(-1, 40)],
        "products": [
            (
                code,
                rng.choice(descriptions),
                int(code not in FEE_CODES),
                rng.choice([None, Decimal("1.50")]),
            )
            for code in (*codes, "POST", "M", "UNSOLD", "FREE")
        ],
        "invoices": invoices,
        "invoice_lines": [
            line(line_id, *item)
            for line_id, item in zip(
                rng.sample(range(9000), len(line_items)), line_items
            )
        ],
    }


def _generate_edge_case_row(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> tuple:
    def sample_field(common_values: list[str], edge_cases: list[str]) -> str | None:
        if rng.random() < 0.03:
            return rng.choice([*edge_cases, "", " ", None])
        padding = rng.choice([""] * 12 + [" ", "\t", "\xa0", "\x1f", "\n"])
        return padding + rng.choice(common_values) + padding

    invoice_no, customer_id, ts, _ = rng.choice(tables["invoices"][:120])
    ts += timedelta(days=rng.choice([0] * 20 + [1, 400]))
    dates = [
        f"{ts:%m/%d/%Y %H:%M}",
        f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute}",
    ]
    return (
        sample_field(
            [invoice_no, f"{invoice_no}0", f"{invoice_no}0"],
            ["c17", "C17", "17", "900"],
        ),
        sample_field(
            [
                "HOT",
                "hot",
                "P1",
                "p2",
                "UNSOLD",
                "NEW",
                "post",
                "Bank Charges",
                "UNLISTED",
            ],
            ["straße"],
        ),
        sample_field(
            ["red  mug", "RED MUG", "Fuß\xa0bank", 'pot, 12" \\', "two\r\nlines", ""],
            ["NULL", "é" * 2000],
        ),
        sample_field(
            ["1", "+1", "002", "-1", "0"], ["1.5", "123456789", "１", "99999999"]
        ),
        sample_field(
            dates,
            ["02/29/2023 10:00", "1/1/1899 0:0", "1/1/2023 24:00", "2023-01-01 10:00"],
        ),
        sample_field(
            ["1", "1.0", "2.005", "0.001", "0", "-2.005"],
            ["2,50", ".5", "1.00001", "1e2"],
        ),
        sample_field(
            [str(customer_id)] * 9 + ["", "+007", "500"], ["1.0", "9" * 19, "9" * 18]
        ),
        sample_field(
            ["UK", "u.k.", "UNITED KINGDOM", "France", "france", "Ånsgard"],
            ["United  Kingdom"],
        ),
    )


def _generate_edge_case_files(rng: random.Random, rows: list[tuple]) -> list[str]:
    first_file = csv_text(rows[:60])
    return [
        first_file,
        "",
        csv_text(SAMPLE_EXPORT_ROWS, lineterminator="\n").rstrip("\n"),
        csv_text(
            [fields[::-1] for fields in rows[40:120]],
            HEADER[::-1],
            quoting=csv.QUOTE_ALL,
        ),
        csv_text([]),
        "\r\n\n"
        + csv_text(
            [
                *SAMPLE_EXPORT_ROWS,
                [],
                [" "],
                [""],
                rows[1][:7],
                [*rows[2], ""],
                *rng.sample(rows, 200),
            ]
        ),
        csv_text(rows[:5], [*HEADER[:-1], "InvoiceNo"]),
        csv_text(rows[:5], [column.lower() for column in HEADER]),
        "\n\n",
        first_file,
    ]


def _generate_edge_case_batch(
    rng: random.Random, stored: list[tuple], new_keys: list
) -> list[tuple]:
    batch = []
    for _ in range(4 * len(new_keys)):
        values = list(rng.choice(stored))
        col_idx = rng.randrange(len(values))
        values[col_idx] = rng.choice(
            [
                values[col_idx],
                values[col_idx],
                rng.choice(stored)[col_idx],
                rng.choice(stored)[col_idx],
                None,
            ]
        )
        if rng.random() < 0.3:
            values[0] = rng.choice(new_keys)
        batch += [tuple(values)] * rng.choice([1, 1, 1, 3])
    return batch
