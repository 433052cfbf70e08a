"""Table schemas and domain constants."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sentinel customer ID shared by all guest checkouts.
GUEST_ID = -1

# Stock codes that are postage, fees or manual adjustments rather than goods.
FEE_CODES = ("POST", "DOT", "M", "BANK CHARGES", "AMAZONFEE")

# Maps lowercase country spellings to their canonical names.
COUNTRY_ALIASES = {
    "uk": "United Kingdom",
    "u.k.": "United Kingdom",
    "united kingdom": "United Kingdom",
}

# Default quarter for reports and models. The start is inclusive and the end is exclusive.
QUARTER_START = "2023-10-01"
QUARTER_END = "2024-01-01"

# Maps the eight export fields to their CSV header names.
EXPORT_HEADER = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
EXPORT_FIELDS = list(EXPORT_HEADER)

# Monetary values are decimals so that sums don't depend on partitioning. Prices use a scale of 4,
# because a scale of 2 would round a price of 0.001 to zero.
MONEY = DecimalType(18, 2)
PRICE = DecimalType(14, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The first column of each model table is its primary key.
MODEL_SCHEMAS = {
    "customers": _build_schema(customer_id=LongType(), country=StringType()),
    "products": _build_schema(
        stock_code=StringType(),
        description=StringType(),
        is_product=IntegerType(),
        unit_price_avg=MONEY,
    ),
    "invoices": _build_schema(
        invoice_no=StringType(),
        customer_id=LongType(),
        invoice_date=TimestampNTZType(),
        is_cancelled=IntegerType(),
    ),
    "invoice_lines": _build_schema(
        invoice_line_id=LongType(),
        invoice_no=StringType(),
        stock_code=StringType(),
        quantity=LongType(),
        unit_price=PRICE,
        line_revenue=MONEY,
    ),
}
PRIMARY_KEYS = {table: schema.names[0] for table, schema in MODEL_SCHEMAS.items()}

# (child, parent) table pairs. Each foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    ("invoices", "customers"),
    ("invoice_lines", "invoices"),
    ("invoice_lines", "products"),
)

# The mean price is null for products that were only ever given away for free.
NULLABLE_COLUMNS = frozenset({"unit_price_avg"})

SCHEMAS = {
    **MODEL_SCHEMAS,
    "raw_export": _build_schema(
        src_seq=LongType(), **dict.fromkeys(EXPORT_FIELDS, StringType())
    ),
    "export_files": _build_schema(file_no=LongType(), csv_text=StringType()),
    "staged_invoices": MODEL_SCHEMAS["invoices"],
    "staged_lines": MODEL_SCHEMAS["invoice_lines"],
}
