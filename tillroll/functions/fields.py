"""Parsers, normalizers and formatters for export fields.

Parsers return null for malformed input instead of raising, so that the row can be quarantined.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.functions.clock import format_minute
from tillroll.functions.text import PADDING, normalize_whitespace, strip
from tillroll.schema import COUNTRY_ALIASES, FEE_CODES, GUEST_ID, MONEY, PRICE

# Valid field formats, excluding surrounding whitespace. Dates are month/day/year hour:minute, from 1900 onward.
_QUANTITY_PATTERN = r"([+-]?\d{1,8})"
_UNIT_PRICE_PATTERN = r"([+-]?\d{1,8}(?:\.\d{1,4})?)"
_CUSTOMER_ID_PATTERN = r"([+-]?\d{1,18})"
_INVOICE_DATE_PATTERN = r"(\d\d?)/(\d\d?)/((?:19|[2-9]\d)\d\d) (\d\d?:\d\d?)"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{PADDING}*+{pattern}{PADDING}*+\z"


def _parse(text: Column, pattern: str, data_type: DataType | str) -> Column:
    return F.regexp_extract(text, _anchor_pattern(pattern), 1).try_cast(data_type)


def normalize_invoice_no(text: Column) -> Column:
    """Trim an invoice number. Case is preserved: c17 and C17 are different invoices."""
    return strip(text)


def normalize_stock_code(text: Column) -> Column:
    """Trim and uppercase a stock code."""
    return F.upper(strip(text))


def normalize_description(text: Column) -> Column:
    """Trim and uppercase a description, collapsing internal whitespace to single spaces."""
    return F.upper(normalize_whitespace(text))


def canonicalize_country(
    text: Column, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Trim a country name and map it to its canonical name if its lowercase form is in ``aliases``."""
    stripped = strip(text)
    alias_map = F.create_map(
        *(F.lit(part) for alias in aliases.items() for part in alias)
    )
    return F.coalesce(
        F.try_element_at(alias_map.cast("map<string,string>"), F.lower(stripped)),
        stripped,
    )


def parse_quantity(text: Column) -> Column:
    """Parse a signed integer of up to eight digits."""
    return _parse(text, _QUANTITY_PATTERN, "long")


def parse_unit_price(text: Column) -> Column:
    """Parse a signed decimal with up to eight integer digits and four decimal places."""
    return _parse(text, _UNIT_PRICE_PATTERN, PRICE)


def assign_guest(text: Column, guest_id: int = GUEST_ID) -> Column:
    """Parse a customer ID, using ``guest_id`` for blanks. Malformed IDs become null, never a guest."""
    return F.when(text.rlike(_anchor_pattern("")), guest_id).otherwise(
        _parse(text, _CUSTOMER_ID_PATTERN, "long")
    )


def parse_invoice_date(text: Column) -> Column:
    """Parse a month-first timestamp with optional leading zeros. Invalid dates and times become null."""
    pattern = _anchor_pattern(_INVOICE_DATE_PATTERN)
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$1-$2 $4").try_cast("timestamp_ntz"),
    )


def flag_cancellation(invoice_no: Column, prefix: str = "C") -> Column:
    """Return 1 if the trimmed invoice number starts with upper- or lowercase ``prefix``, ignoring quantity signs."""
    return (
        invoice_no.startswith(prefix.upper()) | invoice_no.startswith(prefix.lower())
    ).cast("int")


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Multiply signed quantity by unit price and round to cents, half away from zero."""
    return F.round(quantity * unit_price, 2).cast(MONEY)


def flag_bad_price(unit_price: Column) -> Column:
    """Return 1 for a zero or negative price. These lines are retained but excluded from average prices."""
    return (unit_price <= 0).cast("int")


def flag_product(stock_code: Column, fee_codes: Collection[str] = FEE_CODES) -> Column:
    """Return 1 for products and 0 for postage and fees."""
    return (~stock_code.isin(*fee_codes)).cast("int")


def format_invoice_date(timestamp: Column) -> Column:
    """Format a timestamp in the export format, MM/DD/YYYY HH:MM."""
    return F.regexp_replace(
        format_minute(timestamp), r"\A(\d+)-(\d+)-(\d+)", "$2/$3/$1"
    )


def format_unit_price(unit_price: Column) -> Column:
    """Format a price without trailing zeros, keeping at least one decimal place, e.g. 2.5 or 18.0."""
    return F.regexp_replace(unit_price.cast(PRICE).cast("string"), r"0{1,3}\z", "")


def format_customer_id(customer_id: Column) -> Column:
    """Format a customer ID as a string, using an empty string for guests."""
    return F.when(customer_id == GUEST_ID, "").otherwise(customer_id.cast("string"))
