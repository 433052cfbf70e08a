"""Output type conversions for named query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField, TimestampNTZType

from tillroll.functions.clock import format_minute


def format_output(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles, and format dates and timezone-naive timestamps as strings.

    Results are computed with exact types first, then converted to types that all clients read consistently.
    """
    return df.select(*(_format_column(field).alias(field.name) for field in df.schema))


def _format_column(field: StructField) -> Column:
    column = F.col(field.name)
    match field.dataType:
        case DecimalType():
            return column.cast("double")
        case DateType():
            return column.cast("string")
        case TimestampNTZType():
            return format_minute(column)
    return column
