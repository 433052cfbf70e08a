"""Checks for the model's primary key, foreign key and not-null constraints, which Parquet can't enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.functions.numbers import zero_if_null
from tillroll.model import Model
from tillroll.operators.combine import union_by_name
from tillroll.schema import FOREIGN_KEYS, MODEL_SCHEMAS, NULLABLE_COLUMNS, PRIMARY_KEYS


class ConstraintError(ValueError):
    """Raised when tables about to be published violate the model's constraints."""


def check_constraints(model: Model, parents: Model | None = None) -> DataFrame:
    """Return one row per constraint with its number of ``violations``, including constraints that pass.

    To check only new rows, pass them as ``model`` and the tables they reference as ``parents``.
    """
    tables = model.tables()
    parent_tables = (parents or model).tables()
    checks = [_check_table(name, table) for name, table in tables.items()]
    for child, parent in FOREIGN_KEYS:
        checks.append(
            _check_foreign_key(
                child, tables[child], parent_tables[parent], PRIMARY_KEYS[parent]
            )
        )
    return union_by_name(checks)


def enforce_constraints(model: Model, parents: Model | None = None) -> None:
    """Raise ``ConstraintError`` if ``check_constraints`` reports any violations."""
    failed_checks = (
        check_constraints(model, parents).filter(F.col("violations") > 0).collect()
    )
    if failed_checks:
        raise ConstraintError(
            ", ".join(
                f"{name} ({violations} rows)" for name, violations in failed_checks
            )
        )


def _check_table(name: str, table: DataFrame) -> DataFrame:
    key = F.col(PRIMARY_KEYS[name])
    if isinstance(MODEL_SCHEMAS[name][0].dataType, LongType):
        # Pack adjacent ids into 64-bit bitmaps, so a table with sequential ids shuffles only 1/64 of its rows.
        bitmask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
        )
        group_key = F.shiftright(key, 6)
        distinct_count = F.bit_count(F.bit_or(bitmask))
    else:
        group_key = key
        distinct_count = F.least(F.count(key), F.lit(1))
    groups = table.groupBy(group_key.alias("group")).agg(
        (F.count(key) - distinct_count).alias(f"pk:{name}"),
        *(
            F.count_if(F.isnull(column)).alias(f"not_null:{name}.{column}")
            for column in MODEL_SCHEMAS[name].names
            if column not in NULLABLE_COLUMNS
        ),
    )
    totals = groups.agg(
        *(
            zero_if_null(F.sum(f"`{constraint}`")).alias(constraint)
            for constraint in groups.columns[1:]
        )
    )
    return totals.unpivot([], None, "constraint_name", "violations")


def _check_foreign_key(
    name: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    key_counts = child.filter(F.isnotnull(key)).groupBy(key).count()
    return key_counts.join(parent, key, "left_anti").agg(
        F.lit(f"fk:{name}.{key}").alias("constraint_name"),
        zero_if_null(F.sum("count")).alias("violations"),
    )
