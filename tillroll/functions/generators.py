"""Generator expressions that produce columns or rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project expensive named columns behind a predicate pushdown barrier, so filters don't recompute them.

    Spark pushes a filter below a projection by inlining the projection's expressions into the predicate. It
    can't do that with a generator, so the columns are wrapped in one that emits a single row.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
