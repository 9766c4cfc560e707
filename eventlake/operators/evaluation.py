"""Identity transformations that control how Spark evaluates expensive expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, inline, isnull, struct, when


def evaluated_once(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown into this DataFrame's column expressions.

    A pushed-down filter inlines the expression at every reference to the column, so it would parse
    the same text repeatedly. Filters cannot be pushed through a generator, even a single-row one.
    """
    return rows.select(inline(array(struct("*"))))


def isolate_codegen(expr: Column, passthrough_columns: Sequence[str] = ()) -> Column:
    """Trigger subexpression elimination so that Spark generates a separate method for ``expr``.

    Otherwise a wide projection becomes one method of over 8,000 bytes, which the JVM never
    JIT-compiles. That makes staging all event columns take up to 50% longer.

    Spark also separates a projection from its scan only if it references every input twice.
    ``passthrough_columns`` adds a second reference to untransformed columns, so their filters reach the scan.
    """
    return greatest(
        expr, expr, *(when(isnull(name), expr) for name in passthrough_columns)
    )
