"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, to be added as a top-level column.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot push a filter below the generator that produces the column, which avoids re-evaluation.
    """
    return F.explode(F.array(expr))
