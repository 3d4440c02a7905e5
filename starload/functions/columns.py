"""Small helpers for writing column expressions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def yes_no_flag(condition: Column) -> Column:
    """Encode a condition as a warehouse flag: 'Y' if true, otherwise 'N'."""
    return F.when(condition, "Y").otherwise("N")


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~F.equal_null(left, right)


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap the named columns in a generator so that expensive expressions are not re-evaluated downstream.

    Spark pushes a filter through a projection by inlining the projected expressions, but not through a generator.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def nested_literal(value: object, schema: str) -> Column:
    """Build a literal with the given nested schema from Python lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
