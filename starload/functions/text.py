"""Row hashing and the minimal text normalization used by the jobs."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, as_column


def concat_tracked_columns(
    columns: Sequence[ColumnOrName], separator: str = "|"
) -> Column:
    """Concatenate the column values with the separator, treating nulls as empty strings.

    Values are not trimmed or escaped. Nulls and empty strings produce the same output, as do
    rows that differ only in which adjacent value contains a separator.
    """
    return F.array_join(
        F.array(*[as_column(column).cast("string") for column in columns]),
        separator,
        "",
    )


def row_hash(columns: Sequence[ColumnOrName], bits: int = 256) -> Column:
    """Return the SHA-2 digest of `concat_tracked_columns` as lowercase hex. The result is never null."""
    return F.sha2(concat_tracked_columns(columns), bits)


def full_name() -> Column:
    """Return the customer's first and last name separated by a space, or null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z only, preserving non-ASCII characters and the string length."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_digits(text: ColumnOrName) -> Column:
    """Remove all characters except 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")
