"""Single-pass derivation of SCD Type 2 history from all extracts, and point-in-time version lookups.

Windows run over each member's deduplicated extracts, so they contain at most one row per load
regardless of duplicates in the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions.columns import (
    ColumnOrName,
    as_column,
    is_distinct_from,
    first_matching_label,
    yes_no_flag,
)
from starload.functions.dates import offset_day_in_list
from starload.functions.text import concat_tracked_columns
from starload.operators.groups import once_each
from starload.operators.joins import JoinType, lookup
from starload.operators.scd2 import ChangeDetection, Dimension
from starload.sources.extracts import load_dates


def mark_version_starts(
    extracts: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    detection: ChangeDetection,
) -> DataFrame:
    """Add an `opens` flag marking the rows that start a version. Requires one row per key and `extract_date`."""
    window = Window.partitionBy(key).orderBy("extract_date")
    is_first = F.row_number().over(window) == 1
    return extracts.withColumn(
        "opens", is_first | _has_changed(tracked_cols, detection, window)
    )


def _has_changed(
    tracked_cols: Sequence[str], detection: ChangeDetection, window: WindowSpec
) -> Column:
    if detection is not ChangeDetection.COMPARE:
        state = (
            concat_tracked_columns(tracked_cols)
            if detection is ChangeDetection.HASH
            else F.struct(*tracked_cols)
        )
        return is_distinct_from(state, F.lag(state).over(window))
    if len(tracked_cols) != 1:
        raise ValueError(
            "with several plainly compared columns, history must be merged load by load"
        )
    # A null in an extract is not a change, and a version that opened with null is never closed.
    value = F.col(tracked_cols[0])
    last_non_null = F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.first(value).over(window).isNotNull() & F.coalesce(
        value != last_non_null, F.lit(False)
    )


def close_versions(version_starts: DataFrame, key: str) -> DataFrame:
    """Convert version start rows into effective date ranges, each ending when the member's next version starts."""
    window = Window.partitionBy(key).orderBy("eff_start_date")
    return version_starts.withColumnRenamed(
        "extract_date", "eff_start_date"
    ).withColumns(
        {
            "eff_end_date": F.lead("eff_start_date").over(window),
            "version_no": F.row_number().over(window),
        }
    )


def derive_versions(
    extracts: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    detection: ChangeDetection,
) -> DataFrame:
    """Return one row per version with its first extract's columns, effective dates and 1-based `version_no`."""
    flagged = mark_version_starts(
        once_each(extracts, key, "extract_date"), key, tracked_cols, detection
    )
    return close_versions(flagged.filter("opens").drop("opens"), key)


def column_history(extracts: DataFrame, key: str, column: str) -> DataFrame:
    """Return the date ranges over which a source column was unchanged, using null-safe comparison."""
    return derive_versions(
        extracts.select(key, column, "extract_date"),
        key,
        [column],
        ChangeDetection.NULL_SAFE,
    )


def dimension_history(extracts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the versions that merging each extract in order would produce, without surrogate keys or audit columns."""
    if dimension.overwritten or dimension.infers_members:
        raise ValueError(
            f"{dimension.name} changes versions after opening them, so merge it load by load"
        )
    members = dimension.members(extracts, "extract_date")
    if dimension.closes_absent:
        versions = _derive_versions_with_deletes(members, dimension)
    else:
        versions = derive_versions(
            members, dimension.business_key, dimension.tracked, dimension.detection
        )
    return dimension.with_hash(versions).withColumn(
        dimension.current_flag, yes_no_flag(F.isnull("eff_end_date"))
    )


def _derive_versions_with_deletes(
    members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Derive versions, also closing them with `end_reason` 'deleted' at the first load missing their member."""
    if dimension.detection is ChangeDetection.COMPARE:
        raise ValueError(
            f"{dimension.name} compares plainly and closes absent members, so merge it load by load"
        )
    key = dimension.business_key
    window = Window.partitionBy(key).orderBy("extract_date")
    next_load = offset_day_in_list("extract_date", load_dates(members), 1)
    change_events = (
        mark_version_starts(
            once_each(members, key, "extract_date"),
            key,
            dimension.tracked,
            dimension.detection,
        )
        .withColumn(
            "deleted_on",
            F.when(
                is_distinct_from(next_load, F.lead("extract_date").over(window)),
                next_load,
            ),
        )
        .withColumn(
            "opens", F.col("opens") | F.lag("deleted_on").over(window).isNotNull()
        )
        .filter(F.col("opens") | F.isnotnull("deleted_on"))
    )
    next_delete_date = F.when(
        ~F.lead("opens").over(window), F.lead("deleted_on").over(window)
    )
    version_starts = change_events.withColumn(
        "deleted_on", F.coalesce("deleted_on", next_delete_date)
    ).filter("opens")
    end_cols = {
        "eff_end_date": F.coalesce("deleted_on", "eff_end_date"),
        "end_reason": first_matching_label(
            {
                "deleted": F.isnotnull("deleted_on"),
                "changed": F.isnotnull("eff_end_date"),
            }
        ),
    }
    return (
        close_versions(version_starts, key)
        .withColumns(end_cols)
        .drop("opens", "deleted_on")
    )


def number_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Add `version_no` to a stored dimension. Ties on the start date are broken by surrogate key."""
    window = Window.partitionBy(dimension.business_key).orderBy(
        "eff_start_date", dimension.surrogate_key
    )
    return versions.withColumn("version_no", F.row_number().over(window))


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_date: ColumnOrName,
    how: JoinType = "inner",
) -> DataFrame:
    """Join each row to the version in effect on `as_of_date`. A member's first version also covers all earlier dates.

    Rows with a null date are dropped, as are rows with no matching member unless `how` is "left". This is an
    equi-join plus a filter over each member's few versions, so a skewed member is split like any other hot key.
    """
    as_of_date = as_column(as_of_date)
    started = (F.zeroifnull("version_no") <= 1) | (
        F.col("eff_start_date") <= as_of_date
    )
    not_ended = F.isnull("eff_end_date") | (as_of_date < F.col("eff_end_date"))
    return lookup(df.filter(as_of_date.isNotNull()), versions, key, how).filter(
        started & not_ended
    )
