"""Tests for the date and time dimensions and the row hash against the Python standard library."""

import calendar
import hashlib
from datetime import date, timedelta

import pytest

from starload.functions.text import row_hash
from starload.operators.calendar import (
    Calendar,
    build_date_dimension,
    build_time_dimension,
)
from starload.plans.dimensions import customer_row_hash
from starload.plans.model import DATE_DIM, TIME_DIM
from starload.sources.layouts import infer_layout
from tests.support import ask, collect_sorted_rows


def expected_calendar_row(day: date) -> tuple:
    quarter = (day.month + 2) // 3
    return (
        int(f"{day:%Y%m%d}"),
        day,
        day.day,
        f"{day:%a}",
        day.isoweekday() % 7,
        day.timetuple().tm_yday,
        day.isocalendar().week,
        day.month,
        f"{day:%b}",
        quarter,
        f"Q{quarter}",
        day.year,
        day.replace(day=1),
        day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        "Y" if day.weekday() > 4 else "N",
    )


def test_default_date_dimension_covers_a_century(spark):
    date_dim_df = build_date_dimension(spark, Calendar())
    assert infer_layout("days", date_dim_df).columns == DATE_DIM.columns
    assert collect_sorted_rows(date_dim_df) == [
        expected_calendar_row(date(2000, 1, 1) + timedelta(days))
        for days in range(36_525)
    ]
    assert Calendar().last_day == date(2099, 12, 31)


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="at least one day"):
        Calendar.spanning(date(2020, 1, 2), date(2020, 1, 1))


def test_time_dimension_covers_every_minute(spark):
    expected = [
        (key, *divmod(key, 60), f"{key // 60:02}:{key % 60:02}") for key in range(1_440)
    ]
    assert (
        infer_layout("minutes", build_time_dimension(spark)).columns == TIME_DIM.columns
    )
    assert collect_sorted_rows(build_time_dimension(spark)) == expected


def test_time_dimension_supports_second_grain(spark):
    rows = collect_sorted_rows(build_time_dimension(spark, "second"))
    assert len(rows) == 86_400
    assert [rows[3_723], rows[-1]] == [
        (3_723, 1, 2, 3, "01:02:03"),
        (86_399, 23, 59, 59, "23:59:59"),
    ]


@pytest.mark.parametrize(
    ("one", "another", "alike"),
    [
        ((None, None), ("", ""), True),
        (("a|b", "c"), ("a", "b|c"), True),
        (("a", None), (None, "a"), False),
        (("a", "b"), ("a ", "b"), False),
        (
            ("\N{LATIN SMALL LETTER E WITH ACUTE}", ""),
            ("e\N{COMBINING ACUTE ACCENT}", ""),
            False,
        ),
    ],
)
def test_row_hash_equality(spark, one, another, alike):
    hashes = (
        spark.createDataFrame([one, another], "a string, b string")
        .select(row_hash(["a", "b"]))
        .collect()
    )
    assert (hashes[0] == hashes[1]) is alike


def test_wide_hash_is_sha512_of_concatenated_tracked_columns(spark, awkward_store):
    rows = ask(
        awkward_store,
        "SELECT customer_id, extract_date, tracked_text FROM customer_rows",
    )
    expected = [
        (customer_id, extract_date, hashlib.sha512(text.encode()).hexdigest())
        for customer_id, extract_date, text in rows
    ]
    assert (
        collect_sorted_rows(customer_row_hash(spark, awkward_store).drop("row_hash"))
        == expected
    )
