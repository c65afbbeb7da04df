from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from custlake.functions import dates, keys, money, segments, text
from tests.helpers import AS_OF, parse_timestamp, setting, table


def evaluate_column(spark, data_type, inputs, column):
    """Load ``inputs`` into column ``x``, evaluate the ``column`` expression and map each input to its result."""
    return dict(
        table(spark, f"x {data_type}", [(value,) for value in inputs])
        .select("x", column)
        .collect()
    )


@pytest.mark.parametrize(
    "policy, expected",
    [
        (
            "lenient",
            {
                "a@bcd": True,
                "a@b@c": True,
                "  A@B.co ": True,
                "a@bc": False,
                "": False,
                None: None,
            },
        ),
        (
            "strict",
            {
                "a@bcd": False,
                "a@b@c": False,
                "a@b.c": True,
                "a@.c": False,
                "a@b.": False,
                "a@b.\n": True,
            },
        ),
    ],
)
def test_email_policies(spark, policy, expected):
    assert (
        evaluate_column(spark, "string", expected, text.is_email("x", policy))
        == expected
    )


def test_rejects_unknown_email_policy():
    with pytest.raises(ValueError, match="lenient, strict"):
        text.is_email("x", "loose")


def test_extract_digits_keeps_only_ascii_digits(spark):
    expected = {
        "+1 (555) 010-9999 x2": "155501099992",
        "abc": "",
        "５5": "5",
        None: None,
    }
    assert (
        evaluate_column(spark, "string", expected, text.extract_digits("x")) == expected
    )


def test_countries_are_mapped_or_upper_cased(spark):
    expected = {" u.S.a. ": "US", "Great Britain": "UK"}
    expected |= {"gb": "GB", "usa\t": "USA\t", " ": "", "weiß": "WEISS", None: None}
    assert (
        evaluate_column(spark, "string", expected, text.country_code("x")) == expected
    )


def test_normalize_text_lowercases_unicode_and_trims_only_spaces(spark):
    expected = {" ÅB ": "åb", "\tA\xa0": "\ta\xa0", "ΟΔΟΣ": "οδος"}
    assert (
        evaluate_column(spark, "string", expected, text.normalize_text("x")) == expected
    )


def test_surrogate_key_record_hash_and_full_name_handle_nulls(spark):
    schema = "customer_id bigint, first_name string, last_name string, email string"
    df = table(
        spark, schema, [(1, None, "b", "e"), (1, "b", None, "e"), (1, "a", "b", "e")]
    )
    null_first, null_last, complete = df.select(
        keys.surrogate_key(), keys.record_hash(), text.full_name()
    ).collect()
    assert null_first == null_last
    assert null_first[0] == "c4ca4238a0b923820dcc509a6f75849b"
    assert null_first[1] != complete[1]
    assert (null_first[2], complete[2]) == (None, "a b")


def test_recency_segment_boundaries(spark):
    expected = {
        0: "Active",
        90: "Active",
        91: "Churned",
        365: "Churned",
        366: "Inactive",
        None: "Inactive",
    }
    assert (
        evaluate_column(spark, "int", expected, segments.recency_segment(col("x")))
        == expected
    )


def test_recency_segment_accepts_custom_thresholds(spark):
    column = segments.recency_segment(col("x"), [(7, "new")], "old")
    assert evaluate_column(spark, "int", [7, 8], column) == {7: "new", 8: "old"}


def test_calendar_days_between_ignores_time_of_day(spark):
    expected = {
        parse_timestamp("2025-06-29 23:00"): 1,
        parse_timestamp("2025-06-30"): 0,
        None: None,
    }
    assert (
        evaluate_column(
            spark, "timestamp_ntz", expected, dates.calendar_days_between("x", AS_OF)
        )
        == expected
    )


def test_first_as_of_date_rounds_up_after_midnight(spark):
    expected = {
        parse_timestamp("2025-06-29"): date(2025, 6, 29),
        parse_timestamp("2025-06-29 00:00:00.000001"): AS_OF,
    }
    assert (
        evaluate_column(spark, "timestamp_ntz", expected, dates.first_as_of_date("x"))
        == expected
    )


def test_seconds_between_ignores_daylight_saving(spark):
    column = dates.seconds_between(dates.midnight(date(2025, 3, 9)), col("x"))
    expected = {
        parse_timestamp("2025-03-09 02:30:00.900"): 9_000,
        parse_timestamp("2025-03-09 04:00"): 14_400,
    }
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert evaluate_column(spark, "timestamp_ntz", expected, column) == expected


def test_mean_rounds_half_up_and_defaults_to_zero(spark):
    expected = {32: Decimal("0.000313"), 3: Decimal("0.003333"), 0: 0, None: 0}
    assert (
        evaluate_column(
            spark,
            "bigint",
            expected,
            money.mean(money.cast_total(lit(Decimal("0.01"))), "x"),
        )
        == expected
    )
