"""Edge-case tests for column expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketscope.analysis.installs import INSTALL_TIERS
from marketscope.analysis.timeline import RECENCY_BUCKETS
from marketscope.functions import numeric, parsing, temporal, text
from marketscope.functions.labels import Buckets
from tests.support import timestamp_at, create_df, records


def assert_expression_maps(spark, data_type: str, expression, expected: dict) -> None:
    """Assert that the expression maps each key of ``expected``, passed as column ``x``, to its value."""
    df = create_df(spark, f"position int, x {data_type}", enumerate(expected))
    assert (
        dict(
            zip(
                expected,
                [value for _, value in records(df.select("position", expression))],
            )
        )
        == expected
    )


def test_parse_integer_is_exact_for_decimal_and_scientific_notation(spark):
    valid = {
        "7": 7,
        " -7 ": -7,
        "+007": 7,
        "1000.0": 1000,
        "1e3": 1000,
        "1.5E1": 15,
        "2500e-2": 25,
        "0e999": 0,
        "5.": 5,
    }
    boundaries = {
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993e0": 2**53 + 1,
    }
    fractions = ["2.5", "1e-400", "1.0000000000000000000000000000000000000001", "15e-1"]
    invalid = [
        "9223372036854775808",
        "1e19",
        "1e2147483647",
        "1,000+",
        "NaN",
        "inf",
        "0x10",
        "1d",
        "\t1",
        "",
        None,
    ]
    expected = {**valid, **boundaries, **dict.fromkeys(fractions + invalid)}
    assert_expression_maps(
        spark, "string", F.expr(parsing.parse_integer("x")), expected
    )
    assert_expression_maps(
        spark,
        "string",
        F.expr(parsing.parse_integer("x", "int")),
        {"2e9": 2 * 10**9, "3e9": None, "3" * 10: None},
    )


def test_parse_double_rejects_non_finite_and_malformed_values(spark):
    invalid = dict.fromkeys(
        ["NaN", "inf", "-Infinity", "1e999", "4,5", "1f", "4.5\n", "", None]
    )
    assert_expression_maps(
        spark,
        "string",
        F.expr(parsing.parse_double("x")),
        {" 4.25": 4.25, ".5": 0.5, "-1e2 ": -100.0, **invalid},
    )


def test_parse_flag_is_true_only_for_recognized_values(spark):
    expected = {
        "True": True,
        "1": True,
        "YES": True,
        "y": False,
        " 1": False,
        "1.0": False,
        None: False,
    }
    assert_expression_maps(spark, "string", F.expr(parsing.parse_flag("x")), expected)


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid = dict.fromkeys(
        [
            "2021-02-29",
            "2021-1-5",
            "2021",
            "0000-01-01",
            "2021-01-05T00",
            " 2021-01-05",
            None,
        ]
    )
    assert_expression_maps(
        spark,
        "string",
        F.expr(parsing.parse_date("x")),
        {"2020-02-29": date(2020, 2, 29), **invalid},
    )


def test_utc_conversions_ignore_session_time_zone(spark):
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc)
    expected_dates = {
        timestamp_at(23.99): date(2026, 4, 13),
        timestamp_at(24): date(2026, 4, 14),
        before_1970: date(1969, 12, 31),
    }
    assert_expression_maps(spark, "timestamp", temporal.utc_date("x"), expected_dates)
    assert_expression_maps(
        spark,
        "date",
        temporal.utc_midnight("x"),
        {date(2026, 4, 13): timestamp_at(0), None: None},
    )


def test_elapsed_days_counts_24_hour_periods_not_calendar_days(spark):
    assert_expression_maps(
        spark,
        "timestamp",
        temporal.elapsed_days("x", F.lit(timestamp_at(25))),
        {timestamp_at(23): 0, timestamp_at(1): 1, timestamp_at(26): -1, None: None},
    )


def test_from_epoch_rejects_milliseconds(spark):
    seconds = int(timestamp_at(0).timestamp())
    assert_expression_maps(
        spark,
        "bigint",
        temporal.from_epoch("x"),
        {seconds: timestamp_at(0), seconds * 1000: None, -(2**63): None},
    )


def test_is_app_id_validates_format(spark):
    invalid = dict.fromkeys(
        ["a", "1a.b", "a.1b", "a._b", "a..b", "a.b.", "a.b\n", " a.b", "é.b", ""], False
    )
    assert_expression_maps(
        spark, "string", text.is_app_id("x"), {"a.b": True, "A_1.b2.C": True, **invalid}
    )


def test_linked_app_ids_are_validated_in_full_at_any_length(spark):
    long_id = ".".join(["a"] * 50_000)
    pages = {
        "/store/apps/details?id=a.b&x \\u003dc.d. /store/apps/dev?id=e.f": [
            "a.b",
            "c.d",
        ],
        "\\u003da.b.3c \\u003d3.a.b \\u003dsingle": [],
        f"\\u003d{long_id}": [long_id],
    }
    assert_expression_maps(spark, "string", text.extract_linked_app_ids("x"), pages)


def test_composite_key_encodes_nulls_as_empty_fields(spark):
    assert_expression_maps(
        spark,
        "int",
        text.build_composite_key(F.lit("a"), "x", "x"),
        {3: "a|3|3", None: "a||"},
    )


def test_tokenize_splits_on_anything_but_ascii_letters(spark):
    expected = {
        "Free NOTES-notes4you": ["notes", "notes"],
        "Promoção café": ["promo"],
        "": [],
        None: None,
    }
    assert_expression_maps(spark, "string", text.tokenize("x", 4, ["free"]), expected)


def test_clip_preserves_null(spark):
    assert_expression_maps(
        spark,
        "double",
        numeric.clip("x", 0.0, 60.0),
        {-1.0: 0.0, 5.0: 5.0, 99.0: 60.0, None: None},
    )


def test_min_max_scale_maps_constant_to_zero_and_preserves_null(spark):
    assert_expression_maps(
        spark,
        "double",
        numeric.min_max_scale("x"),
        {2.0: 0.0, 3.0: 0.25, 6.0: 1.0, None: None},
    )
    assert_expression_maps(
        spark, "double", numeric.min_max_scale("x"), {2.0: 0.0, None: None}
    )


def test_correlation_with_constant_is_null_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(
        "id", F.lit(0.1).alias("flat"), (-3 * F.col("id")).alias("falling")
    )
    assert records(
        df.agg(numeric.pearson("id", "flat"), numeric.pearson("id", "falling"))
    ) == [(None, pytest.approx(-1))]


def test_bucket_edges_are_inclusive_on_closed_side(spark):
    tiers = {
        -1: None,
        0: "<1K",
        999: "<1K",
        1000: "1K–10K",
        10**10: "100M+",
        None: None,
    }
    assert_expression_maps(spark, "bigint", INSTALL_TIERS.label_of("x"), tiers)
    assert_expression_maps(
        spark,
        "bigint",
        RECENCY_BUCKETS.order_of("x"),
        {0: None, 1: 1, 30: 1, 31: 2, 100_000: 6, 100_001: None},
    )


def test_buckets_reject_mismatched_edges_and_labels():
    with pytest.raises(ValueError):
        Buckets((0, 1), ("low", "high"), "left")
