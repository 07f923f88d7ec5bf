"""Map both store snapshots to a common catalog schema, so each analysis is implemented only once.

The *archive* snapshot is the large historical dataset and *live* is the data saved by the collector. "Installs" always
means ``min_installs``, the lower bound of the store's install bucket. A ``score`` of 0 means unrated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.functions.numeric import clip, is_true
from marketscope.functions.parsing import DATE_FORMATS, ISO_ONLY, parse_date
from marketscope.functions.temporal import (
    elapsed_days,
    from_epoch,
    utc_date,
    utc_midnight,
)

SNAPSHOTS = ("archive", "live")
# The archive ends at the start of 2024, which is the reference date for ages computed from it.
ARCHIVE_DATE = date(2024, 1, 1)
MAX_MONTHS_STALE = 60

# Maps each catalog column to its (archive, live) SQL expressions. NaN is converted to null.
_COLUMN_MAPPING = {
    "snapshot": ("'archive'", "'live'"),
    "app_id": ("app_id", "app_id"),
    "title": ("title", "title"),
    "genre": ("genre", "genre"),
    "developer": ("developer", "developer"),
    "developer_id": ("developer_id", "developer_id"),
    "min_installs": ("min_installs", "min_installs"),
    "ratings": ("ratings", "ratings"),
    "reviews": ("reviews", "reviews"),
    "score": ("nanvl(score, NULL)", "nanvl(score, NULL)"),
    "price": ("nanvl(price, NULL)", "nanvl(price, NULL)"),
    "free": ("int(free) = 1", "free"),
    "contains_ads": ("int(contains_ads) = 1", "contains_ads"),
    "ad_supported": ("int(ad_supported) = 1", "ad_supported"),
    "in_app_purchases": ("int(offers_iap) = 1", "in_app_purchases"),
    "iap_min_price": ("nanvl(minprice, NULL)", "double(NULL)"),
    "iap_max_price": ("nanvl(maxprice, NULL)", "double(NULL)"),
    "histogram": (
        "array(histogram1, histogram2, histogram3, histogram4, histogram5)",
        "histogram",
    ),
    "screenshot_count": ("len_screenshots", "array_size(screenshots)"),
    "released_year": ("released_year", "int(NULL)"),
    "updated_at": ("updated_at", "updated_at"),
    "content_rating": ("string(NULL)", "content_rating"),
    # Stricter than "not free": the archive flag must be exactly 0, not just any value other than 1.
    "marked_paid": ("int(free) = 0", "NOT free"),
}


def build_archive_catalog(
    archive_apps: DataFrame, date_formats: Sequence[str] = ISO_ONLY
) -> DataFrame:
    """Map the archive to the catalog schema. Accepts either the raw table or the CSV loader's typed output."""
    is_date_type = dict(archive_apps.dtypes)["date_updated"] == "date"
    updated_on = F.expr(
        "date_updated" if is_date_type else parse_date("date_updated", date_formats)
    )
    timestamped_df = archive_apps.withColumn("updated_at", utc_midnight(updated_on))
    return timestamped_df.selectExpr(
        *[
            f"{archive_expr} AS {name}"
            for name, (archive_expr, _) in _COLUMN_MAPPING.items()
        ]
    )


def build_live_catalog(apps: DataFrame, *extra_columns: str) -> DataFrame:
    """Map the saved listings to the catalog schema, passing through any ``extra_columns``."""
    timestamped_df = apps.withColumn("updated_at", from_epoch("updated"))
    return timestamped_df.selectExpr(
        *[f"{live_expr} AS {name}" for name, (_, live_expr) in _COLUMN_MAPPING.items()],
        *extra_columns,
    )


def passes_strict_cleaning() -> Column:
    """Return the filter for genre-level analysis: rated apps with a genre and at least 1,000 installs."""
    return F.expr("genre IS NOT NULL AND score > 0 AND min_installs >= 1000")


def passes_loose_cleaning() -> Column:
    """Return the filter for app-level screening: rated apps with a title, a genre and at least one install."""
    return F.expr(
        "genre IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0"
    )


def add_cleaning_flags(catalog: DataFrame) -> DataFrame:
    """Add ``strict_clean`` and ``loose_clean``, indicating whether a row passes each cleaning filter."""
    return catalog.withColumns(
        {
            "strict_clean": is_true(passes_strict_cleaning()),
            "loose_clean": is_true(passes_loose_cleaning()),
        }
    )


def filter_known_genre(catalog: DataFrame) -> DataFrame:
    """Return the rows with a non-null genre."""
    return catalog.where(F.col("genre").isNotNull())


def app_age_years(as_of_year: int = ARCHIVE_DATE.year) -> Column:
    """Return the number of years since release."""
    return (as_of_year - F.col("released_year")).alias("app_age")


def get_latest_update_time(catalog: DataFrame) -> Column:
    """Return the catalog's latest ``updated_at`` as a scalar subquery."""
    return catalog.agg(F.max("updated_at")).scalar()


def with_update_age(
    catalog: DataFrame, as_of: date | Column | None = None
) -> DataFrame:
    """Add ``updated_year``, ``days_stale`` (whole days) and ``months_stale`` (30-day months, clipped to 0-60).

    Ages are relative to ``as_of``, a date or timestamp column that defaults to the latest update time. Rows with a
    null ``updated_at`` get nulls.
    """
    as_of = get_latest_update_time(catalog) if as_of is None else as_of
    as_of_ts = utc_midnight(F.lit(as_of)) if isinstance(as_of, date) else as_of
    return catalog.withColumn(
        "days_stale", elapsed_days("updated_at", as_of_ts)
    ).withColumns(
        {
            "months_stale": clip(F.col("days_stale") / 30, 0.0, MAX_MONTHS_STALE),
            "updated_year": F.year(utc_date("updated_at")),
        }
    )


def normalize_dates(
    archive_apps: DataFrame,
    formats: Sequence[str] = tuple(DATE_FORMATS),
    as_of: date = ARCHIVE_DATE,
) -> DataFrame:
    """Parse each archive row's update and release dates, compute ``months_stale`` and detect the update date format.

    ``updated_format`` is the first matching format, 'missing' for a null or empty string, or otherwise 'unreadable'.
    """
    date_strings = archive_apps.selectExpr(
        "app_id",
        *[f"string({name}) AS {name}" for name in ("date_updated", "date_released")],
    )
    format_cases = " ".join(
        f"WHEN {parse_date('date_updated', [name])} IS NOT NULL THEN '{name}'"
        for name in formats
    )
    parsed_df = date_strings.selectExpr(
        "app_id",
        "date_updated",
        f"CASE {format_cases} WHEN nvl(date_updated, '') = '' THEN 'missing' ELSE 'unreadable' END AS updated_format",
        f"{parse_date('date_updated', formats)} AS updated_on",
        f"{parse_date('date_released', formats)} AS released_on",
    )
    with_age_df = with_update_age(
        parsed_df.withColumn("updated_at", utc_midnight("updated_on")), as_of
    )
    return with_age_df.select(*parsed_df.columns, "months_stale")
