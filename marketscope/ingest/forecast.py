"""Estimate the time to clear the extraction backlog from historical visit durations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.functions.numeric import null_to_zero
from marketscope.functions.temporal import SECONDS_PER_DAY, utc_date
from marketscope.ingest.details import filter_apps_to_fetch
from marketscope.ingest.payloads import parse_payloads

# The store's HTTP status for too many requests.
THROTTLED_STATUS_CODE = "429"
# Crawl duration multipliers for mild and heavy throttling.
DELAY_MULTIPLIERS = {"delayed_low": 1.2, "delayed_high": 1.5}


def _aggregate_daily_requests(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("request_count"),
        F.count("is_throttled").alias("error_count"),
        F.count_if("is_throttled").alias("throttled_count"),
    )


def _aggregate_visit_durations(fetches: DataFrame) -> DataFrame:
    """Count visits with market fetches by start date and sum their ``seconds`` from baseline to last fetch."""
    visits = fetches.groupBy(F.coalesce("baseline_id", "fetch_id")).agg(
        F.expr("max(if(baseline_id IS NULL, fetched_at, NULL)) AS begun"),
        F.expr("max(if(baseline_id IS NULL, NULL, fetched_at)) AS ended"),
    )
    return (
        visits.dropna()
        .groupBy(utc_date("begun").alias("fetch_date"))
        .agg(
            F.count("*").alias("visits"),
            F.expr("sum((unix_micros(ended) - unix_micros(begun)) / 1e6) AS seconds"),
        )
    )


def _count_apps_by_baseline_date(payloads: DataFrame, queue: DataFrame) -> DataFrame:
    """Count backlog apps by the date of their first successful baseline, which is null if they have none."""
    valid_baselines = parse_payloads(
        payloads.where("baseline_id IS NULL"), ["min_installs"]
    ).where("failure IS NULL")
    first_dates = valid_baselines.groupBy("app_id").agg(
        utc_date(F.min("fetched_at")).alias("fetch_date")
    )
    return (
        filter_apps_to_fetch(queue)
        .join(first_dates, "app_id", "left")
        .groupBy("fetch_date")
        .agg(F.count("*").alias("settled"))
    )


def forecast_backlog(
    payloads: DataFrame, queue: DataFrame, market_count: int
) -> DataFrame:
    """Return request counts, the remaining backlog and the estimated days to clear it for each day with fetches.

    Estimates use the cumulative mean duration of all visits started so far, and are null if there are none.
    """
    is_throttled = F.col("error").contains(THROTTLED_STATUS_CODE).alias("is_throttled")
    fetches = payloads.select(
        "fetch_id", "fetched_at", "baseline_id", is_throttled
    ).distinct()
    daily_stats = _aggregate_daily_requests(fetches).join(
        _aggregate_visit_durations(fetches), "fetch_date", "left"
    )
    date_window = Window.orderBy(F.asc_nulls_last("fetch_date"))

    def running_total(column: str) -> Column:
        return F.sum(column).over(date_window)

    remaining_apps = null_to_zero(
        F.sum("settled").over(date_window.rowsBetween(1, Window.unboundedFollowing))
    )
    seconds_per_app = running_total("seconds") / running_total("visits")
    days_left = remaining_apps * seconds_per_app / SECONDS_PER_DAY
    forecast = daily_stats.join(
        _count_apps_by_baseline_date(payloads, queue), "fetch_date", "full"
    ).select(
        *_aggregate_daily_requests(fetches).columns,
        remaining_apps.alias("remaining_apps"),
        (remaining_apps * market_count).alias("remaining_requests"),
        seconds_per_app.alias("seconds_per_app"),
        days_left.alias("days_left"),
        *[
            (days_left * multiplier).alias(name)
            for name, multiplier in DELAY_MULTIPLIERS.items()
        ],
    )
    return forecast.dropna(subset="fetch_date")
