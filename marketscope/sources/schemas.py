"""Schemas of the input tables. Declaring them avoids a schema inference pass on every read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

ARCHIVE_APPS_SCHEMA = {
    "app_id": "string",
    "title": "string",
    "developer": "string",
    "developer_id": "string",
    "genre": "string",
    "genre_id": "string",
    "free": "int",
    "offers_iap": "int",
    "ad_supported": "int",
    "contains_ads": "int",
    "price": "double",
    "minprice": "double",
    "maxprice": "double",
    "score": "double",
    "min_installs": "bigint",
    "ratings": "bigint",
    "reviews": "bigint",
    "histogram1": "bigint",
    "histogram2": "bigint",
    "histogram3": "bigint",
    "histogram4": "bigint",
    "histogram5": "bigint",
    "len_screenshots": "int",
    "released_year": "int",
    "released_month": "string",
    "released_day": "int",
    "date_released": "string",
    "date_updated": "string",
}

# The fields of an app store listing, as saved by the collector.
LISTING_SCHEMA = {
    "app_id": "string",
    "title": "string",
    "description": "string",
    "summary": "string",
    "installs": "string",
    "min_installs": "bigint",
    "max_installs": "bigint",
    "score": "double",
    "ratings": "bigint",
    "reviews": "bigint",
    "histogram": "array<bigint>",
    "price": "double",
    "free": "boolean",
    "currency": "string",
    "sale": "boolean",
    "sale_time": "string",
    "original_price": "double",
    "developer": "string",
    "developer_id": "string",
    "developer_email": "string",
    "developer_website": "string",
    "developer_address": "string",
    "privacy_policy": "string",
    "genre": "string",
    "genre_id": "string",
    "categories": "array<struct<name:string,id:string>>",
    "icon": "string",
    "header_image": "string",
    "screenshots": "array<string>",
    "video": "string",
    "video_image": "string",
    "content_rating": "string",
    "content_rating_description": "string",
    "ad_supported": "boolean",
    "contains_ads": "boolean",
    "in_app_purchases": "boolean",
    "size": "string",
    "android_version": "string",
    "android_version_text": "string",
    "developer_internal_id": "string",
    "required_android_version": "string",
    "interactive_elements": "string",
    "updated": "bigint",
    "version": "string",
    "recent_changes": "string",
}

# The listing fields that are also stored per market and day.
MARKET_METRICS = (
    "installs",
    "min_installs",
    "score",
    "ratings",
    "reviews",
    "price",
    "free",
)
# The fields that identify a chart or search request.
TASK_FIELDS = ("source", "country", "category", "keyword", "collection")
_TASK_SCHEMA = dict.fromkeys(TASK_FIELDS, "string")

# ``id`` is a sequential key. Rows appended here get IDs above those from the collector's database.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "archive_apps": ARCHIVE_APPS_SCHEMA,
    "archive_records": {"record_id": "bigint", "csv_text": "string"},
    "apps": {**LISTING_SCHEMA, "scraped_at": "timestamp"},
    "app_country_stats": {
        "id": "bigint",
        "app_id": "string",
        "country": "string",
        **{name: LISTING_SCHEMA[name] for name in MARKET_METRICS},
        "scrape_date": "date",
        "scraped_at": "timestamp",
    },
    "discovery_signals": {
        "id": "bigint",
        "app_id": "string",
        **_TASK_SCHEMA,
        "chart_rank": "int",
        "signal_key": "string",
        "discovered_at": "timestamp",
    },
    "discovery_tasks": {
        "task_key": "string",
        **_TASK_SCHEMA,
        "status": "string",
        "app_count": "int",
        "last_error": "string",
        "completed_at": "timestamp",
    },
    "app_queue": {
        "app_id": "string",
        "status": "string",
        "min_installs": "bigint",
        "source_count": "int",
        "first_discovered_at": "timestamp",
        "last_discovered_at": "timestamp",
        "processed_at": "timestamp",
        "last_error": "string",
    },
    "discovery_fetches": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        **_TASK_SCHEMA,
        "pages": "array<string>",
        "app_ids": "array<string>",
        "error": "string",
    },
    "detail_payloads": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "app_id": "string",
        "country": "string",
        "baseline_id": "bigint",
        "payload": "string",
        "error": "string",
    },
    "crawl_terms": {
        "term_id": "bigint",
        "kind": "string",
        "country": "string",
        "term": "string",
    },
    "markets": {
        "country": "string",
        "country_name": "string",
        "modifiers": "array<string>",
    },
    "big_tech_names": {"brand": "string"},
    "exchange_rates": {
        "rate_id": "bigint",
        "country": "string",
        "currency": "string",
        "rate_date": "date",
        "units_per_usd": "double",
    },
}

# The tables maintained by the collection jobs, in dependency order (referenced tables first).
COLLECTED_TABLES = (
    "app_queue",
    "discovery_signals",
    "discovery_tasks",
    "apps",
    "app_country_stats",
)


def encode_arrays_as_json(df: DataFrame) -> DataFrame:
    """Serialize array columns as JSON, for formats that do not support arrays."""
    return df.selectExpr(
        *[
            f"to_json(`{c}`) AS `{c}`" if "array" in data_type else f"`{c}`"
            for c, data_type in df.dtypes
        ]
    )


def restore_types(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types, parsing arrays from JSON. Values that cannot be converted become null."""

    def build_cast_sql(name: str, data_type: str) -> str:
        return (
            f"from_json(`{name}`, '{data_type}')"
            if "array" in data_type
            else f"try_cast(`{name}` AS {data_type})"
        )

    return df.selectExpr(
        *[
            f"{build_cast_sql(name, data_type)} AS `{name}`"
            for name, data_type in schema.items()
        ]
    )


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
