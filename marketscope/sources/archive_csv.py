"""Readers for the raw archive CSV, which has repeated headers, malformed records and inconsistently formatted values.

Both readers return every record with its ``outcome`` (loaded, header or rejected). Rejected records include the
``reason`` and ``csv_text``, and loaded records include the typed archive columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.functions.numeric import is_true
from marketscope.functions.parsing import ISO_ONLY, parse_as, parse_date, parse_flag
from marketscope.sources.csv_dialects import detect_dialects
from marketscope.sources.csv_records import (
    parse_fields,
    frame_records,
    read_lines,
    with_fields,
    strip_carriage_return,
)
from marketscope.sources.schemas import ARCHIVE_APPS_SCHEMA
from marketscope.sources.scratch import checkpoint

# Header names in the source files, where they differ from the column names.
_HEADER_OVERRIDES = {
    "app_id": "appId",
    "developer_id": "developerId",
    "genre_id": "genreId",
    "offers_iap": "offersIAP",
    "ad_supported": "adSupported",
    "contains_ads": "containsAds",
    "min_installs": "minInstalls",
    "len_screenshots": "len screenshots",
    "released_year": "releasedYear",
    "released_month": "releasedMonth",
    "released_day": "releasedDay",
    "date_released": "ParseReleasedDayYear",
    "date_updated": "dateUpdated",
}
HEADER = tuple(_HEADER_OVERRIDES.get(name, name) for name in ARCHIVE_APPS_SCHEMA)
BOOLEAN_COLUMNS = ("free", "offers_iap", "ad_supported", "contains_ads")


def parse_records(
    records: DataFrame, date_formats: Sequence[str] = ISO_ONLY
) -> DataFrame:
    """Parse a DataFrame with one CSV record per row in ``csv_text``, with fields in archive schema order."""
    return _validate_and_cast(with_fields(records, F.lit(len(HEADER))), date_formats)


def read_files(
    spark: SparkSession, path: str, date_formats: Sequence[str] = ISO_ONLY
) -> DataFrame:
    """Parse a CSV file or directory using the rules of ``parse_records``, mapping columns by each file's header.

    Columns missing from a header are treated as empty, and a file without a header is assumed to be in archive schema
    order. Large files are read in parallel even if they contain quoted newlines. Each file's delimiter is detected
    from its content.
    """
    lines = read_lines(spark, path)
    parsed = with_fields(
        frame_records(lines, checkpoint(_detect_layouts(lines))),
        F.col("width"),
        F.col("delimiter"),
    )
    reordered_fields = F.transform(
        "positions", lambda position: F.get("fields", position)
    )
    return _validate_and_cast(
        parsed.withColumn("fields", reordered_fields).drop(
            "delimiter", "width", "positions"
        ),
        date_formats,
    )


def _detect_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``delimiter``, plus the ``width`` and archive column ``positions`` from its first header.

    A line is a header if it starts with the ID column, or contains it and at least one other archive column.
    """
    expected_header = F.lit(list(HEADER))
    fields = parse_fields(strip_carriage_return("line"), F.col("delimiter"))
    has_id_and_other_column = F.array_contains(fields, HEADER[0]) & (
        F.size(F.array_intersect(fields, expected_header)) > 1
    )
    is_header = (F.get(fields, 0) == HEADER[0]) | has_id_and_other_column
    delimiters = checkpoint(detect_dialects(lines).select("file", "delimiter"))
    candidates = lines.where(F.col("line").contains(HEADER[0])).join(delimiters, "file")
    headers = (
        candidates.where(is_header)
        .groupBy("file")
        .agg(F.min_by(fields, "place").alias("header"))
    )
    header = F.coalesce("header", expected_header)
    positions = F.transform(
        expected_header, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
    files = delimiters.join(headers, "file", "left")
    return files.select(
        "file", "delimiter", F.size(header).alias("width"), positions.alias("positions")
    )


def _validate_and_cast(records: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Classify records by their ``fields`` and ``flaw``, and cast the fields of valid records to the archive schema."""
    passthrough_columns = [
        name for name in records.columns if name not in ("csv_text", "fields", "flaw")
    ]
    app_id = F.get("fields", 0)
    is_header = is_true(app_id == HEADER[0])
    reason = F.when(
        ~is_header, F.coalesce("flaw", F.when(~is_true(app_id != ""), "empty app id"))
    )
    is_valid = ~is_header & F.col("reason").isNull()
    classified = records.withColumn("reason", reason).withColumns(
        {
            "outcome": F.when(is_valid, "loaded")
            .when(is_header, "header")
            .otherwise("rejected"),
            "csv_text": F.when(F.col("reason").isNotNull(), F.col("csv_text")),
            "fields": F.when(is_valid, F.col("fields")),
        }
    )
    cast_exprs = [
        f"{_build_cast_sql(name, position, date_formats)} AS {name}"
        for position, name in enumerate(ARCHIVE_APPS_SCHEMA)
    ]
    return classified.selectExpr(
        *passthrough_columns, "outcome", "reason", "csv_text", *cast_exprs
    )


def _build_cast_sql(name: str, position: int, date_formats: Sequence[str]) -> str:
    """Build the SQL expression that casts ``fields[position]`` to the type of the named archive column."""
    field_sql = f"nullif(get(fields, {position}), '')"
    if name in BOOLEAN_COLUMNS:
        return f"if(fields IS NULL, NULL, {parse_flag(field_sql)})"
    return (
        parse_date(field_sql, date_formats)
        if name == "date_updated"
        else parse_as(field_sql, ARCHIVE_APPS_SCHEMA[name])
    )
