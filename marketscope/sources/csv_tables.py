"""Read typed rows from CSV files, detecting the header and dialect of each file."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.functions.parsing import parse_as, parse_flag
from marketscope.sources.archive_csv import BOOLEAN_COLUMNS, HEADER
from marketscope.sources.csv_dialects import detect_dialects
from marketscope.sources.csv_records import (
    parse_fields,
    frame_records,
    filter_lines_by_file,
    read_lines,
    with_fields,
    strip_carriage_return,
)
from marketscope.sources.schemas import ARCHIVE_APPS_SCHEMA
from marketscope.sources.scratch import checkpoint

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"
_ARCHIVE_HEADER_BY_COLUMN = dict(zip(ARCHIVE_APPS_SCHEMA, HEADER))


def _header_aliases(column: str) -> list[str]:
    """Return the accepted header names for a column, normalized to lowercase letters and digits."""
    return [
        re.sub(_NON_ALPHANUMERIC_PATTERN, "", name.lower())
        for name in (column, _ARCHIVE_HEADER_BY_COLUMN.get(column, column))
    ]


def find_header_positions(columns: Iterable[str]) -> Column:
    """Return the zero-based index of each column in a file's ``header``, or -1 if it is missing."""
    aliases_sql = ", ".join(f"array{tuple(_header_aliases(name))}" for name in columns)
    position_sql = "array_max(transform(names, name -> array_position(header, name)))"
    return F.expr(f"transform(array({aliases_sql}), names -> int({position_sql}) - 1)")


def _build_cast_sql(name: str, data_type: str, field_sql: str) -> str:
    """Build the SQL expression that converts a raw field to the column's data type."""
    if data_type.startswith("array"):
        return f"from_json({field_sql}, '{data_type}')"
    if name in BOOLEAN_COLUMNS and data_type == "int":
        return f"coalesce({parse_as(field_sql, data_type)}, if({field_sql} != '', int({parse_flag(field_sql)}), NULL))"
    return parse_as(field_sql, data_type)


class CsvSource:
    """A CSV file or directory. ``files`` holds the ``dialect``, ``line_end`` and ``header`` of each non-empty file."""

    def __init__(self, spark: SparkSession, location: str | list[str]) -> None:
        self._lines = read_lines(spark, location)
        dialects_df = checkpoint(detect_dialects(self._lines))
        fallback_lines_df = filter_lines_by_file(
            self._lines, dialects_df.where("first_line IS NULL")
        ).where("split = 0")
        first_lines_df = fallback_lines_df.groupBy("file").agg(
            F.min_by("line", "place").alias("line")
        )
        raw_header = parse_fields(
            strip_carriage_return(F.coalesce("first_line", "line")), F.col("delimiter")
        )
        header = F.transform(
            raw_header,
            lambda name: F.regexp_replace(F.lower(name), _NON_ALPHANUMERIC_PATTERN, ""),
        )
        files_df = dialects_df.join(first_lines_df, "file", "left").withColumn(
            "header", header
        )
        self.files = checkpoint(files_df.drop("first_line", "line"))

    def records(
        self, schema: Mapping[str, str], file_filter: Column | None = None
    ) -> DataFrame:
        """Return each record's ``file``, ``dialect`` and typed columns, optionally filtering ``files`` first.

        Columns are matched by name, and are null if a file lacks them or a value cannot be cast. An empty field is
        null, and a quoted empty field is an empty string. A malformed record has ``flaw`` and ``csv_text`` set instead
        of its typed columns. Header rows are dropped, including repeated ones.
        """
        files_df = self.files if file_filter is None else self.files.where(file_filter)
        layouts_df = files_df.select(
            "*",
            F.size("header").alias("width"),
            find_header_positions(schema).alias("positions"),
        )
        lines_df = (
            self._lines
            if file_filter is None
            else filter_lines_by_file(self._lines, files_df)
        )
        parsed_df = with_fields(
            frame_records(lines_df, layouts_df), F.col("width"), F.col("delimiter")
        )
        matches_header_sql = f"regexp_replace(lower(get(fields, i)), '{_NON_ALPHANUMERIC_PATTERN}', '') <=> get(header, i)"
        # Filters are not pushed down through a generator, so each record is parsed once however its fields are used.
        projected_df = parsed_df.selectExpr(
            "file",
            "dialect",
            f"""inline(array(named_struct(
                'flaw', flaw,
                'csv_text', if(flaw IS NULL, NULL, csv_text),
                'is_header', forall(sequence(0, width - 1), i -> {matches_header_sql}),
                'fields', if(flaw IS NULL, transform(positions, i -> get(fields, i)), NULL))))""",
        )
        cast_exprs = [
            f"{_build_cast_sql(c, data_type, f'fields[{i}]')} AS {c}"
            for i, (c, data_type) in enumerate(schema.items())
        ]
        return projected_df.where("NOT is_header").selectExpr(
            "file", "dialect", "flaw", "csv_text", *cast_exprs
        )
