"""Lossless CSV snapshots of the collected tables, for exchange with tools outside Spark."""

import uuid
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.sources.csv_tables import CsvSource, find_header_positions
from marketscope.sources.schemas import encode_arrays_as_json, restore_types
from marketscope.sources.store import Store

SNAPSHOT_TABLES = ("apps", "app_country_stats", "discovery_signals")

# RFC 4180 quoting with no trimming. A null is an empty field and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COMMIT_NUMBER_GLOB = "[0-9]" * 6
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class CsvStore(Store):
    """A store that keeps tables as CSV files with headers, with arrays encoded as JSON.

    Each commit writes to a new numbered directory, ``<root>/<number>/<table>/``, which other tools can read directly.
    The text file ``<root>/CURRENT`` holds the number of the latest complete commit.

    Externally supplied ``<table>.csv`` files or directories can also be read. Columns are matched by header name, in
    any order. Unknown columns are ignored, and missing ones are null unless ``required`` lists them for their table.
    Each file may have its own header and delimiter, and large files are read in parallel. A malformed record raises an
    error.
    """

    suffix = ".csv"
    written_folders = f"{_COMMIT_NUMBER_GLOB}/*"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        required: Mapping[str, Collection[str]] | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._required, self._number = required or {}, 0

    def commit(self, *tables: Any, **kwargs: Any) -> None:
        """Commit to the next numbered directory and update ``CURRENT`` to point to it."""
        latest_folders = self._files.matches(
            f"{self.root}/{_COMMIT_NUMBER_GLOB}", last=1
        )
        self._number = 1 + max(
            (int(folder.rpartition("/")[2]) for folder in latest_folders), default=0
        )
        super().commit(*tables, **kwargs)
        self._files.write_text(f"{self.root}/CURRENT", f"{self._number:06}\n")

    def new_folder(self, name: str) -> str:
        """Return the table's directory in the export being written."""
        return f"{self.root}/{self._number:06}/{name}"

    def _write_files(self, df: DataFrame, folder: str) -> None:
        encode_arrays_as_json(df).write.csv(
            folder, timestampFormat=_TIMESTAMP_FORMAT, **_CSV_OPTIONS
        )

    def _read_files(
        self, name: str, folders: list[str], schema: Mapping[str, str]
    ) -> DataFrame:
        if all(folder.endswith(f"/{name}{self.suffix}") for folder in folders):
            return self._read_delivered(name, folders, schema)
        # An export has one file per write task and a single dialect, so Spark's built-in reader is sufficient.
        # It reads any string equal to ``nullValue`` as null. A random sentinel preserves all strings, even empty ones.
        raw_df = self.spark.read.csv(
            folders,
            multiLine=True,
            charToEscapeQuoteEscaping='"',  # The default, NUL, would be dropped from quoted values.
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=uuid.uuid4().hex,
            **_CSV_OPTIONS,
        )
        return restore_types(raw_df, schema)

    def _read_delivered(
        self, name: str, folders: list[str], schema: Mapping[str, str]
    ) -> DataFrame:
        source = CsvSource(self.spark, folders)
        for column in self._required.get(name, ()):
            for (file,) in (
                source.files.where(find_header_positions([column])[0] < 0)
                .select("file")
                .take(1)
            ):
                raise ValueError(f"{file} lacks the column {column}")
        parse_error = F.raise_error(F.concat_ws(": ", "file", "flaw", "csv_text"))
        return (
            source.records(schema)
            .where(F.col("flaw").isNull() | parse_error.cast("boolean"))
            .select(*schema)
        )
