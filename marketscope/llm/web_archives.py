"""Convert folders of legacy ARC files to deduplicated WARC, and read WARC files into a DataFrame.

Each file is streamed record by record in a single task. Payloads are never shuffled: the first pass collects their
digests, Spark selects one original per digest, and the second pass rewrites each file with duplicates as revisits.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketscope.llm.tables import require_empty_folder
from marketscope.llm.task_files import open_stream, publish
from marketscope.llm.web_records import (
    digest,
    compress_gzip_member,
    read_arc,
    read_warc,
    split_http,
    to_warc,
)
from marketscope.operators.joins import spread_lookup
from marketscope.sources.scratch import staging

_BATCH_ROWS = 2000
_BATCH_BYTES = 8 * 1024 * 1024
_CAPTURES_SCHEMA = "path string, offset bigint, record_id string, url string, date string, http_head string, digest string"
_MANIFEST_SCHEMA = (
    "source string, file string, records bigint, revisits bigint, damaged bigint"
)
_RECORDS_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, refers_to string, "
    "http_head string, payload_digest string, payload_bytes bigint, intact boolean, payload binary"
)


def _paths(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the matching file paths in a folder, partitioned by file size, without reading their content."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )


def _flat_map_files(
    files_df: DataFrame, generate_rows: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Call ``generate_rows`` with each row's columns as keyword arguments and emit its output in bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file_row in batch.to_pylist()
            for row in generate_rows(**file_row)
        ):
            rows.append(row)
            buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
            if len(rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return files_df.mapInArrow(process_partition, schema)


def _find_revisits(
    captures_df: DataFrame, precedence: Sequence[Column | str]
) -> DataFrame:
    """Return each file's ``revisits``: the offset of every duplicate capture and the original it refers to."""
    sort_key = F.struct(*precedence, "path", "offset")
    original = F.struct("record_id", "url", "date")
    digests_df = captures_df.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min_by(original, sort_key).alias("original")
    )
    locations_df = captures_df.select("path", "offset", "record_id", "digest")
    duplicates_df = spread_lookup(
        locations_df, digests_df.where("copies > 1"), ["digest"], ["path", "offset"]
    )
    revisits_df = duplicates_df.where(F.col("record_id") != F.col("original.record_id"))
    return revisits_df.groupBy("path").agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file in ``source`` to a ``.warc.gz`` file in the new folder ``target``.

    Complete HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first
    remains a response and the others become revisit records that refer to it. Captures are ordered by ``precedence``
    (expressions over ``url``, ``date`` and ``http_head``), then by file and offset.

    No data is dropped: incomplete records are marked as truncated, and unparseable bytes become metadata records.
    Invalid dates become 1970-01-01. A file with a truncated compressed stream is converted up to the truncation.
    Header lines may have any length.

    Returns the manifest, which is written last, to ``<target>/manifest``. It holds the ``records``, ``revisits`` and
    ``damaged`` counts for each file, and is empty if the folder contains no ARC files.
    """
    target = require_empty_folder(spark, target)

    def list_captures(path: str) -> Iterator[tuple]:
        with open_stream(path) as stream:
            for record in read_arc(stream):
                http_head, payload = split_http(record.block)
                if (
                    http_head
                    and record.url
                    and not record.truncated
                    and len(payload) >= min_revisit_bytes
                ):
                    capture_fields = (
                        record.record_id(path.rpartition("/")[2]),
                        record.url,
                        record.date,
                    )
                    yield path, record.offset, *capture_fields, http_head.decode(
                        "latin-1"
                    ), digest(payload)

    def convert_file(path: str, revisits: list[dict] | None) -> Iterator[tuple]:
        arc_name = path.rpartition("/")[2]
        originals = {
            revisit["offset"]: revisit["original"] for revisit in revisits or ()
        }
        warc_name = f"{arc_name.removesuffix('.arc.gz')}.warc.gz"
        num_records = 0
        num_damaged = 0
        with open_stream(path) as stream, publish(f"{target}/{warc_name}") as file:
            for record in read_arc(stream):
                file.write(
                    compress_gzip_member(
                        to_warc(record, arc_name, originals.get(record.offset)),
                        compression_level,
                    )
                )
                num_records, num_damaged = num_records + 1, num_damaged + (
                    record.truncated or record.url is None
                )
        yield arc_name, warc_name, num_records, len(originals), num_damaged

    files_df = _paths(spark, source, "*.{arc,arc.gz}")
    with staging(spark) as stage:
        revisits_df = _find_revisits(
            stage(_flat_map_files(files_df, list_captures, _CAPTURES_SCHEMA)),
            precedence,
        )
        tasks_df = files_df.join(revisits_df, "path", "left").repartition(
            max(1, files_df.count())
        )
        _flat_map_files(tasks_df, convert_file, _MANIFEST_SCHEMA).write.parquet(
            f"{target}/manifest"
        )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{target}/manifest")


def read_warc_files(
    spark: SparkSession, folder: str, include_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder, one row per record. Missing fields are null.

    ``payload`` and ``payload_bytes`` describe the content stored in the record itself, which is empty for a revisit.
    ``intact`` indicates whether the block matches its declared SHA-1, and is null if none is declared. Set
    ``include_payloads`` to False to leave ``payload`` null.
    """

    def read_records(path: str) -> Iterator[tuple]:
        with open_stream(path) as stream:
            for fields, block in read_warc(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                http_head, payload = split_http(block) if is_http else (b"", block)
                declared_digest = fields.get("warc-block-digest", "")
                yield (
                    path,
                    *(
                        fields.get(f"warc-{name}")
                        for name in (
                            "record-id",
                            "type",
                            "target-uri",
                            "date",
                            "refers-to",
                        )
                    ),
                    http_head.decode("latin-1"),
                    fields.get("warc-payload-digest"),
                    len(payload),
                    (
                        declared_digest == digest(block)
                        if declared_digest.startswith("sha1:")
                        else None
                    ),
                    payload if include_payloads else None,
                )

    return _flat_map_files(
        _paths(spark, folder, "*.{warc,warc.gz}"), read_records, _RECORDS_SCHEMA
    )
