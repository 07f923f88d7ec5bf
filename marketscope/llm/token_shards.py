"""Read and write a tokenized corpus as flat binary shards with Elias-Fano encoded document boundaries.

::

    <folder>/shard-000000.tokens    token ids | boundaries | document ids | footer
    <folder>/positions/             Parquet, the document at each position; only if written by position
    <folder>/manifest/              Parquet, one row per shard; written last, so it marks the corpus as complete

Token ids are little-endian and start at byte 0, so a trainer can memory-map them. They take two bytes each if the
vocabulary allows and four otherwise. Boundaries take about 13 bits per document, versus 64 for an offset table.
Shards sorted by name hold the documents in ascending id order. If they were written in an explicit order, such as that
of a data mix, documents are keyed by position instead.
"""

import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.llm.batches import iter_chunk_slices
from marketscope.llm.elias_fano import EliasFano, encode
from marketscope.llm.ordering import compute_id_range_bounds, find_range_index
from marketscope.llm.tables import limit_arrow_batch_size, require_empty_folder
from marketscope.llm.task_files import open_seekable, publish
from marketscope.llm.tokenizing import TextEncoder
from marketscope.sources.files import HadoopFiles

_MAGIC = b"TOKENEF1"
# Byte lengths of the token ids, boundaries and document ids; first document id; bytes per token id; magic number.
_FOOTER_FORMAT = "<QIIqB8s"
_CHUNK_BYTES = 4 * 1024 * 1024
_DOCUMENTS_PER_READ = 1024
_TOKENS_PER_READ = 2_000_000
_MANIFEST_SCHEMA = "file string, documents bigint, tokens bigint, boundary_bytes bigint"


class TokenShard:
    """Random access to the documents of an open shard by zero-based index."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(footer_bytes, max(0, file.size() - footer_bytes)).rjust(
            footer_bytes
        )
        (
            token_bytes,
            boundary_bytes,
            doc_id_bytes,
            self._first_id,
            token_width,
            magic,
        ) = struct.unpack(_FOOTER_FORMAT, footer)
        if (
            magic != _MAGIC
            or token_bytes + boundary_bytes + doc_id_bytes + footer_bytes != file.size()
        ):
            raise ValueError("not a whole token shard")
        self._type = np.dtype(f"<u{token_width}")
        self._boundaries = EliasFano(file.read_at(boundary_bytes, token_bytes))
        self._names = EliasFano(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def runs(self) -> Iterator[tuple[int, int]]:
        """Yield consecutive ``[start, end)`` ranges that cover all documents, each small enough to read at once."""
        start = 0
        while start < len(self):
            token_offsets = self._boundaries.take(
                np.arange(start, min(start + _DOCUMENTS_PER_READ, len(self)))
            )
            end = start + int(
                np.searchsorted(token_offsets, token_offsets[0] + _TOKENS_PER_READ)
            )
            yield start, end
            start = end

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ids of the documents in ``[start, end)``. Documents with a null id come last in a shard."""
        non_null_ids = (
            self._names.take(np.arange(start, min(end, len(self._names)))).view(
                np.int64
            )
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(end - start - len(non_null_ids), pa.int64()),
            ]
        )

    def tokens(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the documents in ``[start, end)`` and their boundaries in the shard."""
        bounds = self._boundaries.take(np.arange(start, end + 1)).view(np.int64)
        start_byte, end_byte = bounds[[0, -1]] * self._type.itemsize
        return (
            np.frombuffer(
                self._file.read_at(end_byte - start_byte, start_byte), self._type
            ),
            bounds,
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    file: pa.NativeFile,
    encoder: TextEncoder,
    end_id: int,
) -> dict:
    """Stream the token ids of sorted documents to a file, append the index and footer, and return shard statistics."""
    token_width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
    lengths, doc_ids = [np.zeros(1, np.int64)], []
    for batch in batches:
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            file.write(
                np.insert(
                    token_ids.astype(f"<u{token_width}"), offsets[1:], end_id
                ).data
            )
            lengths.append(np.diff(offsets) + 1)
            pa.default_memory_pool().release_unused()
    bounds = np.cumsum(np.concatenate(lengths))
    doc_ids = np.concatenate(doc_ids)
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    encoded_bounds = encode(bounds)
    encoded_doc_ids = encode((doc_ids - first_id).view(np.uint64))
    footer = struct.pack(
        _FOOTER_FORMAT,
        bounds[-1] * token_width,
        len(encoded_bounds),
        len(encoded_doc_ids),
        first_id,
        token_width,
        _MAGIC,
    )
    file.write(encoded_bounds + encoded_doc_ids + footer)
    return {
        "documents": len(bounds) - 1,
        "tokens": int(bounds[-1]),
        "boundary_bytes": len(encoded_bounds),
    }


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 256 * 1024 * 1024,
    by_position: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` to it, and write the shards to a new folder.

    Returns the manifest. Each shard covers at most about ``shard_bytes`` of text. Null text is treated as empty, null
    ids sort last, equal ids are ordered by text, and duplicate rows are all written. Other columns are ignored. The
    tokenizer file is read on the driver and broadcast to the executors. Empty input gives an empty manifest.

    With ``by_position``, rows are ordered by their unique integer ``position`` instead, and the mapping from position
    to document id is also written.
    """
    spark, folder = docs.sparkSession, require_empty_folder(docs.sparkSession, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        """Cache the encoder in the broadcast value, so a Python worker reuses it and its word cache across tasks."""
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        return tokenizer_broadcast.value["encoder"]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            # The write is idempotent: a retried task gets the same range in the same order and produces the same file.
            file_name = f"shard-{TaskContext.get().partitionId():06}.tokens"
            with publish(f"{folder}/{file_name}") as file:
                stats = _write_shard(
                    chain([first_batch], batches), file, get_encoder(), end_id
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    if by_position:
        docs.select(
            F.col("position").cast("long"), F.col("doc_id").cast("long")
        ).write.parquet(f"{folder}/positions")
    docs = docs.select(
        F.col("position" if by_position else "doc_id").cast("long").alias("doc_id"),
        "text",
    )
    range_bounds = compute_id_range_bounds(docs, shard_bytes)
    partitioned = docs.repartitionById(
        len(range_bounds), find_range_index(F.col("doc_id"), range_bounds)
    )
    ordered = partitioned.sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
    limit_arrow_batch_size(spark)
    ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, ``documents``, ``tokens``, ``boundary_bytes`` and global token offset ``start``."""
    if not HadoopFiles(spark).exists(f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished token shards")
    shard_window = Window.orderBy(F.length("file"), "file")
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return shards.withColumn(
        "start", F.sum("tokens").over(shard_window) - F.col("tokens")
    )


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``position`` to ``doc_id`` mapping of shards that were written by position."""
    return spark.read.schema("position bigint, doc_id bigint").parquet(
        f"{folder}/positions"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``.

    Shards that were written by position return ``position`` instead of ``doc_id``; see ``read_positions``.
    """
    folder = HadoopFiles(spark).absolute(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_seekable(f"{folder}/{entry['file']}") as file:
                shard = TokenShard(file)
                for start, end in shard.runs():
                    token_ids, bounds = shard.tokens(start, end)
                    buffers = [
                        None,
                        pa.py_buffer((bounds - bounds[0]) * 4),
                        pa.py_buffer(token_ids.astype("<u4")),
                    ]
                    packed_ids = pa.Array.from_buffers(
                        pa.large_binary(), end - start, buffers
                    ).cast(pa.binary())
                    columns = [
                        shard.doc_ids(start, end),
                        bounds[:-1] + entry["start"],
                        np.diff(bounds),
                        packed_ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    docs = partitioned_manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
    return (
        docs.withColumnRenamed("doc_id", "position")
        if HadoopFiles(spark).exists(f"{folder}/positions")
        else docs
    )
