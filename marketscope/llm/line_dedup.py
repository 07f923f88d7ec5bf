"""Incremental, reversible deduplication of lines that appear in many documents.

Each line is normalized by trimming ASCII whitespace and lowercasing A to Z. Its key is the first 128 bits of the
SHA-256 of the result. An index consists of three tables, which are updated together in a single commit:

- ``references``: a log of signed deltas recording which document (``holder``) contains which key. It allows a
  document to be deleted by id alone.
- ``counts``: the exact document count and largest document id (``keeper``) per key. The latest revision wins.
- ``filters``: one cuckoo filter per shard, containing the keys whose count has reached the threshold. A key is
  inserted when its count reaches the threshold and deleted when it drops below, which a Bloom filter cannot support.

Lines are probed against the filters first, and only the few matches are looked up in the counts. A false positive
therefore costs an extra lookup but never causes a line to be dropped.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.llm.cuckoo import CuckooFilter
from marketscope.llm.tables import ROW_KEY, Stage, broadcast_if_small, keep, row_key
from marketscope.operators.joins import skew_safe_lookup, spread_lookup
from marketscope.sources.scratch import staging
from marketscope.sources.store import Store

_KEY_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "high bigint, low bigint, holder bigint, delta bigint",
    "counts": "high bigint, low bigint, documents bigint, keeper bigint, revision int",
    "filters": "shard int, image binary",
}
_LINE_COLUMNS = [*ROW_KEY, "holder", "position", *_KEY_COLUMNS]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\\n")


def _non_null_doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("holder")


def _update_shard_filter(shard: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply key inserts and deletes to a shard's filter. The returned ``image`` is null if the filter overflows."""
    hashes = changes["low"].to_numpy()
    is_insert = changes["enters"].to_numpy().astype(bool)
    if not stored.num_rows:
        filter_bytes = CuckooFilter.holding(hashes[is_insert]).image()
    else:
        shard_filter = CuckooFilter(stored["image"][0].as_py())
        shard_filter.delete(hashes[~is_insert])
        filter_bytes = (
            shard_filter.image() if shard_filter.insert(hashes[is_insert]) else None
        )
    return pa.table(
        {
            "shard": pa.array([shard[0].as_py()], pa.int32()),
            "image": pa.array([filter_bytes], pa.binary()),
        }
    )


def _probe_shard_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match their shard's filter. Input must be sorted by shard, with any filter row first."""
    current_shard = current_filter = None
    for batch in batches:
        shards, offsets, row_counts = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, offset, row_count in zip(shards, offsets, row_counts):
            rows = batch.slice(offset, row_count)
            if rows["image"][0].is_valid:
                current_shard = shard
                current_filter = CuckooFilter(rows["image"][0].as_py())
            if shard == current_shard:
                lines = rows.select(_LINE_COLUMNS).drop_null()
                yield lines.filter(current_filter.contains(lines["low"].to_numpy()))


class LineIndex:
    """A persistent index of the repeated lines in a changing set of documents. Supports one writer at a time.

    A key is *repeated* if its line has at least ``min_chars`` code points and appears in at least ``min_documents``
    documents. Rows that share a ``doc_id`` count as one document, and a null id is treated as the smallest id. Each
    shard's filter is loaded by a single task, so use about one shard per million repeated keys. Settings cannot be
    changed after the index is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 3,
        min_chars: int = 20,
        shards: int = 64,
    ) -> None:
        self._store = Store(spark, path)
        self._min_documents = min_documents
        self._min_chars = min_chars
        self._shards = shards
        self._settings = {
            "min_documents": min_documents,
            "min_chars": min_chars,
            "shards": shards,
        }
        if self._store.note("settings", self._settings) != self._settings:
            raise ValueError(
                f"the index in {path} was made with {self._store.note('settings')}"
            )
        self._store.declare(
            {
                name: spark.createDataFrame([], schema)
                for name, schema in _TABLE_SCHEMAS.items()
            }
        )

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by ``doc_id``. This operation is idempotent."""
        self._set_lines(
            docs.select(_non_null_doc_id()),
            self._keyed_lines(docs).select(*_KEY_COLUMNS, "holder"),
        )

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove the documents with these ``doc_id`` values, as if never inserted. Unknown ids are ignored."""
        self._set_lines(
            doc_ids.select(_non_null_doc_id()),
            self._store.read("references").drop("delta").limit(0),
        )

    def compact(self) -> None:
        """Rewrite the logs without cancelled references and superseded counts. Results are unaffected."""
        counts = self._in_force(self._store.read("counts")).where("documents > 0")
        self._store.commit(
            {"references": self._live(self._store.read("references")), "counts": counts}
        )

    def dedup(self, docs: DataFrame, salts: int = 32) -> DataFrame:
        """Drop repeated lines from ``docs``, keeping each only in the indexed document with the largest id.

        Returns one row per input row with ``doc_id``, the remaining ``text``, the original line count ``n_lines`` and
        the zero-based ``dropped`` line numbers. A null or empty text counts as one empty line. Other columns are
        ignored. Each shard's lines are salted across ``salts`` tasks so that a very common line does not cause skew.
        Empty input produces empty output.
        """
        with staging(docs.sparkSession) as stage:
            candidates = stage(self._passing_filters(self._keyed_lines(docs), salts))
            counts = self._in_force(
                self._store.read("counts").join(
                    candidates.select(_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "semi"
                )
            )
            repeated_keys = counts.where(
                F.col("documents") >= self._min_documents
            ).select(*_KEY_COLUMNS, "keeper")
            duplicates = spread_lookup(
                candidates, repeated_keys, _KEY_COLUMNS, ["doc", "position"]
            ).where("holder != keeper")
            drop_positions = keep(
                duplicates.groupBy(ROW_KEY).agg(
                    F.collect_set("position").alias("dropped")
                ),
                "dropped-lines",
            )

        lines, dropped = F.col("lines"), F.col("dropped")
        joined = docs.select("doc_id", "text", *row_key(docs)).join(
            broadcast_if_small(drop_positions), ROW_KEY, "left"
        )
        split_docs = joined.select(
            "doc_id",
            _lines(F.col("text")).alias("lines"),
            F.coalesce(F.sort_array(dropped), F.array().cast("array<int>")).alias(
                "dropped"
            ),
        )
        kept_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
            lambda i: lines[i],
        )
        return split_docs.select(
            "doc_id",
            F.array_join(kept_lines, "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            dropped,
        )

    def _keyed_lines(self, docs: DataFrame) -> DataFrame:
        """Return one row, with its hash key, per line that has at least ``min_chars`` code points after trimming."""
        keyed_docs = docs.select(*row_key(docs), _non_null_doc_id(), "text")
        lines = keyed_docs.select(
            *ROW_KEY,
            "holder",
            F.posexplode(_lines(F.col("text"))).alias("position", "line"),
        )
        stripped = F.btrim("line", F.lit(string.whitespace))
        normalized = F.translate(
            stripped, string.ascii_uppercase, string.ascii_lowercase
        )
        digests = lines.where(F.length(stripped) >= self._min_chars).withColumn(
            "digest", F.sha2(normalized, 256)
        )
        key_parts = [
            F.conv(F.substring("digest", start, 16), 16, -10).cast("long")
            for start in (1, 17)
        ]
        return digests.withColumns(dict(zip(_KEY_COLUMNS, key_parts))).select(
            _LINE_COLUMNS
        )

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self._shards)).cast("int").alias("shard")

    def _passing_filters(self, lines: DataFrame, salts: int) -> DataFrame:
        filters = self._store.read("filters").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
        )
        salted_lines = lines.select(
            "*",
            self._shard(),
            F.pmod(F.hash("doc", "position"), F.lit(salts)).alias("salt"),
        )
        partitioned = salted_lines.unionByName(
            filters, allowMissingColumns=True
        ).repartition("shard", "salt")
        sort_key = F.col("shard") * 2 + F.col("image").isNull().cast("int")
        return partitioned.sortWithinPartitions(sort_key).mapInArrow(
            _probe_shard_filters, lines.schema.toNullable()
        )

    @staticmethod
    def _live(references: DataFrame) -> DataFrame:
        return (
            references.groupBy(*_KEY_COLUMNS, "holder")
            .agg(F.sum("delta").alias("delta"))
            .where("delta != 0")
        )

    @staticmethod
    def _in_force(counts: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "revision").alias(name)
            for name in ("documents", "keeper", "revision")
        ]
        return counts.groupBy(_KEY_COLUMNS).agg(*latest_values)

    def _set_lines(self, doc_ids: DataFrame, new_refs: DataFrame) -> None:
        """Replace the references of ``doc_ids`` with ``new_refs`` and apply the deltas to the counts and filters."""
        revision = self._store.note("revision", 0) + 1
        existing_refs = self._store.read("references").join(
            doc_ids, "holder", "left_semi"
        )
        all_refs = (
            new_refs.withColumn("wanted", F.lit(1))
            .unionByName(existing_refs, allowMissingColumns=True)
            .fillna(0)
        )
        diff = all_refs.groupBy(*_KEY_COLUMNS, "holder").agg(
            (F.max("wanted") - F.sum("delta")).alias("delta")
        )
        with staging(doc_ids.sparkSession) as stage:
            deltas = stage(diff.where("delta != 0"))
            new_counts = stage(
                self._recount(deltas).withColumn("revision", F.lit(revision))
            )
            self._store.commit(
                replace={"filters": self._changed_filters(new_counts, stage)},
                append={"references": deltas, "counts": new_counts.drop("before")},
                notes={"settings": self._settings, "revision": revision},
            )

    def _recount(self, deltas: DataFrame) -> DataFrame:
        """Return the previous count (``before``), new count and new ``keeper`` of each key in ``deltas``."""
        net_deltas = deltas.groupBy(_KEY_COLUMNS).agg(
            F.sum("delta").alias("net"),
            F.max("holder").alias("largest"),
            (F.min("delta") < 0).alias("lost"),
        )
        old_counts = self._in_force(
            self._store.read("counts").join(net_deltas, _KEY_COLUMNS, "left_semi")
        )
        # A deleted reference may have been the key's largest id, so ``keeper`` must be recomputed from the references.
        decremented_keys = deltas.where("delta < 0").select(_KEY_COLUMNS).distinct()
        remaining_refs = self._live(
            skew_safe_lookup(
                self._store.read("references").unionByName(deltas),
                decremented_keys,
                _KEY_COLUMNS,
                "left_semi",
            )
        )
        max_doc_ids = remaining_refs.groupBy(_KEY_COLUMNS).agg(
            F.max("holder").alias("heir")
        )
        old_count = F.coalesce("documents", F.lit(0))
        return (
            net_deltas.join(old_counts, _KEY_COLUMNS, "left")
            .join(max_doc_ids, _KEY_COLUMNS, "left")
            .select(
                *_KEY_COLUMNS,
                old_count.alias("before"),
                (old_count + F.col("net")).alias("documents"),
                F.when(F.col("lost"), F.col("heir"))
                .otherwise(F.greatest("keeper", "largest"))
                .alias("keeper"),
            )
        )

    def _changed_filters(self, new_counts: DataFrame, stage: Stage) -> DataFrame:
        """Return the filters updated for keys that crossed the threshold, rebuilding from exact counts on overflow."""

        def apply_changes(keys: DataFrame, filters: DataFrame) -> DataFrame:
            changes = keys.select(
                self._shard(), "low", is_repeated.alias("enters")
            ).groupBy("shard")
            return changes.cogroup(filters.groupBy("shard")).applyInArrow(
                _update_shard_filter, _TABLE_SCHEMAS["filters"]
            )

        is_repeated = F.col("documents") >= self._min_documents
        stored = self._store.read("filters")
        filters = stage(
            apply_changes(
                new_counts.where(
                    is_repeated != (F.col("before") >= self._min_documents)
                ),
                stored,
            )
        )
        overflowed_shards = [
            row.shard
            for row in filters.where("image IS NULL").select("shard").collect()
        ]
        if not overflowed_shards:
            return filters
        counts = (
            self._store.read("counts")
            .unionByName(new_counts.drop("before"))
            .where(self._shard().isin(overflowed_shards))
        )
        return filters.dropna().unionByName(
            apply_changes(self._in_force(counts).where(is_repeated), stored.limit(0))
        )
