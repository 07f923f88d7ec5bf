"""Near-duplicate clustering with SimHash fingerprints (Charikar, STOC 2002) and exact vantage-point tree search.

Texts are scanned once and later steps use only their fingerprints, which are deduplicated first. The top levels of
each tree route the distinct fingerprints to overlapping shards. A task builds the rest of the tree within each shard
and emits one edge per clustered fingerprint instead of all pairs. Connected components then merge clusters across
shards.
"""

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import iter_chunk_slices, to_utf8_buffers
from marketscope.llm.tables import (
    ROW_KEY,
    Stage,
    broadcast_if_small,
    keep,
    filter_by_row_key,
    row_key,
    limit_arrow_batch_size,
    uniform,
)
from marketscope.llm.vantage_trees import (
    Forest,
    ShardTree,
    BitProjection,
    label_components,
)
from marketscope.operators.components import connected_components
from marketscope.operators.joins import spread_lookup
from marketscope.sources.scratch import staging

_CHUNK_BYTES = 1 << 19
_SAMPLE_PER_SHARD = 48
_MIN_SHARD_POINTS = 256
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


class SimHashConfig(NamedTuple):
    """Near-duplicate criteria and search tuning options. The last three fields do not affect the result.

    A task holds at most about twice ``shard_points`` fingerprints. The top levels of the trees are fitted on a sample
    of at most ``sample_points``; every fingerprint is then routed and searched.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    forest: Forest = Forest()
    shard_points: int = 1_000_000
    sample_points: int = 1_000_000


def _hash_shingles(
    texts: pa.Array, shingle_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the shingle hashes of all texts, and the shingle count per text."""
    data, offsets = to_utf8_buffers(texts)
    lowered = data.tobytes().lower()
    normalized = [
        b" ".join(lowered[start:end].split())
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
    joined = b" ".join([b"", *filter(None, normalized), b""])
    space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    word_counts = np.array([text.count(b" ") + bool(text) for text in normalized])
    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = np.arange(counts.sum()) + np.repeat(
        np.cumsum(word_counts - counts) - (word_counts - counts), counts
    )
    spans = zip(
        (space_offsets[first_words] + 1).tolist(),
        space_offsets[
            first_words + np.repeat(np.minimum(word_counts, shingle_words), counts)
        ].tolist(),
    )
    shingles = (joined[start:end] for start, end in spans)
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)),
            np.uint64,
            len(first_words),
        ),
        counts,
    )


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, per text, the bits set in more than half of its hashes. Bits are counted one byte at a time."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return np.packbits(2 * bit_counts > counts[:, None]).view(np.int64)


def fingerprint(text: Column | str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the 64-bit SimHash of a full text: the bits set in the XXH64 of more than half of its shingles.

    Text is split into words on ASCII whitespace and A to Z are lowercased. A shingle joins words with single spaces,
    and repeated shingles count each time. A text with too few words forms one shingle. A text that is null or has no
    words gets 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        shingle_args = config.shingle_words, config.seed
        fingerprints = [
            _compute_majority_bits(*_hash_shingles(texts[chunk], *shingle_args))
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        ]
        return pa.array(np.concatenate(fingerprints))

    return simhash(text)


def _assign_shards(points: DataFrame, trees: list[ShardTree]) -> DataFrame:
    """Return one row per ``fingerprint`` for every ``tree`` and ``shard`` it is routed to."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(trees):
                shard_ids, fingerprints = map(
                    np.concatenate,
                    zip(*tree.route(batch[0].to_numpy().view(np.uint64))),
                )
                columns = [
                    np.full(len(fingerprints), tree_id, np.int32),
                    shard_ids,
                    fingerprints.view(np.int64),
                ]
                yield pa.record_batch(columns, ["tree", "shard", "fingerprint"])

    return points.mapInArrow(route_batches, "tree int, shard int, fingerprint bigint")


def _tiles(
    points: DataFrame,
    projections: list[BitProjection],
    config: SimHashConfig,
    stage: Stage,
) -> DataFrame:
    """Partition the fingerprints by ``tree``, ``shard`` and ``tile``.

    Most shards are a single tile. An oversized shard, such as a cluster too dense for any vantage point to split, is
    divided into blocks, and each pair of blocks forms a tile.
    """
    num_points = points.count()
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_size = min(
        config.shard_points, max(_MIN_SHARD_POINTS, num_points // num_partitions)
    )
    fraction = min(
        _SAMPLE_PER_SHARD / shard_size, config.sample_points / max(num_points, 1), 1.0
    )
    sample_df = points.where(uniform("fingerprint") < fraction).limit(
        config.sample_points
    )
    sample = sample_df.toArrow()[0].to_numpy().view(np.uint64)
    routed = _assign_shards(
        points,
        [
            ShardTree(projection, sample, max(shard_size * fraction, 8))
            for projection in projections
        ],
    )

    block_counts = routed.groupBy("tree", "shard").agg(
        F.ceil(F.count("*") / shard_size).alias("blocks")
    )
    oversized_shards = broadcast_if_small(stage(block_counts.where("blocks > 2")))
    num_blocks = F.coalesce("blocks", F.lit(2))
    block = F.pmod(F.xxhash64("fingerprint", "shard"), num_blocks)
    other_blocks = F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block)
    tile = F.explode(
        F.transform(
            other_blocks,
            lambda other: F.least(block, other) * num_blocks + F.greatest(block, other),
        )
    )
    tiled = routed.join(oversized_shards, ["tree", "shard"], "left").select(
        *routed.columns, tile.alias("tile")
    )
    # The rows are small but expensive to process, so adaptive query execution must not coalesce their partitions.
    return tiled.repartition(num_partitions, "tree", "shard", "tile")


def find_fingerprint_edges(
    points: DataFrame, config: SimHashConfig, stage: Stage
) -> DataFrame:
    """Return edges ``a`` to ``b`` that give the same connected components as all near-duplicate pairs would.

    ``points`` must be a materialized table of distinct fingerprints.
    """
    projections = config.forest.views(config.max_distance)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        fingerprints = np.sort(tile["fingerprint"].to_numpy())
        roots = fingerprints[
            label_components(
                fingerprints.view(np.uint64),
                projections[tile["tree"][0].as_py()],
                config.max_distance,
            )
        ]
        return pa.table(
            {
                "a": roots[roots != fingerprints],
                "b": fingerprints[roots != fingerprints],
            }
        )

    tiles = _tiles(points.select("fingerprint"), projections, config, stage)
    return tiles.groupBy("tree", "shard", "tile").applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )


def _attach_representative(
    rows: DataFrame,
    rank: Column,
    salt_by: list[str],
    config: SimHashConfig,
    stage: Stage,
) -> DataFrame:
    """Add ``leader``, the minimum ``rank`` in each row's component, to materialized rows with a ``fingerprint``."""
    points = stage(
        rows.groupBy("fingerprint").agg(
            F.min(rank).alias("leader"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_fingerprint_edges(points, config, stage)
    ).toDF("fingerprint", "component")
    clustered = stage(
        points.join(components, "fingerprint", "left").where(
            "copies > 1 OR component IS NOT NULL"
        )
    )
    clustered = clustered.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = clustered.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    representative_lookup = spread_lookup(
        clustered.select("fingerprint", "component"),
        representatives,
        ["component"],
        ["fingerprint"],
    )
    labelled = spread_lookup(
        rows, representative_lookup.drop("component"), ["fingerprint"], salt_by, "left"
    )
    return labelled.withColumn("leader", F.coalesce("leader", rank))


def find_simhash_components(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` as 16 hex digits, and its ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. It is exact: two fingerprints share an edge
    if their Hamming distance is at most ``max_distance``, and no edge is missed. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, and rows that share an id are still
    clustered by text alone. Null ids are skipped when choosing ``component_id``, so it is null only if all ids in the
    component are. Empty input gives an empty result, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with staging(docs.sparkSession) as stage:
        rows = stage(
            docs.select("doc_id", fingerprint("text", config).alias("fingerprint"))
        )
        labelled = _attach_representative(
            rows, F.col("doc_id"), ["doc_id"], config, stage
        )
        hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
            "fingerprint"
        )
        return keep(
            labelled.select(
                "doc_id", hex_fingerprint, F.col("leader").alias("component_id")
            ),
            "simhash",
        )


def drop_simhash_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each component from ``find_simhash_components``.

    All columns are preserved. Ties between different texts with that id are broken by hash, while rows equal in both
    id and text are all kept.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with staging(docs.sparkSession) as stage:
        is_null_id = docs["doc_id"].isNull().alias("unnamed")
        fingerprint_col = fingerprint("text", config).alias("fingerprint")
        rows = stage(docs.select(is_null_id, *row_key(docs), fingerprint_col))
        rank = F.struct("unnamed", *ROW_KEY)
        duplicates = _attach_representative(rows, rank, ROW_KEY, config, stage).where(
            rank != F.col("leader")
        )
        return filter_by_row_key(
            docs, keep(duplicates.select(ROW_KEY), "simhash-duplicates"), "left_anti"
        )
