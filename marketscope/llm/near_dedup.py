"""Near-duplicate clustering: BagMinHash LSH generates candidates, and exact Jaccard similarity verifies them.

Two documents share an edge if they have a band in common and their bags of word shingles meet the similarity threshold.
A class is a connected component of that graph. Buckets are never capped or expanded into all their pairs:

1. Documents with identical bags are deduplicated before any comparison.
2. Each bucket's members are compared with its most central member, which resolves groups of copies in linear time.
3. In oversized buckets, the prefix filter prunes members that cannot match any other class, such as template pages.
4. If a bucket still spans several classes, each member outside the largest class is compared with all other members.

Comparisons run in tiles of bounded size, and each tile returns only a spanning forest of its edges.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.bag_minhash import (
    band_keys,
    build_shingle_bags,
    compute_pairwise_jaccard,
)
from marketscope.llm.batches import iter_chunk_slices
from marketscope.llm.prefix_filter import find_candidate_bags
from marketscope.llm.tables import (
    ROW_KEY,
    Stage,
    broadcast_if_small,
    skew_safe_join,
    keep,
    filter_by_row_key,
    row_key,
    limit_arrow_batch_size,
)
from marketscope.operators.components import connected_components
from marketscope.operators.joins import skew_safe_lookup, spread_lookup
from marketscope.sources.scratch import staging

_CHUNK_BYTES = 1024 * 1024
_BAGS_PER_BATCH = 64
# Fixed overhead added to each member's size, which bounds the number of short texts in a tile.
_MEMBER_BYTES = 2500


class MinHashConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s^rows)^bands. With the defaults that is 1 in 9,000
    at the threshold and 1 in 1.4 million at 0.85. A tile holds two blocks of about ``block_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 30
    rows: int = 6
    block_bytes: int = 1024 * 1024


def _compute_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's 128-bit shingle digest (``bag``), LSH keys (``bands``) and tile cost in bytes (``load``)."""

    @F.arrow_udf("bag binary, bands array<bigint>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        digests, keys = [], []
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            bags = build_shingle_bags(texts[chunk], config.shingle_words)
            digests += map(xxhash.xxh3_128_digest, bags)
            for start in range(0, len(bags), _BAGS_PER_BATCH):
                keys.append(
                    band_keys(
                        bags[start : start + _BAGS_PER_BATCH], config.bands, config.rows
                    )
                )
        bands = pa.FixedSizeListArray.from_arrays(
            np.concatenate(keys).ravel(), config.bands
        )
        return pa.StructArray.from_arrays(
            [pa.array(digests), bands.cast(pa.list_(pa.int64()))], ["bag", "bands"]
        )

    limit_arrow_batch_size(docs.sparkSession)
    load = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _MEMBER_BYTES
    ).alias("load")
    signatures = docs.select(
        "doc_id", *row_key(docs), load, signature_udf("text").alias("signed")
    )
    return signatures.select("doc_id", *ROW_KEY, "load", "signed.*")


def _tiles(groups: DataFrame, block_bytes: int) -> DataFrame:
    """Assign the ``bag`` rows of each ``group`` to tiles so that each ``probe`` shares a tile with every other member.

    Probes and non-probes are hashed into separate blocks. A tile pairs a probe block with one later block.
    """

    def count_blocks(condition: Column) -> Column:
        required_blocks = F.ceil(
            F.sum(F.when(condition, F.col("load")).otherwise(0)) / block_bytes
        )
        return F.least(required_blocks, F.count_if(condition))

    is_probe, probe_blocks, other_blocks, block_id = map(
        F.col, ("probe", "probing", "passive", "own")
    )
    block_counts = groups.groupBy("group").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("passive"),
    )
    bag_hash = F.xxhash64("bag")
    assigned = spread_lookup(groups, block_counts, ["group"], ["bag"]).withColumn(
        "own",
        F.when(is_probe, F.pmod(bag_hash, probe_blocks)).otherwise(
            probe_blocks + F.pmod(bag_hash, other_blocks)
        ),
    )
    partner_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1,
    )
    paired = assigned.withColumn(
        "partner", F.explode(F.array_remove(partner_blocks, block_id))
    )
    return paired.select(
        "bag",
        F.xxhash64(
            "group", F.least(block_id, "partner"), F.greatest(block_id, "partner")
        ).alias("tile"),
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric, reflexive adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _find_verified_edges(
    groups: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect each probe to every similar member of its group."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("bag")
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        labels = _label_components(compute_pairwise_jaccard(bags) >= config.threshold)
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table(
            {"a": tile["bag"].take(labels[non_roots]), "b": tile["bag"].take(non_roots)}
        )

    tiles = _tiles(groups, config.block_bytes).join(texts, "bag")
    return tiles.groupBy("tile").applyInArrow(verify_tile, "a binary, b binary")


def _attach_class(
    rows: DataFrame, classes: DataFrame, node_col: str, name: str
) -> DataFrame:
    """Add the connected component of ``node_col`` as column ``name``. An isolated node is its own component."""
    joined = skew_safe_lookup(
        rows, classes.toDF(node_col, "component"), [node_col], "left"
    )
    return joined.withColumn(name, F.coalesce("component", node_col)).drop("component")


def _attach_pivots(members: DataFrame, stage: Stage) -> DataFrame:
    """Add each bucket's ``pivot``: the member with the largest total bucket size across all its buckets.

    This selects the original among edited copies, or the most generic page of a template, which matches the most other
    members. It is also the pivot of most of its buckets, so a member that shares several needs only one comparison.
    """
    members = stage(
        members.withColumn("company", F.sum("members").over(Window.partitionBy("bag")))
    )
    pivots = members.groupBy("band").agg(
        F.max(F.struct("company", "bag"))["bag"].alias("pivot")
    )
    return skew_safe_join(members.drop("company"), stage(pivots), ["band"], ["bag"])


def _find_multi_class_groups(labeled_members: DataFrame, stage: Stage) -> DataFrame:
    """Keep groups that span several classes. Members outside the largest class are probes, totaling ``probe_load``."""
    class_loads = labeled_members.groupBy("group", "class").agg(
        F.sum("load").alias("share")
    )
    groups = class_loads.groupBy("group").agg(
        (F.sum("share") - F.max("share")).alias("probe_load"),
        F.max(F.struct("share", "class"))["class"].alias("top"),
    )
    multi_class = skew_safe_join(
        labeled_members, stage(groups.where("probe_load > 0")), ["group"], ["bag"]
    )
    return multi_class.withColumn("probe", F.col("class") != F.col("top")).drop("top")


def _find_unresolved_members(
    members: DataFrame,
    classes: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
    stage: Stage,
) -> DataFrame:
    """Materialize the members of each ``group`` for which a new edge could still merge two classes.

    Tiling is linear as long as a group's probes fit in one block. Larger groups are pruned by the prefix filter first.
    """
    labeled_members = stage(_attach_class(members, classes, "bag", "class"))
    multi_class = stage(_find_multi_class_groups(labeled_members, stage))
    is_oversized = F.col("probe_load") > config.block_bytes
    oversized = multi_class.where(is_oversized).select(labeled_members.columns)
    if oversized.isEmpty():
        return multi_class
    oversized_texts = oversized.select("bag", "class").distinct().join(texts, "bag")
    candidates = find_candidate_bags(
        oversized_texts, config.shingle_words, config.threshold, stage
    )
    pruned = _find_multi_class_groups(
        stage(oversized.join(candidates, "bag", "left_semi")), stage
    )
    return stage(multi_class.where(~is_oversized).unionByName(pruned))


def _cluster_documents(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Materialize one row per distinct id and text, with its number of ``copies`` and its near-duplicate class."""
    with staging(docs.sparkSession) as stage:
        signatures = stage(_compute_signatures(docs, config))
        any_row = F.first(F.struct(*ROW_KEY, "bands")).alias("row")
        bags = stage(
            signatures.groupBy("bag")
            .agg(F.max("load").alias("load"), any_row)
            .select("bag", "load", "row.*")
        )

        bag_bands = bags.select("bag", "load", F.explode("bands").alias("band"))
        shared_bands = stage(
            bag_bands.groupBy("band")
            .agg(F.count("*").alias("members"))
            .where("members > 1")
        )
        members = stage(
            _attach_pivots(
                skew_safe_join(bag_bands, shared_bands, ["band"], ["bag"]), stage
            )
        )
        candidate_keys = stage(
            bags.select("bag", *ROW_KEY).join(
                members.select("bag").distinct(), "bag", "left_semi"
            )
        )
        texts = docs.select(*row_key(docs), "text").join(
            broadcast_if_small(candidate_keys), ROW_KEY
        )
        texts = stage(texts.select("bag", "text").distinct())

        is_pivot = F.col("bag") == F.col("pivot")
        pivot_groups = members.select(
            F.col("pivot").alias("group"), "bag", "load", is_pivot.alias("probe")
        ).distinct()
        initial_classes = stage(
            connected_components(
                _find_verified_edges(stage(pivot_groups), texts, config)
            )
        )

        non_pivots = members.where(~is_pivot & (F.col("members") > 2)).select(
            F.col("band").alias("group"), "bag", "load"
        )
        merge_edges = _find_verified_edges(
            _find_unresolved_members(non_pivots, initial_classes, texts, config, stage),
            texts,
            config,
        )
        for endpoint in ("a", "b"):
            merge_edges = _attach_class(
                merge_edges, initial_classes, endpoint, endpoint
            )
        merged_classes = connected_components(merge_edges)

        rows = signatures.groupBy("doc_id", *ROW_KEY, "bag").agg(
            F.count("*").alias("copies")
        )
        rows = stage(
            _attach_class(
                _attach_class(rows, initial_classes, "bag", "class"),
                merged_classes,
                "class",
                "class",
            )
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("anonymous"), *ROW_KEY)
        class_stats = rows.groupBy("class").agg(
            F.min("doc_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min(sort_key).alias("senior"),
        )
        enriched = spread_lookup(rows, class_stats, ["class"], ROW_KEY)
        enriched = enriched.withColumn("is_representative", sort_key == F.col("senior"))
        return keep(enriched.drop("bag", "class", "senior"), "near-duplicates")


def find_near_duplicate_classes(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its class), ``class_size`` and ``is_representative``.

    Word comparison ignores ASCII case and punctuation. A text shorter than one shingle matches only texts with the same
    words, and a text with no words matches only identical text; null is treated as empty. The representative is the row
    with the smallest id, nulls last, with ties broken by a hash of the text. Duplicate rows get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    rows = _cluster_documents(docs, config).drop("doc_id", "copies")
    return docs.select("doc_id", *row_key(docs)).join(rows, ROW_KEY).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep only the representative row of each class, with all its columns. Exact duplicates are reduced to one row."""
    rows = _cluster_documents(docs, config)
    unique_docs = filter_by_row_key(
        docs, rows.where("NOT is_representative OR copies > 1"), "left_anti"
    )
    duplicated = rows.where("is_representative AND copies > 1")
    if duplicated.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_row_key(docs, duplicated, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
