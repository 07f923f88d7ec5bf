"""Mix sources to target weights using weighted fair queueing, implemented with built-in Spark functions.

Each source is a queue of documents that is reshuffled every epoch. A document's *virtual finish time* is
(cumulative words of its source) / (the source's target). Ordering by finish time interleaves the sources so that the
target proportions hold throughout the mix, not just overall. The mix is truncated at the word budget.

All running totals are range-partitioned, so neither a dominant source nor a very large number of sources ends up in a
single task.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.llm.ordering import with_running_total
from marketscope.llm.tables import ROW_KEY, Stage, skew_safe_join, keep, row_key
from marketscope.operators.joins import spread_lookup
from marketscope.sources.scratch import staging

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = [*ROW_KEY, "source"]


class MixConfig(NamedTuple):
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. ``budget`` is a multiple of the total word count. No
    source is read more than ``max_epochs`` times; any shortfall is redistributed among the other sources by weight.

    The budget usually runs out partway through a document in each source. With ``whole_documents``, that document is
    excluded unless it fits, so a source can miss its target by one document. Otherwise it is truncated at the cutoff.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    whole_documents: bool = True


def _word_count() -> Column:
    return (
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )


def _shuffle_key(seed: int) -> Column:
    """Return the deterministic sort key that shuffles a source's documents within each ``epoch``."""
    return F.xxhash64(F.lit(seed), "epoch", *ROW_KEY)


def _attach_documents(schedule: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each schedule entry to one full row with the same id, text and source, as the ``document`` struct.

    The join keys are plain non-null columns, so the join reuses the partitioning from ``dropDuplicates`` and the texts
    are not shuffled again.
    """
    join_keys = [*ROW_KEY, "origin"]
    source_key = F.to_json(F.struct("source")).alias("origin")
    unique_docs = docs.select(
        *row_key(docs), source_key, F.struct(docs["*"]).alias("document")
    ).dropDuplicates(join_keys)
    return unique_docs.join(schedule.select("*", source_key), join_keys)


def _assign_weights(
    sources: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    stage: Stage,
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_lookup = F.from_json(
            F.lit(json.dumps(named_weights)), "map<string, double>"
        )[F.col("source")]
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(weight_lookup)
        return sources.withColumn("weight", weight).fillna(0.0, "weight")
    ranked = with_running_total(
        sources, F.lit(1), [F.asc_nulls_last("source")], "place", stage
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return stage(
        ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("place")
    )


def _compute_word_targets(
    sources: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's ``target`` word count and the total word budget.

    Uses water-filling: the words per unit of weight are increased until no additional source is exhausted, which takes
    a few small aggregations.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(config.max_epochs)
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, previous_count = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        exhausted_count, exhausted_words, remaining_weight = sources.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if exhausted_count <= previous_count or not remaining_weight:
            return (
                sources.select(
                    "source",
                    "source_size",
                    F.least(capacity, weight * words_per_weight).alias("target"),
                ),
                budget,
            )
        words_per_weight = (budget - (exhausted_words or 0)) / remaining_weight
        previous_count = exhausted_count


def _build_schedule(
    docs: DataFrame, config: MixConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the documents keyed by ``row``, and one schedule entry per use with its cumulative words as ``end``."""
    weights = list(
        config.weights.values()
        if isinstance(config.weights, Mapping)
        else config.weights
    )
    if not weights or min(weights) < 0 or config.budget < 0 or config.max_epochs < 1:
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and at least one epoch"
        )
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = stage(
        docs.select("doc_id", *row_key(docs), "source", _word_count(), row_id)
    )
    sources = stage(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets, budget = _compute_word_targets(
        _assign_weights(sources, config.weights, stage), config
    )
    rows = stage(spread_lookup(doc_sizes, targets, ["source"], ["row"]))

    epochs = F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1))).alias(
        "epoch"
    )
    queued = rows.where("size > 0 AND target > 0").select(
        "row", "doc_id", *_DOCUMENT_KEY, "size", "target", epochs
    )
    # Only rows with the same id, text and source tie on ``draw``, so breaking ties by ``row`` has no observable effect.
    queued = queued.withColumn("draw", _shuffle_key(config.seed))
    served = with_running_total(
        queued, F.col("size"), ["epoch", "draw", "row"], "served", stage, by=["source"]
    )
    if not config.whole_documents:
        # The target comes from a floating-point division and may fall just below the intended integer.
        capped_total = F.least("served", F.floor(F.col("target") * (1 + 1e-15)))
        served = served.withColumns(
            {
                "size": F.col("size") - F.col("served") + capped_total,
                "served": capped_total,
            }
        )
        served = served.where("size > 0")
    finish_times = stage(
        served.withColumn("finish", F.col("served") / F.col("target")).drop(
            "draw", "target"
        )
    )
    interleaved = with_running_total(
        finish_times, F.col("size"), ["finish", "source", "served"], "end", stage
    )
    return rows, interleaved.where(F.col("end") <= budget)


def build_mix_schedule(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix's read schedule: ``doc_id``, ``source``, ``epoch``, ``size`` and the word offset ``start``."""
    with staging(docs.sparkSession) as stage:
        schedule = _build_schedule(docs, config, stage)[1]
        start = (F.col("end") - F.col("size")).alias("start")
        return keep(
            schedule.select("doc_id", "source", "epoch", "size", start), "mix-schedule"
        )


def compute_mix_allocations(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``source`` and ``repeats``.

    Sizes are counts of words delimited by ASCII whitespace. Each source ends within one document of its target with
    ``whole_documents``, and within one word otherwise; a truncated use still counts toward ``repeats``. A null or empty
    text has size 0 and is never selected. Null is a valid source, duplicate rows are separate documents, other columns
    are ignored, and empty input produces empty output. The mix is deterministic per seed, regardless of partitioning.
    """
    with staging(docs.sparkSession) as stage:
        rows, schedule = _build_schedule(docs, config, stage)
        usage = schedule.groupBy("row").agg(
            F.count("*").alias("repeats"), F.sum("size").alias("taken")
        )
        allocations = rows.join(usage, "row", "left").fillna(0, ["repeats", "taken"])
        return keep(
            allocations.select(
                "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
            ),
            "mix",
        )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows selected by ``compute_mix_allocations``, with all their columns, once per use.

    Rows with the same id, text and source are represented by one of them. Texts are never truncated, so
    ``whole_documents`` must be set; ``build_mix_schedule`` reports how much of each document to read for any mix.
    """
    if not config.whole_documents:
        raise ValueError("rows can only be returned for a mix of whole documents")
    with staging(docs.sparkSession) as stage:
        schedule = keep(
            _build_schedule(docs, config, stage)[1].select(_DOCUMENT_KEY), "mix-uses"
        )
    return _attach_documents(schedule, docs).select("document.*")


def reading_order(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``text``, ``source`` and the zero-based fair-queue ``position`` of each row of a stored mix.

    Tables are unordered, so the queues are rebuilt from the rows: the n-th copy of a document is assigned to its
    source's n-th epoch, and each source is weighted by its word count in the mix. Given the mix's ``seed``, each source
    is read in the same order as in ``build_mix_schedule``. A null or empty text takes no virtual time but still gets a
    position. Null is a valid source, ties are broken by source, other columns are ignored, and empty input produces
    empty output.
    """
    mixed = mixed.select("doc_id", "text", "source")
    queue_order = ["epoch", "draw", *ROW_KEY]
    with staging(mixed.sparkSession) as stage:
        doc_counts = stage(
            mixed.select(*row_key(mixed), "source", _word_count())
            .groupBy(*_DOCUMENT_KEY, "size")
            .count()
        )
        weights = stage(
            doc_counts.groupBy(F.struct("source").alias("queue")).agg(
                F.expr("sum(size * count) AS weight")
            )
        )
        weighted = skew_safe_join(
            doc_counts.withColumn("queue", F.struct("source")),
            weights,
            ["queue"],
            ROW_KEY,
        )
        epochs = F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias(
            "epoch"
        )
        queued = weighted.select(*_DOCUMENT_KEY, "size", "weight", epochs).withColumn(
            "draw", _shuffle_key(seed)
        )
        served = with_running_total(
            queued, F.col("size"), queue_order, "served", stage, by=["source"]
        )
        finish_times = stage(
            served.withColumn(
                "finish", F.col("served") / F.greatest("weight", F.lit(1))
            )
        )
        interleaved = with_running_total(
            finish_times, F.lit(1), ["finish", "source", *queue_order], "rank", stage
        )
        positions = keep(
            interleaved.select(*_DOCUMENT_KEY, (F.col("rank") - 1).alias("position")),
            "reading-order",
        )
    return _attach_documents(positions, mixed).select("position", "document.*")
