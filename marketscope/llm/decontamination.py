"""Find benchmark passages in a training corpus with a positional inverted index, using only built-in Spark functions.

The index is partitioned by document and sorted by term within each file. Building it requires no shuffle, and a
frequent term's postings are spread across all files. A phrase search starts from the rarest term: its positions, minus
its offset in the phrase, are the only candidate starts. The posting list of the second rarest term eliminates nearly
all candidates, and the posting lists of common terms are checked only for the remaining documents.

Posting lists are selected from the index with a Bloom filter of bounded size, so regardless of benchmark size, postings
of other terms are rarely shuffled. Joins on a term or phrase are broadcast if small and salted by document otherwise.

A term is the 64-bit hash of its word, so postings have a fixed width, can be radix sorted and are scanned without
decoding text. With ten billion distinct corpus words and a million benchmark words, the probability of a hash
collision is about 1 in 2,000.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.batches import SEPARATORS
from marketscope.llm.tables import (
    ROW_KEY,
    Stage,
    broadcast_if_small,
    skew_safe_join,
    keep,
    filter_by_row_key,
    row_key,
)
from marketscope.sources.scratch import staging

_MATCH_COLUMNS = [*ROW_KEY, "phrase", "start", "length"]
_POSTING_COLUMNS = [*ROW_KEY, "position", "term"]
# Maximum number of 64-bit blocks in a Bloom filter. With ten million terms, the false positive rate is about 5%.
_FILTER_BLOCKS = 1 << 20


def words(text: Column) -> Column:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z. Null gives an empty array."""
    normalized = F.translate(
        text,
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Return the ``term``, row key and zero-based ``position`` of every word. Materialize it for repeated searches."""
    keyed = docs.select(*row_key(docs), "text")
    tokens = keyed.select(
        *ROW_KEY, F.posexplode(words(F.col("text"))).alias("position", "word")
    )
    return tokens.select(
        F.xxhash64("word").alias("term"), *ROW_KEY, "position"
    ).sortWithinPartitions("term")


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item_id`` and ``words`` for each n-gram. A non-empty item shorter than ``ngram_size`` is one n-gram."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(
        F.size("words") > 0
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    exploded = items.withColumn("first", F.explode(start_positions))
    return exploded.select(
        "item_id", F.slice("words", "first", ngram_size).alias("words")
    )


def _get_posting_lists(
    index: DataFrame, query_terms: DataFrame, stage: Stage, slop: int = 0
) -> DataFrame:
    """Return the postings of ``query_terms``, plus a few Bloom filter false positives.

    With ``slop``, each posting is also emitted at the ``slop`` preceding positions.
    """
    block = F.col("term").bitwiseAND(_FILTER_BLOCKS - 1)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(term, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = stage(
        query_terms.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))
    )
    might_contain = (block == F.col("block")) & (F.col("bits").bitwiseAND(mask) == mask)
    postings = index.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    if not slop:
        return postings
    return postings.withColumn(
        "position", F.explode(F.sequence(F.col("position") - slop, "position"))
    )


def _build_search_plans(
    index: DataFrame, phrases: DataFrame, stage: Stage
) -> DataFrame:
    """Rank each phrase's terms, rarest first, as ``first``, ``second`` and ``rest``. Drop phrases with an unseen term."""
    terms = F.posexplode(F.transform("words", lambda word: F.xxhash64(word))).alias(
        "offset", "term"
    )
    phrase_terms = phrases.select("phrase", F.size("words").alias("length"), terms)
    frequencies = stage(
        _get_posting_lists(index, phrase_terms, stage)
        .groupBy("term")
        .agg(F.count("*").alias("frequency"))
    )
    terms_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "offset", "term"))
    ).alias("slots")
    ranked = (
        skew_safe_join(phrase_terms, frequencies, ["term"], ["phrase"])
        .groupBy("phrase", "length")
        .agg(terms_by_frequency)
    )
    return ranked.where(F.size("slots") == F.col("length")).select(
        "phrase",
        "length",
        F.get("slots", 0).alias("first"),
        F.coalesce(F.get("slots", 1), F.get("slots", 0)).alias("second"),
        F.slice("slots", 3, F.col("length")).alias("rest"),
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases`` (a unique ``phrase`` id and its ``words``) in a materialized inverted index.

    Returns the row key, ``phrase``, ``start`` and ``length``. With ``slop`` 0 this is an exact phrase match.
    Otherwise it is a proximity match: word i must occur between ``start + i`` and ``start + i + slop``, which tolerates
    insertions and small transpositions. Every matching start is returned, and it may be as low as ``-slop``.
    """
    with staging(index.sparkSession) as stage:
        plans = stage(_build_search_plans(index, phrases, stage))
        anchors = plans.select(
            "phrase", "length", "first.term", "first.offset", "second"
        )
        max_start = F.col("position") - F.col("offset")
        anchor_matches = skew_safe_join(
            _get_posting_lists(index, anchors, stage), anchors, ["term"], ROW_KEY
        ).select(
            *ROW_KEY,
            "phrase",
            "length",
            "second",
            F.explode(F.sequence(max_start - slop, max_start)).alias("start"),
        )
        expected_postings = anchor_matches.select(
            *_MATCH_COLUMNS,
            "second.term",
            (F.col("start") + F.col("second.offset")).alias("position"),
        )
        pair_matches = expected_postings.join(
            _get_posting_lists(index, plans.select("second.term"), stage, slop),
            _POSTING_COLUMNS,
            "left_semi",
        )
        candidates = stage(pair_matches.select(_MATCH_COLUMNS).distinct())

        remaining_terms = plans.select("phrase", F.inline("rest"))
        candidate_docs = broadcast_if_small(
            stage(candidates.select(ROW_KEY).distinct())
        )
        actual_postings = _get_posting_lists(
            index.join(candidate_docs, ROW_KEY, "left_semi"),
            remaining_terms,
            stage,
            slop,
        )
        required_postings = skew_safe_join(
            candidates, remaining_terms, ["phrase"], ROW_KEY
        )
        required_postings = required_postings.withColumn(
            "position", F.col("start") + F.col("offset")
        )
        return keep(
            candidates.join(
                required_postings.join(actual_postings, _POSTING_COLUMNS, "left_anti"),
                _MATCH_COLUMNS,
                "left_anti",
            ),
            "matches",
        )


def _merge_overlapping_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into ``spans``."""
    doc_window = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = occurrences.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True)).cast("int")
    )
    numbered = flagged.withColumn("span", F.sum("opens").over(doc_window))
    spans = numbered.groupBy(*ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _find_ngram_occurrences(
    index: DataFrame, benchmark: DataFrame, ngram_size: int, slop: int, stage: Stage
) -> list[DataFrame]:
    """Return the occurrences of each distinct n-gram and the mapping from n-grams to benchmark items."""
    ngrams = stage(build_benchmark_ngrams(benchmark, ngram_size))
    phrases = stage(
        ngrams.select("words")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    phrase_items = ngrams.join(phrases, "words").select("phrase", "item_id").distinct()
    return [find_phrases(index, phrases, slop), phrase_items]


def contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Report which words of each row are covered by an ``ngram_size``-word n-gram from a ``benchmark`` item.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched words from ``start`` to ``end`` (exclusive),
    and the sorted distinct ``item_ids`` as strings. Spans are widened by ``slop`` (see ``find_phrases``).
    Null text in either input has no words. An item with a null id still matches but is omitted from ``item_ids``.
    Duplicate rows each get the same result, empty input gives empty output, and other columns are ignored.
    """
    with staging(docs.sparkSession) as stage:
        index = stage(build_inverted_index(docs))
        matches, phrase_items = _find_ngram_occurrences(
            index, benchmark, ngram_size, slop, stage
        )
        word_counts = index.groupBy(ROW_KEY).agg(
            (F.max("position") + 1).alias("n_words")
        )
        spans = _merge_overlapping_spans(
            matches.select(
                *ROW_KEY,
                "start",
                (F.col("start") + F.col("length") + slop).alias("end"),
            )
        )
        item_ids = F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(
            "item_ids"
        )
        item_matches = skew_safe_join(
            matches.select(*ROW_KEY, "phrase").distinct(),
            stage(phrase_items),
            ["phrase"],
            ROW_KEY,
        )
        items_per_doc = item_matches.groupBy(ROW_KEY).agg(item_ids)
        doc_stats = keep(
            word_counts.join(spans, ROW_KEY, "left").join(
                items_per_doc, ROW_KEY, "left"
            ),
            "contamination",
        )

    def clip_span(span: Column) -> Column:
        return F.struct(
            F.greatest(span["start"], F.lit(0)).alias("start"),
            F.least(span["end"], "n_words").alias("end"),
        )

    docs_with_stats = docs.select("doc_id", *row_key(docs)).join(
        doc_stats, ROW_KEY, "left"
    )
    hit_count = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return docs_with_stats.withColumn(
        "spans", F.transform(F.coalesce("spans", F.array()), clip_span)
    ).select(
        "doc_id",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        hit_count.alias("n_hit"),
        "spans",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows in which ``contamination`` finds a match, preserving all columns."""
    with staging(docs.sparkSession) as stage:
        matches, _ = _find_ngram_occurrences(
            stage(build_inverted_index(docs)), benchmark, ngram_size, slop, stage
        )
        return filter_by_row_key(
            docs, keep(matches.select(ROW_KEY).distinct(), "contaminated"), "left_anti"
        )
