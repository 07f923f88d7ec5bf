"""Query entry points that run the corpus operators with production settings, given a session and a data directory."""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.llm import (
    chat,
    decontamination,
    language_id,
    mixing,
    near_dedup,
    quality,
    simhash,
    token_shards,
)
from marketscope.llm.line_dedup import LineIndex
from marketscope.llm.tables import read_table
from marketscope.sources.scratch import new_scratch_path, staging

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# Reference implementations in plain DuckDB SQL, used by the tests to validate query results.
_SQL_DIR = resources.files(__package__) / "sql"
DEDUPLICATED_LINES_SQL = (_SQL_DIR / "deduplicated_lines.sql").read_text(
    encoding="utf-8"
)
BENCHMARK_OVERLAP_SQL = (_SQL_DIR / "benchmark_overlap.sql").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = language_id.train_language_model(docs.where("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, and return per-document line counts and a hash of the remainder."""
    docs = read_table(spark, data_dir, "documents")
    index = LineIndex(
        spark,
        new_scratch_path(spark, "line-index"),
        shards=64 + docs.count() // 1_000_000,
    )
    index.insert(docs)
    return index.dedup(docs).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return near_dedup.find_near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    return simhash.find_simhash_components(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and return each document's probability of being good and a ``keep`` flag."""
    return quality.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def tokenize_and_verify(
    docs: DataFrame,
    output_dir: str,
    tokenizer_dir: str | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Write token shards, then read them back and return each document's offset, token count and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_shards.write_token_shards(
        docs, output_dir, tokenizer_path, END_OF_DOCUMENT, by_position=by_position
    )
    tokens_df = token_shards.read_token_shards(docs.sparkSession, output_dir)
    return tokens_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def tokenize_mix(
    mix_df: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_and_verify`` on a data mix in reading order, and include each row's ``position`` in that order."""
    with staging(mix_df.sparkSession) as stage:
        ordered_df = stage(mixing.reading_order(mix_df, MIX_CONFIG.seed))
        checksums_df = tokenize_and_verify(
            ordered_df, output_dir, tokenizer_dir, by_position=True
        )
    joined_df = checksums_df.join(
        token_shards.read_positions(mix_df.sparkSession, output_dir), "position"
    )
    return joined_df.select("doc_id", "start", "n_tokens", "ids_crc32", "position")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and return each document's location, as read back from the binary shards."""
    return tokenize_and_verify(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "token-shards"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the repairs applied to make its role sequence valid."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlap_df = decontamination.contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when sources are weighted 5, 2 and 1 in turn."""
    return mixing.compute_mix_allocations(
        read_table(spark, data_dir, "documents"),
        MIX_CONFIG._replace(whole_documents=False),
    )
