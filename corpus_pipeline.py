"""Build token shards from raw documents: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes a session, the output of the previous stage, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages but the last return rows of ``documents`` with the input schema unchanged. Null, empty
and duplicate input is handled as documented by each stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketscope.llm import decontamination, mixing, near_dedup, quality, queries
from marketscope.llm.tables import corpus_scope, keep, read_table
from marketscope.session import get_session
from marketscope.sources.scratch import new_scratch_path, staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier. Nothing is dropped unless both label classes exist."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document may appear up to three times with the same id."""
    return mixing.mix_documents(docs, queries.MIX_CONFIG)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token shards (to shared scratch by default) and return each row's location, length and checksum.

    Shards are written in fair-queuing order, so any contiguous range preserves the mix proportions and repeats of a
    document are one epoch apart.
    """
    return queries.tokenize_mix(docs, output or new_scratch_path(spark, "token-shards"))


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory, writing the shards to ``output`` if given.

    Each stage's output is materialized as Parquet in shared scratch storage, so losing an executor recomputes at most
    part of one stage. Only the shards and the returned manifest are retained after the run.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (final_stage_name, final_stage) = PIPELINE_STAGES
    with staging(spark) as materialize:
        with corpus_scope(spark):
            for _, transform in transform_stages:
                docs = materialize(transform(spark, docs, sf_dir))
            manifest = materialize(final_stage(spark, docs, sf_dir, output))
        return keep(manifest, final_stage_name)


def main() -> None:
    """Run the pipeline from the command line and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token shards")
    args = parser.parse_args()
    manifest = run(get_session("corpus pipeline"), args.corpus, args.output)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
