"""Find shingle bags that may be similar to a bag in another class, with no false negatives and no pair generation.

Implements the prefix and positional filters of Xiao, Wang, Lin and Yu (WWW 2008), applied per shingle. Each bag's
shingles are ordered by ascending document frequency. The overlap of two bags is bounded by the number of shingles
remaining in either one at their first shared shingle. Pages that share only a template have too few shingles
remaining at that point, so they are pruned in time linear in their word count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.bag_minhash import bags_to_sets, build_shingle_bags
from marketscope.llm.tables import Stage, skew_safe_join


def _build_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``bag`` with its ``class``, its set of ``shingles``, the set ``size`` and a surrogate ``id``."""

    @F.arrow_udf("array<bigint>")
    def shingle_udf(batch: pa.Array) -> pa.Array:
        bags = build_shingle_bags(batch, shingle_words)
        offsets = np.cumsum([0, *map(len, bags)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, bags_to_sets(bags)[1].view(np.int64))

    sets_df = texts_df.select("bag", "class", shingle_udf("text").alias("shingles"))
    return sets_df.withColumns(
        {"size": F.size("shingles").cast("long"), "id": F.monotonically_increasing_id()}
    )


def _extract_prefixes(sets_df: DataFrame, threshold: float, stage: Stage) -> DataFrame:
    """Return each bag's prefix: the shingles that could be the first one it shares with a similar bag.

    ``left`` is the number of shingles remaining at that position, including the current one.
    """
    exploded_df = sets_df.select("id", "size", F.explode("shingles").alias("shingle"))
    # Shingles unique to one bag can be dropped: they never match, and they sort before all shared shingles.
    shared_df = stage(
        exploded_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    window = Window.partitionBy("id").orderBy(F.desc("holders"), F.desc("shingle"))
    ranked_df = skew_safe_join(exploded_df, shared_df, ["shingle"], ["id"]).withColumn(
        "left", F.row_number().over(window)
    )
    return ranked_df.where(F.col("left") / F.col("size") >= threshold).select(
        "id", "size", "shingle", "left"
    )


def find_candidate_bags(
    texts_df: DataFrame, shingle_words: int, threshold: float, stage: Stage
) -> DataFrame:
    """Return each ``bag`` whose similarity to a bag in another class may reach the threshold.

    Expects the columns ``bag``, ``class`` and ``text``. The result includes both bags of every qualifying pair and
    may include false positives. Bags that share a shingle are only aggregated, never paired, so a shingle can safely
    occur in every bag. Empty input gives empty output.
    """
    sets_df = stage(_build_shingle_sets(texts_df, shingle_words))
    prefixes_df = stage(_extract_prefixes(sets_df, threshold, stage))

    # For a given overlap, the smallest bag containing the shingle gives an upper bound on Jaccard similarity.
    min_sizes_df = stage(
        prefixes_df.groupBy("shingle").agg(F.min("size").alias("partner"))
    )
    max_similarity = F.col("left") / (F.col("size") + F.col("partner") - F.col("left"))
    candidates_df = skew_safe_join(
        prefixes_df, min_sizes_df, ["shingle"], ["id"]
    ).where(max_similarity >= threshold)
    candidates_df = stage(
        candidates_df.select("id", "shingle").join(
            sets_df.select("id", "bag", "class"), "id"
        )
    )

    class_flags_df = candidates_df.groupBy("shingle").agg(
        (F.min("class") != F.max("class")).alias("several")
    )
    cross_class_df = stage(class_flags_df.where("several").select("shingle"))
    return (
        skew_safe_join(candidates_df, cross_class_df, ["shingle"], ["id"])
        .select("bag")
        .distinct()
    )
