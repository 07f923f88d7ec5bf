"""Deduplicate fetches across micro-batches with a bitmap of processed fetch ids.

A fetch can be redelivered at any time, so ids can never expire. They are sequential, however, so they pack densely into
64-bit words. The bitmap is a table committed together with each batch's results, so a batch that is replayed after a
failure skips all of its fetches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.sources.store import Store
from marketscope.streaming.runner import ChangeLog


def _word_index() -> Column:
    return F.shiftright("fetch_id", 6).alias("word")


def _bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(fetch_id & 63))")


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.bit_or("bits").alias("bits"))


class SeenFetchBitmap:
    """Bitmap of the fetch ids that one stream has processed, stored in the change log called ``name``."""

    def __init__(self, name: str) -> None:
        self.log = ChangeLog(name, _merge_bitmap_words)

    def bitmap(self, fetches: DataFrame) -> DataFrame:
        """Build the bitmap rows that mark ``fetches`` as seen once committed."""
        return _merge_bitmap_words(
            fetches.select(_word_index(), _bit_mask().alias("bits"))
        )

    def unseen(self, store: Store, fetches: DataFrame) -> DataFrame:
        """Return the fetches that no earlier batch has processed.

        ``fetches`` must be staged and deduplicated. Only the range of bitmap words covering their ids is read.
        """
        if not store.has(self.log.name):
            return fetches
        word_indexes = fetches.select(_word_index())
        in_range = F.col("word").between(
            *word_indexes.agg(F.min("word"), F.max("word")).first()
        )
        stored_words = _merge_bitmap_words(
            store.read(self.log.name)
            .where(in_range)
            .join(word_indexes, "word", "left_semi")
        )
        fetches_with_bits = (
            fetches.select("*", _word_index())
            .join(stored_words, "word", "left")
            .fillna(0, "bits")
        )
        return fetches_with_bits.where(
            _bit_mask().bitwiseAND(F.col("bits")) == 0
        ).select(fetches.columns)
