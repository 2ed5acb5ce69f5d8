"""Bloom filter for prefiltering a large table by key without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimloom.session import checkpoint

# Maximum number of rows in the bitmap table (two longs each), regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


class Sieve:
    """A single-hash Bloom filter over the rows of ``keys_df``. Its fixed size means it can always be broadcast.

    There are no false negatives. The false positive rate grows with the number of keys, to about one in
    seventy for a million keys. Callers that need exact matches must verify the candidate rows separately.
    """

    def __init__(self, keys_df: DataFrame, words: int = BLOOM_FILTER_WORDS):
        key_hash = F.xxhash64(
            *(F.col(name).cast(dtype) for name, dtype in keys_df.dtypes)
        )
        self._word = F.pmod(F.shiftright(key_hash, 6), F.lit(words)).alias("word")
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        first_key = F.col(keys_df.columns[0])
        key_range = Observation()
        bitmap_df = keys_df.groupBy(self._word).agg(
            F.bit_or(self._bit).alias("bits"),
            F.min(first_key).alias("low"),
            F.max(first_key).alias("high"),
        )
        self._bitmap = checkpoint(
            bitmap_df.observe(key_range, F.min("low"), F.max("high")).select(
                "word", "bits"
            )
        )
        self._in_span = first_key.isNull() | first_key.between(
            key_range.get["min(low)"], key_range.get["max(high)"]
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Return each row as a ``row`` struct, with a ``caught`` flag that is true for possible matches."""
        probe_df = df.select(
            F.struct("*").alias("row"), self._word, self._bit.alias("bit")
        )
        joined_df = probe_df.join(F.broadcast(self._bitmap), "word", "left")
        return joined_df.select("row", F.expr("(ifnull(bits, 0) & bit) <> 0 AS caught"))

    def caught(self, df: DataFrame) -> DataFrame:
        """Return rows that may match a key. A range filter on the first key column enables Parquet data skipping."""
        return self.mark(df.filter(self._in_span)).filter("caught").select("row.*")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split all rows into possible matches and definite non-matches."""
        flagged_df = self.mark(df)
        return flagged_df.filter("caught").select("row.*"), flagged_df.filter(
            "NOT caught"
        ).select("row.*")
