"""Semi and anti joins that use a Bloom filter to avoid shuffling rows that cannot match.

The join keys are aggregated into a blocked Bloom filter of at most ``SLOTS`` 64-bit words, which is broadcast.
Only rows that pass the filter reach the exact join. With too many keys, the false positive rate rises and the plan
approaches a plain shuffle join; the results are unaffected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)

SLOTS = 1 << 20


def _bloom_slot(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(SLOTS - 1)


def _bloom_mask(key_hash: Column) -> Column:
    # A shift uses only the lowest six bits of the shift amount, so no masking is needed.
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(key_hash, shift).cast("int"),
        )
        for shift in (58, 52)
    )
    return first_bit.bitwiseOR(second_bit)


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter over 64-bit hashes, with no false negatives and few false positives."""

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column) -> "Sieve":
        return cls(
            df.groupBy(_bloom_slot(key_hash).alias("sieve_slot")).agg(
                bit_or(_bloom_mask(key_hash)).alias("sieve_bits")
            )
        )

    def passed(self, df: DataFrame, key_hash: Column) -> DataFrame:
        return self._sift(df, key_hash, "left_semi")

    def stopped(self, df: DataFrame, key_hash: Column) -> DataFrame:
        return self._sift(df, key_hash, "left_anti")

    def _sift(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        missing_bits = _bloom_mask(key_hash).bitwiseAND(
            bitwise_not(self.words["sieve_bits"])
        )
        return df.join(
            broadcast(self.words),
            (_bloom_slot(key_hash) == self.words["sieve_slot"]) & (missing_bits == 0),
            how,
        )


def semi_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``keys_df``, which is scanned twice. Nulls never match."""
    lookup_df = keys_df.toDF("listed_key")
    candidates_df = Sieve.of(lookup_df, xxhash64("listed_key")).passed(
        df, xxhash64(key)
    )
    return candidates_df.join(lookup_df, key == lookup_df["listed_key"], "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_keys`` excludes. Scans ``df`` twice to avoid shuffling all of it."""
    lookup_df = keys_df.toDF("listed_key")
    bloom_filter = Sieve.of(lookup_df, xxhash64("listed_key"))
    false_positives_df = bloom_filter.passed(df, xxhash64(key)).join(
        lookup_df, key == lookup_df["listed_key"], "left_anti"
    )
    return bloom_filter.stopped(df, xxhash64(key)).union(false_positives_df)
