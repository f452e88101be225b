"""Bloom filtering to avoid shuffling wide rows when only some keys need a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import named_expressions, quote

# This many keys per eight-word block gives a false positive rate of about 1%.
_KEYS_PER_BLOCK = 48
_BIT_MASK_EXPRS = {
    f"_word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
    for i in range(8)
}
MAX_BLOCKS = 1 << 20


class BloomFilter:
    """A Bloom filter that splits a DataFrame by key membership without shuffling it.

    The columns of ``keys_df`` form the key, and null is a valid key value. ``keys_df`` is read more
    than once and should have few rows per key. Filtered DataFrames must have the same key types.

    The filter is broadcast, and its bit array is capped at 64 MB. Above 50 million keys the false
    positive rate increases, which affects performance but not correctness.
    """

    def __init__(self, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS):
        n_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, max_blocks)
        self._hash = F.expr(f"xxhash64({', '.join(map(quote, keys_df.columns))})")
        self._block = f"pmod(xxhash64(_hash), {n_blocks})"
        self._blocks = (
            keys_df.select(self._hash.alias("_hash"))
            .repartition(F.expr(self._block))
            .groupBy(*named_expressions(_block=self._block))
            .agg(
                *named_expressions(
                    **{
                        word: f"bit_or({mask})"
                        for word, mask in _BIT_MASK_EXPRS.items()
                    }
                )
            )
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key may be in the filter, including false positives."""
        return self._sift(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``candidates``: rows whose key is definitely absent."""
        return self._sift(df, "anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = (
            f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
        )
        might_contain = F.expr(" AND ".join([f"{self._block} = _block", *bit_checks]))
        hashed = df.withColumn("_hash", self._hash)
        return hashed.join(F.broadcast(self._blocks), might_contain, how).drop("_hash")


def bloom_semi_join(df: DataFrame, listed: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``listed``, shuffling very few full rows.

    The first Bloom filter's false positives are found using only the key columns. A second filter
    is built from those keys, and only rows that pass both filters need an exact join.
    """
    keys = listed.columns
    candidates = BloomFilter(listed).candidates(df)
    false_positive_filter = BloomFilter(
        candidates.select(*keys).distinct().join(listed, keys, "anti")
    )
    return false_positive_filter.others(candidates).unionByName(
        false_positive_filter.candidates(candidates).join(listed, keys, "semi")
    )
