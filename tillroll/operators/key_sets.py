"""Filter a large table against a large key set without shuffling most non-matching rows.

A broadcast Bloom filter selects candidate rows for an exact join or aggregation. The filter size
is capped. Beyond the cap, more keys raise the false positive rate but do not affect results.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.relational import union_by_name
from tillroll.scratch import materialize, release

# Each key sets one bit in every word of its block, giving a false positive rate of about 1%.
_WORDS = [f"filter_word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 48
# Caps the broadcast size at about 50 MB.
_MOST_BLOCKS = 2**19


class KeySet:
    """A key set backed by a Bloom filter, matched against other tables by column name.

    Both ``keys`` and the probed tables are read more than once, so they should be materialized.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        num_blocks = min(
            max(math.ceil(keys.count() / _KEYS_PER_BLOCK), 1), _MOST_BLOCKS
        )
        self._hash = F.xxhash64(*keys.columns).alias("filter_hash")
        self._block = F.pmod(F.xxhash64("filter_hash"), F.lit(num_blocks)).alias(
            "filter_block"
        )
        words = (
            F.expr(f"bit_or({_bit_mask_sql(word)})").alias(word) for word in _WORDS
        )
        self._filter = materialize(
            keys.select(self._hash).groupBy(self._block).agg(*words), "keys"
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Null matches null."""
        if rows.select(*self.keys.columns).dtypes != self.keys.dtypes:
            # Skip the filter: equal values of different types may hash differently.
            return rows, rows.limit(0)
        all_bits_set = " AND ".join(
            f"({word} & {_bit_mask_sql(word)}) != 0" for word in _WORDS
        )
        may_match = F.expr(f"coalesce({all_bits_set}, false)")
        hashed = rows.select("*", self._hash).select("*", self._block)
        probed = hashed.join(F.broadcast(self._filter), "filter_block", "left")
        return probed.filter(may_match).select(rows.columns), probed.filter(
            ~may_match
        ).select(rows.columns)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key (left semi join)."""
        return self.split(rows)[0].join(self.keys, self.keys.columns, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match no key (left anti join)."""
        candidates, unmatched = self.split(rows)
        return union_by_name(
            [unmatched, candidates.join(self.keys, self.keys.columns, "left_anti")]
        )

    def release(self) -> None:
        """Release the materialized Bloom filter. ``keys`` is not released."""
        release(self._filter)


def split_duplicate_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and known unique rows, shuffling only hashes."""
    hashed = rows.withColumn("row_hash", F.xxhash64(*rows.columns))
    duplicate_hashes = (
        hashed.groupBy("row_hash").count().filter(F.col("count") > 1).select("row_hash")
    )
    candidates, unique_rows = KeySet(materialize(duplicate_hashes, "repeats")).split(
        hashed
    )
    return candidates.drop("row_hash"), unique_rows.drop("row_hash")


def _bit_mask_sql(word: str) -> str:
    return f"shiftleft(1L, int(shiftright(filter_hash, {6 * _WORDS.index(word)}) & 63))"
