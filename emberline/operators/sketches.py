"""Mergeable probabilistic sketches that avoid full table scans."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.skew import broadcast_if_small
from emberline.sources.tables import Table


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find values that make up at least `support` of a string column's non-null rows, in one scan.

    There are no false negatives, and no value below half of `support` is reported. The sketch is
    sized so that its worst-case error is under a quarter of `support`, regardless of row order.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(32 / support)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k", F.col(name), F.lit(top_k), F.lit(max_tracked)
            ).alias("top"),
            F.count(name).alias("total_rows"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .selectExpr(
            "column_name",
            "inline(top) AS (frequent_value, estimated_rows)",
            "total_rows",
        )
        .filter(F.isnotnull("frequent_value"))
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * support))
    )


class KeyBloomFilter:
    """A blocked Bloom filter of keys, stored as a table with one row per 512-bit block.

    A key sets one bit in each of the eight words of one block (Putze, Sanders and Singler, 2007).
    Building is therefore an aggregation and probing an ordinary join, and the filter never has to
    fit on one machine. At 12 bits per key, the false positive rate is about 0.4%.
    """

    _WORDS = [f"word{i}" for i in range(8)]

    def __init__(self, table: Table, key: Sequence[str]):
        self.table = table
        self.key = key

    def build(self, df: DataFrame, bits_per_key: int = 12) -> None:
        """Build a filter from the keys in `df`, overwriting the stored one."""
        num_blocks = df.count() * bits_per_key // (64 * len(self._WORDS)) + 1
        word_aggs = (F.bit_or(mask).alias(word) for word, mask in self._bits().items())
        self.table.replace(
            self._placed(df, num_blocks).groupBy("block").agg(*word_aggs),
            blocks=num_blocks,
        )

    def probe(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a boolean column that is false only if the key is definitely not in the filter."""
        bit_checks = (
            F.zeroifnull(word).bitwiseAND(mask) != 0
            for word, mask in self._bits().items()
        )
        return (
            self._placed(df, self.table.version.notes["blocks"])
            .join(broadcast_if_small(self.table.read()), "block", "left")
            .select(*df.columns, reduce(and_, bit_checks).alias(output_column))
        )

    def _placed(self, df: DataFrame, num_blocks: int) -> DataFrame:
        key_hash = F.xxhash64(*(F.col(name).cast("string") for name in self.key))
        block = F.pmod(key_hash, F.lit(num_blocks))
        return df.withColumns({"block": block, "_bits": F.xxhash64(key_hash)})

    def _bits(self) -> dict[str, Column]:
        return {
            word: F.expr(f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))")
            for i, word in enumerate(self._WORDS)
        }
