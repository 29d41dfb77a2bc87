"""Frequent itemset mining over a small number of columns."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.scratch import materialize


def frequent_itemsets(
    df: DataFrame, columns: Sequence[str], min_support: Fraction, min_count: int = 2
) -> DataFrame:
    """Return all frequent sets of two or more `column=value` items, with support and lift.

    Identical rows are pre-aggregated and infrequent values are masked. Each remaining distinct row
    is exploded into at most 2 ** len(columns) subsets, which are partially aggregated before the
    shuffle. Unlike FP-growth, no single task receives all the rows containing a common item.
    """
    counts_df = materialize(df.groupBy(*columns).agg(F.count("*").alias("cases")))
    total = counts_df.agg(F.sum("cases")).first()[0] or 0
    is_frequent = F.col("cases") >= max(min_count, math.ceil(total * min_support))
    sum_cases = F.sum("cases").alias("cases")
    # Safe to collect: each column has at most 1 / min_support frequent values.
    frequent_items = (
        counts_df.unpivot("cases", list(columns), "column", "value")
        .filter("value IS NOT NULL")
        .groupBy("column", "value")
        .agg(sum_cases)
        .filter(is_frequent)
        .collect()
    )

    item_indices, labels, item_supports = {}, [], []
    for name in columns:
        support_map = {
            row.value: row.cases / total for row in frequent_items if row.column == name
        }
        values = F.lit(list(support_map)).cast("array<string>")
        value_supports = F.lit(list(support_map.values())).cast("array<double>")
        item_indices[name] = (
            F.zeroifnull(F.array_position(values, F.col(name))) - 1
        ).cast("int")
        labels.append(F.concat(F.lit(f"{name}="), F.get(values, name)))
        item_supports.append(F.coalesce(F.get(value_supports, name), F.lit(1.0)))

    subsets_df = counts_df.withColumns(item_indices).groupBy(*columns).agg(sum_cases)
    for name in columns:
        item_or_absent = F.array_distinct(F.array(name, F.lit(-1)))
        subsets_df = subsets_df.withColumn(name, F.explode(item_or_absent))
    support = F.col("cases") / total
    return (
        subsets_df.groupBy(*columns)
        .agg(sum_cases)
        .filter(is_frequent)
        .select(
            F.sort_array(F.array_compact(F.array(*labels))).alias("items"),
            "cases",
            support.alias("support"),
            (support / math.prod(item_supports)).alias("lift"),
            sum((F.col(name) >= 0).cast("int") for name in columns).alias("size"),
        )
        .filter("size >= 2")
        .drop("size")
    )
