"""Declarative data quality checks that return failing rows and per-check failure counts."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.keys import all_not_null
from emberline.functions.text import quoted
from emberline.operators.skew import broadcast_if_small
from emberline.sources.scratch import create_local_df


class KeyViolation(ValueError):
    """Raised when a write is rejected because it contains a null or duplicate key."""


@dataclass(frozen=True)
class Check:
    """A constraint on one table column. Create with `not_null`, `unique` or `relationship`."""

    name: str
    relation: str
    column: str
    parent: str | None = None
    parent_column: str | None = None


def not_null(relation: str, column: str) -> Check:
    """Create a check that counts one failure per row where the column is null."""
    return Check("not_null", relation, column)


def unique(relation: str, column: str) -> Check:
    """Create a check that counts one failure per duplicated non-null value."""
    return Check("unique", relation, column)


def relationship(relation: str, column: str, parent: str, parent_column: str) -> Check:
    """Create a foreign key check that counts one failure per orphan row, ignoring nulls."""
    return Check("relationships", relation, column, parent, parent_column)


@dataclass(frozen=True)
class ValidationResult:
    """Failure counts for the checks that failed, keyed by check description."""

    failures: dict[str, int]

    @property
    def passed(self) -> bool:
        return not self.failures

    def require(self) -> None:
        """Raise `RuntimeError` if any check failed."""
        if self.failures:
            raise RuntimeError(f"Checks failed: {self.failures}")


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, naming that column in `column_name`."""
    null_cols = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return df.filter(~all_not_null(columns)).select(
        F.explode(null_cols).alias("column_name"), "*"
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `occurrences`. Nulls are treated as equal."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate non-null values with their `occurrences`."""
    return repeated_keys(df.filter(F.isnotnull(column)), [column])


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose non-null foreign key has no match in the parent column."""
    parent_keys_df = broadcast_if_small(
        parent_df.select(F.col(parent_column).alias(column))
    )
    return df.filter(F.isnotnull(column)).join(parent_keys_df, column, "left_anti")


def count_key_violations(
    df: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count total rows, null-key rows and duplicate keys, optionally grouped by `by`."""
    is_key_not_null = all_not_null(key)
    row_count = F.col("count")
    return (
        df.groupBy(*by, *key)
        .count()
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum(row_count)).alias("rows_offered"),
            F.zeroifnull(F.sum(F.when(~is_key_not_null, row_count))).alias(
                "null_key_rows"
            ),
            F.count_if(is_key_not_null & (row_count > 1)).alias("repeated_keys"),
        )
        .withColumn("accepted", F.expr("null_key_rows = 0 AND repeated_keys = 0"))
    )


def validate_primary_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> None:
    """Raise `KeyViolation` unless every key in `keys` is non-null and unique."""
    violation_dfs = (
        df.groupBy(*key)
        .count()
        .filter(~all_not_null(key) | F.expr("count > 1"))
        .select(
            F.to_json(F.struct(*key), {"ignoreNullFields": "false"}).alias("key"),
            "count",
        )
        for key in keys
    )
    # Ordering makes Spark find the first row in one job instead of progressively larger ones.
    violation = reduce(DataFrame.union, violation_dfs).orderBy("key").first()
    if violation:
        raise KeyViolation(
            f"Null or repeated key {violation.key} in {violation['count']} row(s)"
        )


@contextmanager
def guarding_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> Iterator[DataFrame]:
    """Yield `df` with lazy key checks that raise `KeyViolation` when evaluated inside the block.

    The checks need no extra pass, and no shuffle or sort if the rows are already in key order,
    as the output of a merge is.
    """
    for key in keys:
        row_count = F.count("*").over(Window.partitionBy(*key))
        key_json = F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
        key_error = F.raise_error(F.concat(F.lit("Null or repeated key "), key_json))
        is_valid = all_not_null(key) & (F.col("_copies") == 1)
        df = df.withColumn("_copies", row_count).filter(
            F.when(is_valid, True).otherwise(key_error)
        )
    try:
        yield df.drop("_copies")
    except Exception as error:
        if violation := re.search(r"Null or repeated key \{.*\}", str(error)):
            raise KeyViolation(violation.group()) from error
        raise


def summarize_checks(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check with its `failures` count and `passed` flag.

    The input tables are never joined. Rows are counted by check and value, so partial aggregation
    reduces a skewed value to one row per task before the shuffle. A value in multiple rows fails a
    uniqueness check. For other checks, a row fails if its value has no matching parent row, which
    is always the case for nulls.
    """
    counts_df = (
        _select_checked_values(checks, tables)
        .groupBy("number", "value")
        .agg(
            F.expr("count_if(NOT of_parent) AS held"),
            F.expr("bool_or(of_parent) AS vouched"),
        )
        .groupBy("number")
        .agg(
            F.expr("count_if(held > 1) AS repeated"),
            F.expr("sum(if(vouched, 0, held)) AS stray"),
        )
    )
    checks_df = create_local_df(
        counts_df.sparkSession,
        [
            (idx, check.relation, check.column, check.name)
            for idx, check in enumerate(checks)
        ],
        "number int, relation string, column_name string, check_name string",
    )
    failures = F.expr(
        "coalesce(if(check_name = 'unique', repeated, stray), 0) AS failures"
    )
    return (
        checks_df.join(counts_df, "number", "left")
        .select("relation", "column_name", "check_name", failures)
        .withColumn("passed", F.col("failures") == 0)
    )


def _select_checked_values(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Select each check's input values as strings: nulls for `not_null`, non-nulls otherwise.

    Rows without nulls, the common case, are not exploded for the `not_null` checks.
    """
    null_exprs = defaultdict(dict)
    value_exprs = defaultdict(dict)
    for idx, check in enumerate(checks):
        sources = [(check.relation, check.column, False)]
        if check.parent:
            sources.append((check.parent, check.parent_column, True))
        exprs, fn = (
            (null_exprs, "isnull")
            if check.name == "not_null"
            else (value_exprs, "isnotnull")
        )
        for relation, column, is_parent in sources:
            predicate = f"{fn}({quoted(column)})"
            value_fields = f"{idx} AS number, string({quoted(column)}) AS value"
            flag_fields = f"{is_parent} AS of_parent, {predicate} AS matters"
            exprs[relation][f"struct({value_fields}, {flag_fields})"] = predicate

    def scan_table(relation: str) -> DataFrame:
        value_sql = ", ".join(value_exprs[relation])
        all_sql = ", ".join(value_exprs[relation] | null_exprs[relation])
        has_null = " OR ".join(["false", *null_exprs[relation].values()])
        array_sql = f"if({has_null}, array({all_sql}), array({value_sql}))"
        return tables[relation].selectExpr(f"inline({array_sql})")

    return reduce(DataFrame.union, map(scan_table, value_exprs | null_exprs)).filter(
        "matters"
    )


def to_validation_result(summary_df: DataFrame) -> ValidationResult:
    """Collect a check summary into a `ValidationResult`, which fails if any check failed."""
    failed = summary_df.filter("NOT passed").collect()
    return ValidationResult(
        {f"{c.check_name}({c.relation}.{c.column_name})": c.failures for c in failed}
    )
