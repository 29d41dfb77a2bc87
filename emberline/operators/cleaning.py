"""Clean string columns, cast them to their target types, and report values lost in conversion.

Columns with the same `ParseSpec` are converted together as one array, so the query plan contains
each conversion once rather than once per column. With dozens of columns, per-column expressions
take seconds to plan and exceed the JVM's size limit for a generated method. Spark cannot prune
columns inside these arrays, so select the columns you need before cleaning.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions import numbers, times
from emberline.functions.text import (
    BLANK_TOKENS,
    MISSING_TOKENS,
    nullify_tokens,
    quoted,
    string_array_literal,
    trim_whitespace,
)


@dataclass(frozen=True)
class ParseSpec:
    """Parsing options for a string column: Spark type, datetime pattern and whether to trim."""

    type: str
    pattern: str | None = None
    trimmed: bool = True

    def parse(self, text: Column) -> Column:
        """Parse cleaned text to the target type, returning null if it is invalid."""
        if self.type == "string":
            return text
        if self.type == "date":
            return times.parse_date(text, self.pattern or times.DATE_FORMAT)
        if self.type == "timestamp_ntz":
            return times.parse_timestamp(text, self.pattern or times.TIMESTAMP_FORMAT)
        if self.type.startswith("decimal"):
            return numbers.parse_decimal(text, self.type)
        if self.type in numbers.INTEGER_TYPES:
            return numbers.parse_integer(text, self.type)
        raise ValueError(f"Text cannot be read as {self.type}")

    def parse_strictly(self, text: Column) -> Column:
        """Like `parse`, but fail the job on a fractional or out-of-range integer value."""
        if self.type not in numbers.INTEGER_TYPES:
            return self.parse(text)
        return fail_if_unparsed(
            self.parse(text), F.when(numbers.is_number(text), text), self.type
        )

    def cast(self, text: Column) -> Column:
        """Like `parse`, but fail the job on any unparseable value."""
        return fail_if_unparsed(self.parse(text), text, self.type)

    def fault(self, text: Column) -> Column:
        """Return the parse error reason for cleaned text, or null if it is valid or missing."""
        if self.type == "string":
            return F.lit(None).cast("string")
        is_time = self.type in ("date", "timestamp_ntz")
        reason = (
            F.lit("bad_time")
            if is_time
            else numbers.number_error_reason(text, self.type)
        )
        return F.when(text.isNotNull() & self.parse(text).isNull(), reason)


# A `ParseSpec` method that converts cleaned text to a typed value.
Parser = Callable[[ParseSpec, Column], Column]


@dataclass(frozen=True)
class TypeMap:
    """Target types and parsing options for string columns.

    `types` maps column names to Spark types, and `formats` overrides the default datetime patterns.
    Columns in `untrimmed` have missing-value tokens replaced with null and are otherwise unchanged.
    """

    types: Mapping[str, str]
    formats: Mapping[str, str] = field(default_factory=dict)
    untrimmed: Sequence[str] = ()

    def groups(self, columns: Sequence[str]) -> list[tuple[tuple[str, ...], ParseSpec]]:
        """Group `columns` by their `ParseSpec`, skipping unmapped columns."""
        columns_by_spec = defaultdict(list)
        for name in columns:
            if name in self.untrimmed:
                columns_by_spec[ParseSpec("string", trimmed=False)].append(name)
            elif name in self.types:
                columns_by_spec[
                    ParseSpec(self.types[name], self.formats.get(name))
                ].append(name)
        return [(tuple(names), spec) for spec, names in columns_by_spec.items()]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and remove all characters except 0-9, a-z and underscores."""
    names = [re.sub("[^0-9a-z_]", "", name.lower()) for name in df.columns]
    name_counts = Counter(names)
    invalid_names = [
        old for old, new in zip(df.columns, names) if not new or name_counts[new] > 1
    ]
    if invalid_names:
        raise ValueError(f"These column names collide or become empty: {invalid_names}")
    return df.toDF(*names)


def coerce_by_type_map(
    df: DataFrame, type_map: TypeMap, strict: bool = False
) -> DataFrame:
    """Clean and cast the mapped columns, leaving other columns unchanged.

    Unparseable values become null. With `strict`, a fractional or out-of-range integer value fails
    the job.
    """
    return _convert_columns(
        df, type_map, ParseSpec.parse_strictly if strict else ParseSpec.parse
    )


def cast_strictly(df: DataFrame, type_map: TypeMap) -> DataFrame:
    """Clean and cast the mapped columns, failing the job on any non-missing, unparseable value."""
    return _convert_columns(df, type_map, ParseSpec.cast)


def unreadable_columns(df: DataFrame, type_map: TypeMap) -> Column:
    """Return, for each row, the sorted names of the columns that would fail `cast_strictly`."""
    groups = type_map.groups(df.columns)
    errors = (
        F.transform(_cleaned_text_array(names, spec), spec.fault)
        for names, spec in groups
    )
    column_names = string_array_literal(name for names, _ in groups for name in names)
    invalid_names = F.zip_with(
        column_names,
        F.concat(*errors),
        lambda name, error: F.when(error.isNotNull(), name),
    )
    return F.sort_array(F.array_compact(invalid_names))


def _convert_columns(df: DataFrame, type_map: TypeMap, parser: Parser) -> DataFrame:
    arrays, column_exprs = {}, {}
    for group_idx, (names, spec) in enumerate(type_map.groups(df.columns)):
        arrays[f"_group{group_idx}"] = _parsed_value_array(
            df.sparkSession, names, spec, parser
        )
        column_exprs.update(
            {name: f"_group{group_idx}[{idx}]" for idx, name in enumerate(names)}
        )
    return df.withColumns(arrays).selectExpr(
        *(
            f"{column_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def align_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in `types`, in order. Drop extras and null-fill missing ones."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in existing else 'NULL'} AS {type_name}) AS {quoted(name)}"
            for name, type_name in types.items()
        )
    )


def add_load_timestamp(
    df: DataFrame, column: str, load_time: datetime | None
) -> DataFrame:
    """Add the load timestamp as a literal, so it is constant across rows and task retries."""
    return df.withColumn(column, times.timestamp_ntz_literal(load_time))


def inspect_values(
    df: DataFrame, id_cols: Sequence[str], type_map: TypeMap
) -> DataFrame:
    """Unpivot the mapped columns into `column_name`, `raw_value`, cleaned `text` and `fault`."""
    mapped_cols, text_arrays, errors = [], {}, []
    for group_idx, (names, spec) in enumerate(type_map.groups(df.columns)):
        mapped_cols += names
        text_arrays[f"_group{group_idx}"] = _cleaned_text_array(names, spec)
        errors.append(F.transform(f"_group{group_idx}", spec.fault))
    raw = F.array(*map(quoted, mapped_cols))
    values = F.arrays_zip(
        string_array_literal(mapped_cols),
        raw,
        F.concat(*text_arrays),
        F.concat(*errors),
    )
    return df.withColumns(text_arrays).select(
        *id_cols, F.inline(values).alias("column_name", "raw_value", "text", "fault")
    )


def cleaning_profile(
    df: DataFrame, group_cols: Sequence[str], type_map: TypeMap
) -> DataFrame:
    """Count missing, unparseable, valid, and valid but trimmed values per group and column."""
    is_valid = "text IS NOT NULL AND fault IS NULL"
    return (
        inspect_values(df, group_cols, type_map)
        .groupBy(*group_cols, "column_name")
        .agg(
            F.count_if(F.isnull("text")).alias("missing"),
            F.count("fault").alias("unreadable"),
            F.count_if(F.expr(is_valid)).alias("kept"),
            F.count_if(F.expr(f"{is_valid} AND text != raw_value")).alias("trimmed"),
        )
    )


def clean_text(raw: Column) -> Column:
    """Trim whitespace and replace missing-value tokens with null."""
    return _nullify_blank(_trim_unless_missing(raw))


def fail_if_unparsed(parsed: Column, text: Column, type_name: str) -> Column:
    """Return the parsed value, failing the job if non-null text was parsed to null."""
    message = F.concat(F.lit("'"), text, F.lit(f"' cannot be read as {type_name}"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))


def _trim_unless_missing(raw: Column) -> Column:
    return F.when(~raw.isin(*MISSING_TOKENS), trim_whitespace(raw))


def _nullify_blank(text: Column) -> Column:
    return nullify_tokens(text, BLANK_TOKENS)


def _cleaned_text_array(names: Sequence[str], spec: ParseSpec) -> Column:
    raw = F.array(*map(quoted, names))
    if spec.trimmed:
        return F.transform(F.transform(raw, _trim_unless_missing), _nullify_blank)
    return F.transform(raw, lambda value: nullify_tokens(value))


@lru_cache
def _parsed_value_array(
    spark: SparkSession, names: tuple[str, ...], spec: ParseSpec, parser: Parser
) -> Column:
    """Build the array of parsed values. Cached per session, as this takes hundreds of JVM calls."""
    return F.transform(
        _cleaned_text_array(names, spec), lambda text: parser(spec, text)
    )
