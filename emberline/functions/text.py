"""Helpers for trimming text, handling missing values and normalizing column names."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Null markers written by spreadsheets and DataFrame libraries. Matched before trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Null markers matched after trimming.
BLANK_TOKENS = ("", "None", "nan")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # Fast path: most values start and end with visible ASCII, and checking is cheaper than trimming.
    edge_bytes = (F.substring(text.cast("binary"), pos, 1) for pos in (1, -1))
    starts_visible, ends_visible = (
        byte.between(F.lit(b"!"), F.lit(b"~")) for byte in edge_bytes
    )
    return F.when(starts_visible & ends_visible, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(r"(?U)\A\s*+\z")


def nullify_tokens(text: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of `tokens` with null (case-sensitive)."""
    return F.when(~text.isin(list(tokens)), text)


def normalize_name(name: Column) -> Column:
    """Lowercase a header name and remove all characters except 0-9, a-z and underscore."""
    # Only these characters lowercase to ASCII. Spark's `lower` takes seconds to initialize per JVM.
    uppercase = (
        ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
    )
    return F.regexp_replace(
        F.translate(name, uppercase, ascii_lowercase + "ik"), "[^0-9a-z_]", ""
    )


def normalize_spelling(text: Column) -> Column:
    """Apply NFKC normalization, lowercase the text and keep only letters and digits.

    Spark has no NFKC function, but it bundles ICU for collations. Calling ICU by reflection keeps
    the data in the JVM.
    """
    nfkc = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)
    )
    composed = F.when(text.rlike(r"\P{ASCII}"), nfkc).otherwise(text)
    return F.regexp_replace(F.lower(composed), r"[^\p{L}\p{Nd}]", "")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in column_types.items()
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal with a single JVM call instead of one per element."""
    return F.expr(f"array({', '.join(map(repr, values))})")


def as_text(sql_expr: str, type_name: str) -> str:
    """Return SQL that casts a value to a string: no exponents, ISO dates, no fractional seconds."""
    cast_expr = f"try_cast({sql_expr} AS string)"
    return (
        f"substring_index({cast_expr}, '.', 1)"
        if type_name.startswith("timestamp")
        else cast_expr
    )


def name_value_pairs(names: Iterable[str]) -> Column:
    """Return an array of `name=value` strings sorted by column name, skipping null values."""
    pairs = (
        f"nvl2({quoted(name)}, {name + '='!r} || try_cast({quoted(name)} AS string), NULL)"
        for name in sorted(names)
    )
    return F.array_compact(F.array(*map(F.expr, pairs)))
