"""Column expressions for parsing and validating a raw CSV record.

Fields are comma-delimited. A field that starts with a double quote extends to its closing quote
and may contain commas, line breaks and escaped (doubled) quotes. Backslashes, and quotes anywhere
else, are literal characters. All patterns use possessive quantifiers, so they run in linear time
on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:{OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,]*+)'


def is_well_quoted(record: Column) -> Column:
    """Return false if a record has an unclosed quote or text directly after a closing quote."""
    return ~record.contains('"') | record.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
    )


def is_malformed(record: Column, header: Column) -> Column:
    """Return whether a record has invalid quoting or more fields than its header."""
    return ~is_well_quoted(record) | (
        F.size(split_fields(record)) > F.size(split_fields(header))
    )


def ends_inside_quotes(record: Column) -> Column:
    """Return whether an otherwise valid record ends in an unterminated quoted field."""
    return record.contains('"') & record.rlike(
        rf"\A(?:{FIELD_PATTERN},)*+{OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into an array of unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
