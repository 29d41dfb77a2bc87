"""Key expressions for records and dimension members."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.text import quoted

# Do not change: surrogate keys in existing warehouses depend on this placeholder and separator.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*columns: Column) -> Column:
    """Return a deterministic surrogate key: the 32-character MD5 hex digest of the given columns."""
    parts = (
        F.coalesce(column.cast("string"), F.lit(NULL_PLACEHOLDER)) for column in columns
    )
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))
