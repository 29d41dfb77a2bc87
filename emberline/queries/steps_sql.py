"""DuckDB SQL for the expected results of the individual pipeline steps."""

from collections.abc import Iterable

from emberline.queries import (
    deliveries_sql,
    loading_sql,
    quality_sql,
    reports_sql,
    star_sql,
)
from emberline.queries.common_sql import (
    STORE_AFTER_CHANGES,
    ALL_FIELDS,
    CLEAN_FEED,
    FACT_COLUMNS,
    KEY_COLUMNS,
    LATEST_CHANGES,
    PUBLISHED_AT,
    FACT_ELIGIBLE_ROWS,
    WHITESPACE_PATTERN,
    parse_sql,
    present,
    trimmed,
)
from emberline.schema import (
    DECIMAL,
    FIELDS,
    FIELD_NAMES,
    FIELD_TYPES,
    TIMESTAMP,
    UNTRIMMED_FIELD_NAMES,
)


def _value_counts_sql(fields: Iterable[str]) -> str:
    return f"""(
        SELECT column_name, value, count(*) AS rows
        FROM (UNPIVOT (SELECT {", ".join(fields)} FROM incident_feed)
              ON COLUMNS(*) INTO NAME column_name VALUE value)
        GROUP BY ALL)"""


def _get_fields_by_type(*type_names: str) -> list[str]:
    return [
        name for name, field_type in FIELD_TYPES.items() if field_type in type_names
    ]


def _parse_values_sql(type_name: str) -> str:
    parse_expr = parse_sql(trimmed("value"), type_name)
    return f"SELECT *, {parse_expr} AS result FROM {_value_counts_sql(_get_fields_by_type(type_name))}"


NORMALIZE_COLUMN_NAMES = f"""
    SELECT value, regexp_replace(lower(value), '[^0-9a-z_]', '', 'g') AS result, count(*) AS rows
    FROM (SELECT unnest({deliveries_sql.cells("header_text")}) AS value FROM csv_files)
    GROUP BY value"""

NULLIFY_TOKENS = f"""
    FROM {_value_counts_sql(FIELD_NAMES)}
    WHERE if(column_name IN {UNTRIMMED_FIELD_NAMES}, {present("value")}, {trimmed("value")}) IS NULL"""

TRIM_WHITESPACE = f"""
    SELECT *, regexp_replace(value, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS result
    FROM {_value_counts_sql(FIELD_NAMES)} WHERE result != value AND column_name NOT IN {UNTRIMMED_FIELD_NAMES}"""

PARSE_INTEGER = _parse_values_sql("int")
PARSE_DECIMAL = _parse_values_sql(DECIMAL)
PARSE_DATE = _parse_values_sql("date")
PARSE_TIMESTAMP = _parse_values_sql(TIMESTAMP)

_TYPED_FIELDS = _get_fields_by_type("int", "bigint", DECIMAL, "date", TIMESTAMP)

STRICT_CAST = f"""
    SELECT row_id, coalesce(faulty, []) AS refused,
        {", ".join(f"if(faulty IS NULL, {name}, NULL) AS {name}" for name in _TYPED_FIELDS)}
    FROM {CLEAN_FEED} LEFT JOIN (
        SELECT row_id, list(column_name ORDER BY column_name) AS faulty
        FROM ({quality_sql.STRICT_CAST_FAILURES}) WHERE column_name != 'data_loaded_at'
        GROUP BY row_id) USING (row_id)"""

ALIGN_TO_SCHEMA = f"""
    SELECT change_id, {ALL_FIELDS}
    FROM (FROM incident_changes UNION ALL BY NAME FROM incident_store WHERE false)"""

STAMP_LOAD_TIME = f"""
    SELECT row_id, {KEY_COLUMNS}, max(drop_at) OVER () AS data_loaded_at_dttm FROM {CLEAN_FEED}"""

HIGH_WATER_MARK = """
    SELECT max(data_loaded_at_dttm) AS last_load, max(data_as_of) AS last_edit
    FROM incident_store"""

LOAD_ROW_COUNT = f"""
    SELECT coalesce(sum(rows_read), 0)::BIGINT AS rows_read,
        coalesce(sum(rows_accepted), 0)::BIGINT AS rows_accepted
    FROM ({loading_sql.LOAD_RUN_LOG})"""

TABLE_SCAN = f"SELECT {ALL_FIELDS}, data_loaded_at_dttm FROM incident_store"

MATERIALIZE_VIEW = f"""
    SELECT {", ".join(f"{field.name} AS {field.model_name}" for field in FIELDS)}
    FROM (SELECT * REPLACE ({PUBLISHED_AT} AS data_loaded_at) FROM incident_store)"""

MATERIALIZE_TABLE = star_sql.staging_model_sql("incident_store")
MATERIALIZE_INCREMENTAL = star_sql.staging_model_sql(STORE_AFTER_CHANGES)
FILTER_NOT_NULL = star_sql.staging_model_sql(FACT_ELIGIBLE_ROWS)

FILTER_SINCE_TARGET_MAX = (
    f"FROM incident_changes WHERE incidentdate >= {star_sql.LATEST_FACT_DATE}"
)

DISTINCT_MEMBERS = (
    "SELECT DISTINCT stationarea FROM incident_store WHERE stationarea IS NOT NULL"
)

DATE_PARTS = f"""
    SELECT * REPLACE (isodow(date_day) <= 5 AS is_weekday)
    FROM ({star_sql.date_dimension_sql("alarmdttm::DATE")})"""

RESOLVE_DIMENSION_KEYS = f"""
    SELECT incident_number, exposure_number, incident_time_key, district_key, battalion_key
    FROM (SELECT {FACT_COLUMNS} FROM {LATEST_CHANGES}
          WHERE incidentdate IN (SELECT incidentdate FROM incident_store)
              AND supervisordistrict IN (SELECT supervisordistrict FROM incident_store)
              AND battalion IN (SELECT battalion FROM incident_store))"""

JOIN_FACT_TO_DIMENSION = """
    SELECT incident_number, exposure_number, district_name
    FROM archive_fact JOIN archive_dim_district USING (district_key)"""

GROUPED_COUNT = """
    SELECT city, propertyuse, count(*) AS records, count(primarysituation) AS classified
    FROM incident_store GROUP BY ALL"""

GROUPED_AVG = """
    SELECT stationarea, avg(suppressionunits) AS average_suppression_units
    FROM incident_store GROUP BY ALL"""

ORDER_BY = f"""
    SELECT alarmdttm, {KEY_COLUMNS}, primarysituation FROM incident_store
    ORDER BY alarmdttm DESC NULLS LAST, {KEY_COLUMNS}"""

EXPORT_REPORT = f"""
    SELECT row_number() OVER (ORDER BY year NULLS LAST) AS line_number, *
    FROM ({reports_sql.INCIDENTS_PER_YEAR})"""
