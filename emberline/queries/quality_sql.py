"""DuckDB reference SQL for the data quality and profiling queries."""

from collections.abc import Iterable

from emberline.queries.common_sql import (
    CLEAN_FEED,
    HAS_KEY,
    KEY_COLUMNS,
    NUMBER_PATTERN,
    ROWS_WITH_COORDINATES,
    parse_sql,
    present,
    trimmed,
)
from emberline.schema import FIELD_TYPES, RAW_TYPES, TIMESTAMP, UNTRIMMED_FIELD_NAMES

_FACT_KEYS = (
    "incident_number",
    "exposure_number",
    "incident_time_key",
    "district_key",
    "battalion_key",
)
_UNIQUE_COLUMNS = (
    ("archive_dim_time", "time_key"),
    ("archive_dim_time", "date_day"),
    ("archive_dim_district", "district_key"),
    ("archive_dim_battalion", "battalion_key"),
)
_NOT_NULL_COLUMNS = (
    *_UNIQUE_COLUMNS,
    ("archive_dim_district", "district_name"),
    ("archive_dim_battalion", "battalion_name"),
    *(("archive_fact", column) for column in _FACT_KEYS),
)
_ORPHANS = {
    column: f"""archive_fact ANTI JOIN {parent} ON archive_fact.{column} = {parent}.{parent_key}
                WHERE {column} IS NOT NULL"""
    for column, parent, parent_key in (
        ("incident_time_key", "archive_dim_time", "time_key"),
        ("district_key", "archive_dim_district", "district_key"),
        ("battalion_key", "archive_dim_battalion", "battalion_key"),
    )
}


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


def _duplicates_sql(table: str, column: str) -> str:
    return f"""
        SELECT '{table}' AS relation, '{column}' AS column_name,
            {column}::VARCHAR AS repeated_value, count(*) AS occurrences
        FROM {table} GROUP BY {column} HAVING count({column}) > 1"""


_FAILURES = (
    *((t, c, "not_null", f"{t} WHERE {c} IS NULL") for t, c in _NOT_NULL_COLUMNS),
    *((t, c, "unique", f"({_duplicates_sql(t, c)})") for t, c in _UNIQUE_COLUMNS),
    *(("archive_fact", c, "relationships", orphans) for c, orphans in _ORPHANS.items()),
)

QUALITY_SUMMARY = _union_all(
    f"""SELECT '{table}' AS relation, '{column}' AS column_name, '{check_name}' AS check_name,
            count(*) AS failures, count(*) = 0 AS passed FROM {failing_rows}"""
    for table, column, check_name, failing_rows in _FAILURES
)

CHECK_NOT_NULL = _union_all(
    f"""SELECT '{column}' AS column_name, {", ".join(_FACT_KEYS)}, incident_date, alarm_dttm
        FROM archive_fact WHERE {column} IS NULL"""
    for column in _FACT_KEYS
)

CHECK_UNIQUE = _union_all(
    _duplicates_sql(*table_column)
    for table_column in (("incident_store", "id"), *_UNIQUE_COLUMNS)
)

CHECK_RELATIONSHIPS = _union_all(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS missing_key,
            incident_number, exposure_number FROM {orphans}"""
    for column, orphans in _ORPHANS.items()
)

CHECK_COMPOSITE_UNIQUE = """
    FROM (SELECT incident_number, exposure_number, count() AS num_occurrences
          FROM archive_fact GROUP BY ALL)
    WHERE num_occurrences >= 2"""

ENFORCE_KEY_CONSTRAINT = f"""
    SELECT drop_at, count(*) AS rows_offered, count(*) FILTER (NOT {HAS_KEY}) AS null_key_rows,
        count(*) FILTER ({HAS_KEY} AND nth = 2) AS repeated_keys,
        null_key_rows + repeated_keys = 0 AS accepted,
        CASE WHEN accepted THEN rows_offered ELSE 0 END AS rows_stored
    FROM (SELECT *, row_number() OVER (PARTITION BY drop_at, {KEY_COLUMNS}) AS nth FROM {CLEAN_FEED})
    GROUP BY drop_at"""


def _cast_failures_sql(name: str, type_name: str) -> str:
    is_integer = type_name in ("int", "bigint")
    return f"""
        SELECT row_id, '{name}' AS column_name, raw_value,
            CASE WHEN {type_name in ("date", TIMESTAMP)} THEN 'bad_time'
                WHEN NOT regexp_full_match(text, '{NUMBER_PATTERN}') THEN 'not_a_number'
                WHEN {is_integer} AND floor(text::DOUBLE) != text::DOUBLE THEN 'fractional'
                ELSE 'out_of_range' END AS reason,
            {name == "data_loaded_at"} OR ({is_integer} AND reason != 'not_a_number')
                AS stops_strict_load
        FROM (SELECT row_id, {name} AS raw_value, {trimmed(name)} AS text FROM incident_feed)
        WHERE text IS NOT NULL AND {parse_sql("text", type_name)} IS NULL"""


STRICT_CAST_FAILURES = _union_all(
    _cast_failures_sql(name, type_name)
    for name, type_name in (FIELD_TYPES | {"data_loaded_at": TIMESTAMP}).items()
    if type_name != "string"
)

CLEANING_PROFILE = _union_all(
    f"""SELECT drop_at, '{name}' AS column_name, count(*) - count(text) AS missing,
            count(text) - count(typed) AS unreadable, count(typed) AS kept,
            count(typed) FILTER (text != raw_value) AS trimmed
        FROM (SELECT *, {parse_sql("text", type_name)} AS typed
              FROM (SELECT drop_at, {name} AS raw_value,
                        {(present if name in UNTRIMMED_FIELD_NAMES else trimmed)(name)} AS text
                    FROM incident_feed))
        GROUP BY drop_at""" for name, type_name in FIELD_TYPES.items()
)

SOURCE_FRESHNESS = """
    SELECT *, epoch_us(max(last_loaded_at) OVER () - last_loaded_at) // 1000000 AS seconds_behind,
        seconds_behind > 86400 AS is_stale
    FROM (SELECT stationarea, count(*) AS records, max(data_loaded_at_dttm) AS last_loaded_at,
              max(data_as_of) AS last_data_as_of
          FROM incident_store GROUP BY ALL)"""

CHECK_VALUE_RULES = _union_all(
    f"SELECT {KEY_COLUMNS}, '{rule_name}' AS rule_name FROM incident_store WHERE {violation_predicate}"
    for rule_name, violation_predicate in {
        "arrival_before_alarm": "arrivaldttm < alarmdttm",
        "close_before_arrival": "closedttm < arrivaldttm",
        "date_mismatch": "incidentdate != alarmdttm::DATE",
        "negative_units": "suppressionunits < 0 OR emsunits < 0 OR otherunits < 0",
        "negative_loss": "estimatedpropertyloss < 0 OR estimatedcontentsloss < 0",
        "bad_point": f"point IS NOT NULL AND point NOT IN (SELECT point FROM {ROWS_WITH_COORDINATES})",
    }.items()
)

CHECK_EXPOSURE_CONSISTENCY = """
    SELECT incidentnumber, count(*) AS exposures, min(exposurenumber) AS first_exposure,
        max(exposurenumber) AS last_exposure,
        list(exposurenumber ORDER BY exposurenumber) != range(count(*)) AS numbering_broken,
        count(DISTINCT incidentdate) AS dates, count(DISTINCT supervisordistrict) AS districts,
        count(DISTINCT battalion) AS battalions
    FROM incident_store GROUP BY incidentnumber
    HAVING numbering_broken OR greatest(dates, districts, battalions) > 1"""

COLUMN_PROFILE = _union_all(f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
            count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
            coalesce(max(copies), 0) AS top_value_rows,
            {f"max(length({name}))" if type_name == "string" else "NULL"}::INT AS max_length
        FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS copies
              FROM incident_store)""" for name, type_name in RAW_TYPES.items())
