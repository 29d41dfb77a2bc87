"""DuckDB SQL fragments shared by the `*_sql` modules: cleaning, merging and the fact table."""

from collections.abc import Iterable

from emberline.functions.text import BLANK_TOKENS, MISSING_TOKENS
from emberline.schema import (
    CORE_FIELDS,
    FIELD_NAMES,
    FIELD_TYPES,
    UNTRIMMED_FIELD_NAMES,
)

KEY_COLUMNS = "incidentnumber, exposurenumber"
CORE_COLUMNS = ", ".join(CORE_FIELDS)
ALL_FIELDS = ", ".join(FIELD_NAMES)
HAS_KEY = "(incidentnumber IS NOT NULL AND exposurenumber IS NOT NULL)"
IS_FACT_ELIGIBLE = "(incidentdate IS NOT NULL AND supervisordistrict IS NOT NULL AND battalion IS NOT NULL)"

WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}/\d\d?/\d\d?"
_POINT_PATTERN = r"^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$"


def present(text: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"(CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END)"


def trimmed(text: str) -> str:
    """Return SQL that trims whitespace and replaces blank or missing-value tokens with null."""
    stripped = f"regexp_replace({present(text)}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return f"(CASE WHEN {stripped} NOT IN {BLANK_TOKENS} THEN {stripped} END)"


def parse_sql(text: str, type_name: str) -> str:
    """Return SQL that parses a trimmed string as `type_name`, yielding null if it is invalid."""
    if type_name == "string":
        return text
    if type_name == "date":
        pattern = _DATE_PATTERN
        parsed = f"try_strptime({text}, '%Y/%m/%d')::DATE"
    elif type_name == "timestamp_ntz":
        pattern = rf"{_DATE_PATTERN} \d\d?:\d\d?:\d\d? [AaPp][Mm]"
        parsed = f"try_strptime({text}, '%Y/%m/%d %I:%M:%S %p')"
    elif type_name.startswith("decimal"):
        pattern = NUMBER_PATTERN
        parsed = f"TRY_CAST({text} AS {type_name})"
    else:
        as_decimal = f"TRY_CAST({text} AS DECIMAL(38, 18))"
        pattern = NUMBER_PATTERN
        parsed = (
            f"if({as_decimal} % 1 = 0, TRY_CAST({as_decimal} AS {type_name}), NULL)"
        )
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END)"


def clean_sql(relation: str) -> str:
    """Return SQL that cleans and casts the 66 fields of an all-string relation."""
    clean_exprs = (
        f"{(present if f in UNTRIMMED_FIELD_NAMES else trimmed)(f)} AS {f}"
        for f in FIELD_NAMES
    )
    cast_exprs = (
        f"{parse_sql(name, type_name)} AS {name}"
        for name, type_name in FIELD_TYPES.items()
    )
    return f"""(SELECT * REPLACE ({", ".join(cast_exprs)})
                FROM (SELECT * REPLACE ({", ".join(clean_exprs)}) FROM {relation}))"""


def other_fields_sql(columns: Iterable[tuple[str, str]]) -> str:
    """Return SQL that builds the `other_fields` list from (label, column) pairs."""
    pairs = ", ".join(
        f"'{label}=' || {column}::VARCHAR" for label, column in sorted(columns)
    )
    return f"list_filter([{pairs}], lambda pair: pair IS NOT NULL) AS other_fields"


def latest_per_key_sql(relation: str, *order_by: str) -> str:
    """Return SQL that keeps the latest row per key, ranked by the `order_by` columns."""
    order_clause = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return f"""(FROM {relation}
                QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {order_clause}) = 1)"""


def upsert_rows_sql(target: str, source: str) -> str:
    """Return SQL for an upsert: all `source` rows plus the `target` rows with no matching key."""
    return f"""(SELECT * FROM {source} UNION ALL BY NAME
                SELECT * FROM {target} ANTI JOIN {source} AS above USING ({KEY_COLUMNS}))"""


OTHER_FIELDS = other_fields_sql(
    (name, name) for name in FIELD_NAMES if name not in CORE_FIELDS
)
RAW_COLUMNS = f"{CORE_COLUMNS}, data_loaded_at_dttm, {OTHER_FIELDS}"
PUBLISHED_AT = parse_sql(trimmed("data_loaded_at"), "timestamp_ntz")

FACT_COLUMNS = f"""
    incidentnumber AS incident_number, exposurenumber AS exposure_number,
    strftime(incidentdate, '%Y%m%d')::INT AS incident_time_key,
    md5(supervisordistrict) AS district_key, md5(battalion) AS battalion_key,
    numberofalarms AS number_of_alarms, primarysituation AS primary_situation,
    propertyuse AS property_use, suppressionunits AS suppression_units, emsunits AS ems_units,
    stationarea AS station_area, zipcode, city AS city_name, point AS geo_point,
    incidentdate AS incident_date, alarmdttm AS alarm_dttm, arrivaldttm AS arrival_dttm,
    closedttm AS close_dttm, data_as_of AS data_as_of_dttm, {PUBLISHED_AT} AS data_loaded_at_dttm"""

CLEAN_FEED = clean_sql("incident_feed")
LATEST_CHANGES = latest_per_key_sql("incident_changes", "batch_at", "change_id")
STORE_AFTER_CHANGES = upsert_rows_sql("incident_store", LATEST_CHANGES)
FACT_ELIGIBLE_ROWS = f"(FROM incident_store WHERE {IS_FACT_ELIGIBLE})"

ROWS_WITH_COORDINATES = f"""(
    SELECT *,
        TRY_CAST(regexp_extract(point, '{_POINT_PATTERN}', 1) AS DECIMAL(24, 18)) AS lon,
        TRY_CAST(regexp_extract(point, '{_POINT_PATTERN}', 2) AS DECIMAL(24, 18)) AS lat
    FROM incident_store
    WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND (lon != 0 OR lat != 0))"""


def fact_after_runs_sql(raw_by_run: str) -> str:
    """Return SQL for the incrementally built fact table, given a raw snapshot after each `run`."""
    incremental_rows = f"""(
        FROM qualifying AS candidate
        WHERE incidentdate >= ALL (
            SELECT latest FROM latest_days WHERE latest_days.run < candidate.run))"""
    return f"""(
        WITH qualifying AS (FROM {raw_by_run} WHERE {IS_FACT_ELIGIBLE}),
        latest_days AS (SELECT run, max(incidentdate) AS latest FROM qualifying GROUP BY run)
        SELECT {FACT_COLUMNS} FROM {latest_per_key_sql(incremental_rows, "run")})"""
