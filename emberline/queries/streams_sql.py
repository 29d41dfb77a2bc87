"""DuckDB SQL for the expected results of the streaming jobs once all rows have arrived."""

from emberline.queries.common_sql import (
    STORE_AFTER_CHANGES,
    CLEAN_FEED,
    CORE_COLUMNS,
    FACT_COLUMNS,
    HAS_KEY,
    KEY_COLUMNS,
    IS_FACT_ELIGIBLE,
    RAW_COLUMNS,
    latest_per_key_sql,
    upsert_rows_sql,
)
from emberline.queries.deliveries_sql import PARSED_FILES
from emberline.schema import FIELD_NAMES, RAW_KEY

_STREAMED_CTES = f"""
    WITH keyed AS (SELECT *, drop_at AS data_loaded_at_dttm FROM {CLEAN_FEED} WHERE {HAS_KEY}),
    streamed AS {latest_per_key_sql("keyed", "drop_at", "row_id")}"""

STREAM_UPSERT = f"{_STREAMED_CTES} SELECT {RAW_COLUMNS} FROM {upsert_rows_sql('incident_store', 'streamed')}"

_LAST_SUPPLIED_COLUMNS = ", ".join(
    f"""last({name} ORDER BY received_at NULLS FIRST, file_id, line_id)
        FILTER (names IS NULL OR list_contains(names, '{name}')) AS {name}"""
    for name in FIELD_NAMES
    if name not in RAW_KEY
)

STREAM_SOURCE_FILES = f"""
    WITH {PARSED_FILES},
    versions AS (FROM keyed JOIN csv_files USING (file_id) UNION ALL BY NAME FROM incident_store)
    SELECT {RAW_COLUMNS}
    FROM (SELECT {KEY_COLUMNS}, {_LAST_SUPPLIED_COLUMNS},
              coalesce(max(received_at), max(data_loaded_at_dttm)) AS data_loaded_at_dttm
          FROM versions GROUP BY {KEY_COLUMNS})"""

STREAM_STAR_REFRESH = (
    f"{_STREAMED_CTES} SELECT {FACT_COLUMNS} FROM streamed WHERE {IS_FACT_ELIGIBLE}"
)

STREAM_QUALITY_MONITOR = f"""
    SELECT drop_at, count(*) AS rows_read, count(*) FILTER (NOT {HAS_KEY}) AS keyless,
        count(*) FILTER (NOT {IS_FACT_ELIGIBLE}) AS no_dimension,
        count(*) - count(data_as_of) AS unstamped,
        count(*) FILTER (drop_at - data_as_of > INTERVAL 24 HOUR) AS late,
        count(*) FILTER (data_as_of > drop_at) AS ahead, max(data_as_of) AS newest_data_as_of
    FROM {CLEAN_FEED} GROUP BY drop_at"""

STREAM_DEDUPLICATE = f"SELECT DISTINCT {CORE_COLUMNS} FROM incident_changes"

STREAM_UNKNOWN_MEMBERS = f"""
    SELECT change_id, 'battalion' AS dimension, battalion AS member, batch_at, {KEY_COLUMNS}
    FROM incident_changes ANTI JOIN incident_store USING (battalion) WHERE member IS NOT NULL
    UNION
    SELECT change_id, 'district', supervisordistrict AS member, batch_at, {KEY_COLUMNS}
    FROM incident_changes ANTI JOIN incident_store USING (supervisordistrict)
    WHERE member IS NOT NULL"""

STREAM_HOURLY_INCIDENTS = """
    SELECT date_trunc('hour', alarmdttm) AS hour_start, battalion,
        count(DISTINCT incidentnumber) AS incidents
    FROM incident_changes WHERE alarmdttm IS NOT NULL GROUP BY ALL"""

STREAM_RUNNING_REPORT = f"""
    SELECT battalion AS battalion_name, count(*) AS records,
        sum(suppressionunits)::BIGINT AS total_units,
        avg(suppressionunits) AS average_suppression_units
    FROM {STORE_AFTER_CHANGES} WHERE {IS_FACT_ELIGIBLE} AND suppressionunits IS NOT NULL GROUP BY ALL"""

STREAM_ADDRESS_SESSIONS = """
    WITH flagged AS (
        SELECT *, alarmdttm - lag(alarmdttm) OVER (PARTITION BY address ORDER BY alarmdttm)
            > INTERVAL 30 MINUTE AS after_pause
        FROM incident_changes WHERE address IS NOT NULL AND alarmdttm IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY address ORDER BY alarmdttm)
            AS burst
        FROM flagged)
    SELECT address, min(alarmdttm) AS first_alarm, max(alarmdttm) AS last_alarm,
        count(DISTINCT incidentnumber) AS incidents
    FROM numbered GROUP BY address, burst"""

STREAM_OPEN_TO_CLOSED = f"""
    WITH ordered AS (
        SELECT *, dense_rank() OVER (ORDER BY batch_at, change_id) AS place FROM incident_changes),
    opening AS (
        FROM ordered WHERE closedttm IS NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY place) = 1)
    SELECT {KEY_COLUMNS}, opening.change_id AS open_change_id, opening.batch_at AS opened_batch_at,
        closing.change_id AS close_change_id, closing.batch_at AS closed_batch_at,
        closing.closedttm, closing.place IS NULL AS still_open
    FROM opening
    LEFT JOIN (SELECT * RENAME (incidentnumber AS number, exposurenumber AS exposure) FROM ordered)
        AS closing ON (number, exposure) = ({KEY_COLUMNS})
        AND closing.place > opening.place AND closing.closedttm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY closing.place) = 1"""
