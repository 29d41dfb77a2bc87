"""DuckDB reference SQL for the star schema queries."""

from emberline.functions.keys import NULL_PLACEHOLDER
from emberline.plans import models
from emberline.queries.common_sql import (
    STORE_AFTER_CHANGES,
    FACT_COLUMNS,
    KEY_COLUMNS,
    PUBLISHED_AT,
    IS_FACT_ELIGIBLE,
    FACT_ELIGIBLE_ROWS,
    fact_after_runs_sql,
    other_fields_sql,
    upsert_rows_sql,
)
from emberline.schema import CORE_FIELDS, FIELDS


def _base_model_sql(raw: str) -> str:
    return f"""
    SELECT incidentnumber AS incident_number, exposurenumber AS exposure_number,
        id AS original_id, address, incidentdate AS incident_date, alarmdttm AS alarm_dttm,
        arrivaldttm AS arrival_dttm, closedttm AS close_dttm, city AS city_name, zipcode,
        battalion AS battalion_name, stationarea AS station_area,
        suppressionunits AS suppression_units, emsunits AS ems_units,
        numberofalarms AS number_of_alarms, primarysituation AS primary_situation,
        propertyuse AS property_use, supervisordistrict AS supervisor_district,
        neighborhood_district, point AS geo_point, data_as_of AS data_as_of_dttm,
        {PUBLISHED_AT} AS data_loaded_at_dttm,
        {other_fields_sql((f.model_name, f.name) for f in FIELDS if f.name not in CORE_FIELDS)}
    FROM {raw}"""


def staging_model_sql(raw: str) -> str:
    """Return SQL that builds the staging model from a raw relation."""
    return f"""
    SELECT incident_number, exposure_number, original_id AS incident_id, incident_date, alarm_dttm,
        arrival_dttm, close_dttm, city_name, zipcode, battalion_name, station_area,
        supervisor_district AS district_name, neighborhood_district AS neighborhood_district_name,
        geo_point, data_as_of_dttm, data_loaded_at_dttm, suppression_units, ems_units,
        number_of_alarms, primary_situation, property_use
    FROM ({_base_model_sql(raw)})"""


def date_dimension_sql(date_expr: str) -> str:
    """Return SQL that builds the date dimension from a date expression over the store."""
    return f"""
    SELECT strftime(d, '%Y%m%d')::INT AS time_key, d AS date_day, year(d)::INT AS year,
        month(d)::INT AS month, day(d)::INT AS day, dayofweek(d)::INT AS day_of_week,
        dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year, quarter(d)::INT AS quarter,
        true AS is_weekday, rpad(dayname(d), 9, ' ') AS day_name
    FROM (SELECT DISTINCT {date_expr} AS d FROM incident_store) WHERE d IS NOT NULL"""


BASE_PROJECTION = _base_model_sql("incident_store")

STAGING_PROJECTION = staging_model_sql("incident_store")

DIM_TIME = date_dimension_sql("incidentdate")

DIM_DISTRICT = """
    SELECT DISTINCT md5(supervisordistrict) AS district_key, supervisordistrict AS district_name
    FROM incident_store WHERE supervisordistrict IS NOT NULL"""

DIM_BATTALION = """
    SELECT DISTINCT md5(battalion) AS battalion_key, battalion AS battalion_name
    FROM incident_store WHERE battalion IS NOT NULL"""

SURROGATE_KEY = f"""
    SELECT battalion, stationarea, supervisordistrict,
        md5(array_to_string([coalesce(part, '{NULL_PLACEHOLDER}')
                             FOR part IN [battalion, stationarea, supervisordistrict]], '-'))
            AS area_key,
        count(*) AS records
    FROM incident_store GROUP BY ALL"""

FACT_FULL = f"SELECT {FACT_COLUMNS} FROM {FACT_ELIGIBLE_ROWS}"

STAR_BUILD = f"""
    SELECT incident_number, exposure_number, incident_time_key, district_key, battalion_key,
        date_day, year, quarter, month, day_name, district_name, battalion_name, number_of_alarms,
        primary_situation, property_use, suppression_units, ems_units
    FROM ({FACT_FULL}) JOIN ({DIM_TIME}) ON incident_time_key = time_key
    JOIN ({DIM_DISTRICT}) USING (district_key) JOIN ({DIM_BATTALION}) USING (battalion_key)"""

LATEST_FACT_DATE = (
    f"(SELECT coalesce(max(incidentdate), '-infinity') FROM {FACT_ELIGIBLE_ROWS})"
)

# Source rows for the fact table after the changes: `rebuilt` is a full rebuild, `kept` one incremental run.
_REFRESH_CTES = f"""
    WITH current_rows AS {STORE_AFTER_CHANGES},
    rebuilt AS (FROM current_rows WHERE {IS_FACT_ELIGIBLE}),
    delta AS (FROM rebuilt WHERE incidentdate >= {LATEST_FACT_DATE}),
    kept AS {upsert_rows_sql(FACT_ELIGIBLE_ROWS, "delta")}"""

FACT_INCREMENTAL = f"{_REFRESH_CTES} SELECT {FACT_COLUMNS} FROM kept"

FACT_INCREMENTAL_LOOKBACK = f"""
    {_REFRESH_CTES}, recent AS (FROM rebuilt WHERE incidentdate + 30 >= {LATEST_FACT_DATE})
    SELECT {FACT_COLUMNS} FROM {upsert_rows_sql(FACT_ELIGIBLE_ROWS, "recent")}"""

LOOKBACK_COVERAGE = f"""
    WITH old AS (SELECT {FACT_COLUMNS} FROM {FACT_ELIGIBLE_ROWS}),
    new AS (SELECT {FACT_COLUMNS} FROM {STORE_AFTER_CHANGES} WHERE {IS_FACT_ELIGIBLE}),
    changed AS (
        SELECT DISTINCT incident_number, exposure_number
        FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old)))
    SELECT lookback_days,
        (SELECT count(*) FROM new WHERE incident_date >= since) AS rows_recomputed,
        (SELECT count(*) FROM new NATURAL JOIN changed WHERE incident_date >= since)
            AS changes_caught,
        (SELECT count(*) FROM changed NATURAL LEFT JOIN new
         WHERE incident_date IS NULL OR incident_date < since) AS changes_missed
    FROM (SELECT lookback_days, {LATEST_FACT_DATE} - lookback_days AS since
          FROM unnest([0, 7, 30, 90, 365, 1095]) AS choices (lookback_days))"""

FACT_MERGE_CHANGED_KEYS = f"""
    {_REFRESH_CTES} SELECT {FACT_COLUMNS}, year(incidentdate)::INT AS incident_year FROM rebuilt"""

FACT_BACKFILL_RANGE = f"""
    {_REFRESH_CTES},
    in_scope AS (
        FROM (FROM current_rows UNION ALL BY NAME FROM {FACT_ELIGIBLE_ROWS})
        WHERE incidentdate BETWEEN '2025-01-01' AND '2025-06-30')
    SELECT {FACT_COLUMNS} FROM rebuilt SEMI JOIN in_scope USING ({KEY_COLUMNS})
    UNION ALL
    SELECT {FACT_COLUMNS} FROM {FACT_ELIGIBLE_ROWS} ANTI JOIN in_scope USING ({KEY_COLUMNS})"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in models.FACT_COLUMNS
)

FACT_DRIFT_AUDIT = f"""
    {_REFRESH_CTES}
    SELECT incident_number, exposure_number,
        CASE WHEN old.incident_date IS NULL THEN 'missing'
            WHEN new.incident_date IS NULL THEN 'extra' ELSE 'stale' END AS drift,
        CASE WHEN drift = 'stale' THEN list_sort(list_distinct([{_DIFFERING_COLUMNS}])) ELSE [] END
            AS changed_columns,
        old.incident_date AS incremental_date, new.incident_date AS full_date
    FROM (SELECT {FACT_COLUMNS} FROM kept) AS old
    FULL JOIN (SELECT {FACT_COLUMNS} FROM rebuilt) AS new USING (incident_number, exposure_number)
    WHERE drift != 'stale' OR len(changed_columns) > 0"""


def _members_sql(relation: str) -> str:
    return f"""(
        FROM (SELECT unnest(['time', 'district', 'battalion']) AS dimension,
                  unnest([incidentdate::VARCHAR, supervisordistrict, battalion]) AS member
              FROM {relation})
        WHERE member IS NOT NULL)"""


ORPHANS_AFTER_REFRESH = f"""
    {_REFRESH_CTES},
    old AS {_members_sql("incident_store")},
    new AS {_members_sql("current_rows")},
    used AS (SELECT dimension, member, count(*) AS uses FROM {_members_sql("kept")} GROUP BY ALL)
    SELECT dimension, member, status, coalesce(uses, 0) AS fact_rows
    FROM (SELECT *, 'added' AS status FROM (FROM new EXCEPT FROM old)
          UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT FROM new))
    LEFT JOIN used USING (dimension, member)"""

FACT_RECONCILIATION = f"""
    SELECT year(incidentdate)::INT AS year, count(*) AS raw_rows,
        count(*) FILTER {IS_FACT_ELIGIBLE} AS fact_rows,
        count(*) - count(incidentdate) AS no_date,
        count(incidentdate) FILTER (supervisordistrict IS NULL) AS no_district,
        raw_rows - fact_rows - no_date - no_district AS no_battalion
    FROM incident_store GROUP BY 1"""

# Snapshot of the raw table after each change batch; run 0 is the initial store.
_RAW_BY_RUN_CTES = f"""
    WITH states AS (
        SELECT *, dense_rank() OVER (ORDER BY batch_at) AS since FROM incident_changes
        UNION ALL BY NAME SELECT *, 0 AS since FROM incident_store),
    runs AS (SELECT DISTINCT since AS run, batch_at AS run_at FROM states),
    raw_by_run AS (
        FROM states JOIN runs ON since <= run
        QUALIFY row_number() OVER (
            PARTITION BY run, {KEY_COLUMNS} ORDER BY since DESC, change_id DESC) = 1)"""

ELT_RESTART_AFTER_STOP = f"{_RAW_BY_RUN_CTES} FROM {fact_after_runs_sql('raw_by_run')}"

REPORT_RESTATEMENTS = f"""
    {_RAW_BY_RUN_CTES}
    SELECT runs.run_at AS batch_at, year(incidentdate)::INT AS year,
        count(*) FILTER (raw_by_run.run < runs.run) AS total_before,
        count(*) FILTER (raw_by_run.run = runs.run) AS total_after,
        total_after - total_before AS net_change
    FROM runs JOIN raw_by_run ON runs.run - raw_by_run.run IN (0, 1)
    WHERE runs.run > 0 AND {IS_FACT_ELIGIBLE} GROUP BY 1, 2"""
