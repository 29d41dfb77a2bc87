"""DuckDB reference SQL for the maintenance queries."""

from emberline.plans import models
from emberline.queries.common_sql import (
    FACT_COLUMNS,
    HAS_KEY,
    KEY_COLUMNS,
    IS_FACT_ELIGIBLE,
    RAW_COLUMNS,
    FACT_ELIGIBLE_ROWS,
    clean_sql,
    latest_per_key_sql,
)
from emberline.queries.loading_sql import upsert_changes_sql
from emberline.schema import FIELD_NAMES

_KEYED_EXTRACT_CTE = f"named AS (FROM {clean_sql('full_extract')} WHERE {HAS_KEY})"

SOURCE_DELETIONS = f"""
    WITH {_KEYED_EXTRACT_CTE}
    SELECT {KEY_COLUMNS}, incidentdate, battalion, supervisordistrict, data_as_of, data_loaded_at_dttm,
        incidentnumber NOT IN (SELECT incidentnumber FROM named) AS whole_incident,
        {IS_FACT_ELIGIBLE} AS in_fact
    FROM incident_store ANTI JOIN named USING ({KEY_COLUMNS}) WHERE EXISTS (FROM named)"""

_IS_UNCHANGED = " AND ".join(
    f"old.{name} IS NOT DISTINCT FROM new.{name}" for name in FIELD_NAMES
)

FULL_EXTRACT_SYNC = f"""
    WITH {_KEYED_EXTRACT_CTE},
    new AS (
        SELECT *, (SELECT max(drop_at) FROM full_extract) AS data_loaded_at_dttm
        FROM {latest_per_key_sql("named", "drop_at", "row_id")}),
    old AS (FROM incident_store),
    changed AS (FROM new ANTI JOIN old ON {_IS_UNCHANGED})
    SELECT {RAW_COLUMNS}, 'inserted' AS outcome FROM changed ANTI JOIN old USING ({KEY_COLUMNS})
    UNION ALL
    SELECT {RAW_COLUMNS}, 'updated' FROM changed SEMI JOIN old USING ({KEY_COLUMNS})
    UNION ALL
    SELECT {RAW_COLUMNS}, 'unchanged' FROM old SEMI JOIN new ON {_IS_UNCHANGED}
    UNION ALL
    SELECT {RAW_COLUMNS}, if(EXISTS (FROM new), 'deleted', 'unchanged')
    FROM old ANTI JOIN new USING ({KEY_COLUMNS})"""

_AS_OF_TIMESTAMP = "TIMESTAMP '2026-01-01 04:00:00'"
_EARLIER_CHANGES = f"(FROM incident_changes WHERE batch_at <= {_AS_OF_TIMESTAMP})"

RAW_AS_OF = f"""
    FROM ({upsert_changes_sql(latest_per_key_sql(_EARLIER_CHANGES, "batch_at", "change_id"))})
    LEFT JOIN (
        SELECT {KEY_COLUMNS}, min(batch_at) AS superseded_at
        FROM incident_changes WHERE batch_at > {_AS_OF_TIMESTAMP} GROUP BY ALL) USING ({KEY_COLUMNS})"""


def _unambiguous_keys_sql(dimension: str, key_column: str, member_column: str) -> str:
    return f"""(
        SELECT {key_column}, min({member_column}) AS {member_column} FROM {dimension}
        GROUP BY {key_column} HAVING count(DISTINCT {member_column}) = 1)"""


ARCHIVE_MIGRATION = f"""
    WITH today AS (SELECT {FACT_COLUMNS} FROM {FACT_ELIGIBLE_ROWS}),
    newest AS (
        FROM (SELECT DISTINCT * FROM archive_fact)
        JOIN {_unambiguous_keys_sql("archive_dim_time", "time_key", "date_day")} ON time_key = incident_time_key
        JOIN {_unambiguous_keys_sql("archive_dim_district", "district_key", "district_name")}
            USING (district_key)
        JOIN {_unambiguous_keys_sql("archive_dim_battalion", "battalion_key", "battalion_name")}
            USING (battalion_key)
        WHERE incident_number IS NOT NULL AND exposure_number IS NOT NULL
        QUALIFY rank() OVER (
            PARTITION BY incident_number, exposure_number
            ORDER BY data_as_of_dttm DESC NULLS LAST) = 1),
    migrated AS (
        SELECT * REPLACE (
            date_day AS incident_date, strftime(date_day, '%Y%m%d')::INT AS incident_time_key,
            md5(district_name) AS district_key, md5(battalion_name) AS battalion_key)
        FROM newest ANTI JOIN today USING (incident_number, exposure_number)
        QUALIFY count(*) OVER (PARTITION BY incident_number, exposure_number) = 1)
    SELECT *, 'current' AS origin FROM today
    UNION ALL
    SELECT {", ".join(models.FACT_COLUMNS)}, 'archive' FROM migrated"""
