"""DuckDB reference SQL for the loading queries."""

from emberline.queries.common_sql import (
    ALL_FIELDS,
    CLEAN_FEED,
    CORE_COLUMNS,
    HAS_KEY,
    KEY_COLUMNS,
    LATEST_CHANGES,
    OTHER_FIELDS,
    RAW_COLUMNS,
    latest_per_key_sql,
    upsert_rows_sql,
)
from emberline.schema import CORE_FIELDS, FIELD_TYPES, RAW_KEY, TIMESTAMP

COERCE_BY_TYPE_MAP = f"SELECT row_id, {CORE_COLUMNS}, {OTHER_FIELDS} FROM {CLEAN_FEED}"

FILTER_NEWER_THAN_MARK = f"""
    SELECT row_id, drop_at, {KEY_COLUMNS}, data_as_of, (SELECT max(data_as_of) FROM incident_store) AS mark
    FROM {CLEAN_FEED} WHERE mark IS NULL OR data_as_of > mark"""

INITIAL_LOAD = f"""
    WITH keyed AS (
        SELECT *, (SELECT max(drop_at) FROM incident_feed) AS data_loaded_at_dttm
        FROM {CLEAN_FEED} WHERE {HAS_KEY})
    SELECT {RAW_COLUMNS} FROM {latest_per_key_sql("keyed", "drop_at", "row_id")}"""

# Simulate the daily loads, assuming every feed drop arrives after the store's last load.
_DAILY_LOAD_CTES = f"""
    WITH RECURSIVE feed AS (
        SELECT *, dense_rank() OVER (ORDER BY drop_at) AS run FROM {CLEAN_FEED}),
    marks AS (
        SELECT 1::BIGINT AS run, max(data_loaded_at_dttm) AS mark FROM incident_store
        UNION ALL
        SELECT run + 1,
            coalesce(max(drop_at) FILTER ({HAS_KEY} AND (mark IS NULL OR data_as_of > mark)), mark)
        FROM marks JOIN feed USING (run) GROUP BY run, mark),
    judged AS (
        SELECT *, drop_at AS data_loaded_at_dttm,
            CASE WHEN NOT {HAS_KEY} THEN 'keyless'
                WHEN mark IS NULL OR data_as_of > mark THEN 'accepted' ELSE 'skipped' END AS fate
        FROM feed JOIN marks USING (run)),
    accepted AS (FROM judged WHERE fate = 'accepted'),
    winners AS (
        SELECT {ALL_FIELDS}, data_loaded_at_dttm FROM {latest_per_key_sql("accepted", "run", "row_id")}),
    loaded AS (FROM {upsert_rows_sql("incident_store", "winners")})"""

INCREMENTAL_LOAD = f"{_DAILY_LOAD_CTES} SELECT {RAW_COLUMNS} FROM loaded"

LOAD_BY_EDIT_TIME = f"""
    WITH RECURSIVE feed AS (
        SELECT *, drop_at AS data_loaded_at_dttm FROM {CLEAN_FEED} WHERE {HAS_KEY}),
    history AS (
        SELECT {KEY_COLUMNS}, NULL::TIMESTAMP AS drop_at, NULL::BIGINT AS row_id, data_as_of AS edited,
            data_loaded_at_dttm AS loaded
        FROM (SELECT DISTINCT {KEY_COLUMNS} FROM feed) LEFT JOIN incident_store USING ({KEY_COLUMNS})
        UNION ALL
        SELECT {KEY_COLUMNS}, feed.drop_at, feed.row_id, data_as_of, feed.drop_at
        FROM history JOIN feed USING ({KEY_COLUMNS})
        WHERE feed.drop_at > coalesce(history.drop_at, '-infinity')
            AND (edited IS NULL OR data_as_of > edited OR data_as_of > loaded)
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY feed.drop_at, feed.row_id DESC) = 1),
    winners AS {latest_per_key_sql("(FROM feed SEMI JOIN history USING (row_id))", "drop_at")}
    SELECT {RAW_COLUMNS} FROM {upsert_rows_sql("incident_store", "winners")}"""

LOAD_RUN_LOG = f"""
    {_DAILY_LOAD_CTES},
    first_runs AS (
        SELECT {KEY_COLUMNS}, min(run) AS first_run
        FROM (SELECT {KEY_COLUMNS}, run FROM accepted UNION ALL SELECT {KEY_COLUMNS}, 0 FROM incident_store)
        GROUP BY ALL)
    SELECT drop_at, mark, count(*) AS rows_read,
        count(*) FILTER (fate = 'keyless') AS rows_keyless,
        count(*) FILTER (fate = 'skipped') AS rows_skipped,
        count(*) FILTER (fate = 'accepted') AS rows_accepted,
        count(DISTINCT ({KEY_COLUMNS})) FILTER (fate = 'accepted' AND first_run = run) AS keys_inserted,
        count(DISTINCT ({KEY_COLUMNS})) FILTER (fate = 'accepted' AND first_run < run) AS keys_updated,
        (SELECT count(*) FROM first_runs WHERE first_run <= run) AS raw_rows,
        bool_or(fate = 'accepted') AS rebuild_star
    FROM judged LEFT JOIN first_runs USING ({KEY_COLUMNS}) GROUP BY drop_at, mark, run"""

ROWS_LOST_TO_MARK = f"""
    {_DAILY_LOAD_CTES}
    SELECT row_id, drop_at, {KEY_COLUMNS}, judged.data_as_of, loaded.data_as_of AS stored_data_as_of,
        CASE WHEN loaded.data_loaded_at_dttm IS NULL THEN 'key_absent'
            WHEN judged.data_as_of > coalesce(loaded.data_as_of, '-infinity') THEN 'newer_version'
        END AS reason
    FROM judged LEFT JOIN loaded USING ({KEY_COLUMNS}) WHERE fate = 'skipped' AND reason IS NOT NULL"""

LAST_WRITE_WINS = f"""
    SELECT {CORE_COLUMNS}, change_id, batch_at, versions
    FROM {LATEST_CHANGES}
    JOIN (SELECT {KEY_COLUMNS}, count(DISTINCT change_id) AS versions FROM incident_changes GROUP BY ALL)
        USING ({KEY_COLUMNS})"""

_VALUE_FIELDS = [name for name in CORE_FIELDS if name not in RAW_KEY]


def upsert_changes_sql(changes: str) -> str:
    """Return SQL that upserts one change per key into the store, updating only supplied fields."""
    return f"""
    WITH changed AS (
        SELECT *, batch_at AS data_loaded_at_dttm
        FROM {changes}
        LEFT JOIN (
            SELECT * EXCLUDE ({", ".join(_VALUE_FIELDS)}, data_loaded_at_dttm) FROM incident_store)
            USING ({KEY_COLUMNS}))
    SELECT {RAW_COLUMNS} FROM {upsert_rows_sql("incident_store", "changed")}"""


UPSERT_BY_KEY = upsert_changes_sql(LATEST_CHANGES)

UPSERT_NEWEST_WINS = f"""
    WITH candidates AS (
        SELECT *, count(change_id) OVER of_key AS changes, count(*) OVER of_key AS rivals
        FROM (FROM incident_store UNION ALL BY NAME
              SELECT *, batch_at AS data_loaded_at_dttm FROM incident_changes)
        WINDOW of_key AS (PARTITION BY {KEY_COLUMNS}))
    SELECT {CORE_COLUMNS}, data_loaded_at_dttm,
        CASE WHEN changes = 0 THEN 'untouched' WHEN changes = rivals THEN 'inserted'
            WHEN change_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
    FROM {latest_per_key_sql("candidates", "data_as_of", "batch_at", "change_id")}"""


def _changed_field_sql(name: str) -> str:
    template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')"
        if FIELD_TYPES[name] == TIMESTAMP
        else "{}::VARCHAR"
    )
    old = f"incident_store.{name}"
    new = f"latest.{name}"
    return f"""
        SELECT {KEY_COLUMNS}, '{name}' AS column_name,
            {template.format(old)} AS old_value, {template.format(new)} AS new_value, change_id
        FROM incident_store JOIN latest USING ({KEY_COLUMNS}) WHERE {old} IS DISTINCT FROM {new}"""


CHANGE_CAPTURE = f"WITH latest AS {LATEST_CHANGES}" + " UNION ALL ".join(
    map(_changed_field_sql, _VALUE_FIELDS)
)

_TRACKED_COLUMNS = """
    incidentdate, battalion, supervisordistrict, primarysituation, suppressionunits,
    numberofalarms"""

INCIDENT_HISTORY = f"""
    WITH states AS (
        FROM (FROM incident_changes UNION ALL BY NAME
              SELECT *, data_loaded_at_dttm AS batch_at FROM incident_store)
        QUALIFY row_number() OVER (
            PARTITION BY {KEY_COLUMNS}, batch_at ORDER BY change_id DESC NULLS LAST) = 1),
    openings AS (
        FROM states
        QUALIFY json_array({_TRACKED_COLUMNS}) IS DISTINCT FROM
            lag(json_array({_TRACKED_COLUMNS})) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_at))
    SELECT {KEY_COLUMNS}, (row_number() OVER in_time)::INT AS version, batch_at AS valid_from,
        lead(batch_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current, {_TRACKED_COLUMNS}
    FROM openings WINDOW in_time AS (PARTITION BY {KEY_COLUMNS} ORDER BY batch_at)"""
