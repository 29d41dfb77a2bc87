"""DuckDB reference SQL for the queries over delivered CSV files."""

from emberline.queries.common_sql import (
    CORE_COLUMNS,
    HAS_KEY,
    KEY_COLUMNS,
    OTHER_FIELDS,
    IS_FACT_ELIGIBLE,
    RAW_COLUMNS,
    WHITESPACE_PATTERN,
    clean_sql,
    fact_after_runs_sql,
    latest_per_key_sql,
    present,
)
from emberline.schema import FIELD_NAMES, FIELD_TYPES, RAW_KEY

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_FIELD_LIST = list(FIELD_NAMES)


def cells(text: str) -> str:
    """Return SQL that splits a CSV record into values, yielding null if blank or badly quoted."""
    return f"""CASE
        WHEN regexp_full_match({text}, '{WHITESPACE_PATTERN}*') THEN NULL
        WHEN regexp_full_match({text}, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(',' || {text}, ',({_CSV_FIELD_PATTERN})', 1)]
        END"""


_TEXT_COLUMNS = ", ".join(
    present(f"cells[list_position(names, '{name}')]") + f" AS {name}"
    for name in FIELD_NAMES
)

PARSED_FILES = f"""
    headers AS (
        SELECT *,
            coalesce([regexp_replace(lower(name), '[^0-9a-z_]', '', 'g')
                      FOR name IN {cells("header_text")}], []) AS names,
            list_has_all({_FIELD_LIST}, names) AND list_has_all(names, {RAW_KEY})
                AND len(names) = list_unique(names) AS loadable
        FROM csv_files),
    records AS (
        SELECT *, {cells("record_text")} AS cells FROM csv_lines LEFT JOIN headers USING (file_id)),
    well_formed AS (
        SELECT file_id, line_id, names, {_TEXT_COLUMNS}
        FROM records WHERE loadable AND len(cells) <= len(names)),
    keyed AS (FROM {clean_sql("well_formed")} WHERE {HAS_KEY})"""

_LAST_SUPPLIED_COLUMNS = ", ".join(
    f"last({name} ORDER BY accepted.run, line_id) FILTER (list_contains(names, '{name}')) AS {name}"
    for name in FIELD_NAMES
    if name not in RAW_KEY
)
_PASSES_WATERMARK = (
    "(mark IS NULL OR data_as_of > mark OR NOT list_contains(names, 'data_as_of'))"
)

_LOAD_CTES = f"""
    WITH RECURSIVE {PARSED_FILES},
    runs AS (
        SELECT file_id, received_at, row_number() OVER (ORDER BY received_at, file_id) AS run
        FROM csv_files),
    marks AS (
        SELECT 1::BIGINT AS run, NULL::TIMESTAMP AS mark
        UNION ALL
        SELECT run + 1,
            CASE WHEN EXISTS (FROM keyed WHERE keyed.file_id = runs.file_id AND {_PASSES_WATERMARK})
                THEN received_at ELSE mark END
        FROM marks JOIN runs USING (run)),
    accepted AS (FROM keyed JOIN runs USING (file_id) JOIN marks USING (run) WHERE {_PASSES_WATERMARK}),
    raw_by_run AS (
        SELECT done.run, {KEY_COLUMNS}, {_LAST_SUPPLIED_COLUMNS}, max(received_at) AS data_loaded_at_dttm
        FROM accepted JOIN (SELECT DISTINCT run FROM accepted) AS done ON accepted.run <= done.run
        GROUP BY done.run, {KEY_COLUMNS})"""

ELT_END_TO_END = f"{_LOAD_CTES} FROM {fact_after_runs_sql('raw_by_run')}"

ELT_RUN_STATUS = f"""
    {_LOAD_CTES},
    qualifying AS (FROM raw_by_run WHERE {IS_FACT_ELIGIBLE}),
    latest_days AS (SELECT run, max(incidentdate) AS latest FROM qualifying GROUP BY run),
    taken AS (
        FROM qualifying WHERE incidentdate >= ALL (
            SELECT latest FROM latest_days WHERE latest_days.run < qualifying.run)),
    fact_by_run AS (
        SELECT runs.run, incidentdate, supervisordistrict, battalion
        FROM taken JOIN runs ON taken.run <= runs.run
        QUALIFY row_number() OVER (PARTITION BY runs.run, {KEY_COLUMNS} ORDER BY taken.run DESC) = 1),
    failures AS ({" UNION ALL ".join(
        f"SELECT DISTINCT run FROM fact_by_run ANTI JOIN raw_by_run USING (run, {dimension_column})"
        for dimension_column in ("incidentdate", "supervisordistrict", "battalion"))}),
    counted AS (
        SELECT file_id, file_name, run, loadable,
            regexp_full_match(coalesce(header_text, ''), '{WHITESPACE_PATTERN}*') AND NOT EXISTS (
                FROM csv_lines WHERE csv_lines.file_id = headers.file_id
                    AND NOT regexp_full_match(record_text, '{WHITESPACE_PATTERN}*')) AS is_empty,
            (SELECT count(*) FROM csv_lines WHERE csv_lines.file_id = headers.file_id) AS n_read,
            (SELECT count(*) FROM keyed WHERE keyed.file_id = headers.file_id) AS n_keyed,
            (SELECT count(*) FROM accepted WHERE accepted.file_id = headers.file_id) AS n_accepted
        FROM headers JOIN runs USING (file_id))
    SELECT file_id, file_name,
        CASE WHEN is_empty THEN 'empty' WHEN NOT loadable THEN 'refused'
            WHEN n_accepted > 0 THEN 'loaded' ELSE 'nothing_new' END AS status,
        n_read AS records_read, n_read - n_keyed AS records_rejected,
        n_keyed - n_accepted AS records_skipped, n_accepted AS records_accepted,
        (SELECT count(DISTINCT ({KEY_COLUMNS})) FROM accepted WHERE accepted.run <= counted.run)
            AS raw_rows,
        (SELECT count(*) FROM fact_by_run WHERE fact_by_run.run = counted.run) AS fact_rows,
        if(status = 'loaded', coalesce(n_failed, 0), NULL)::INT AS failed_checks,
        status = 'refused' OR coalesce(failed_checks, 0) > 0 AS run_failed
    FROM counted
    LEFT JOIN (SELECT run, count(*) AS n_failed FROM failures GROUP BY run) USING (run)"""

CSV_LOAD_RAW = (
    f"{_LOAD_CTES} SELECT {RAW_COLUMNS} FROM {latest_per_key_sql('raw_by_run', 'run')}"
)

CSV_SCAN = f"WITH {PARSED_FILES} SELECT file_id, {CORE_COLUMNS}, {OTHER_FIELDS} FROM well_formed"

CSV_REJECTED_RECORDS = f"""
    WITH {PARSED_FILES}
    SELECT line_id, file_id,
        CASE
            WHEN loadable IS NULL THEN 'unknown_file'
            WHEN NOT loadable THEN 'file_refused'
            WHEN regexp_full_match(record_text, '{WHITESPACE_PATTERN}*') THEN 'blank'
            WHEN cells IS NULL OR len(cells) > len(names) THEN 'malformed'
            ELSE 'missing_key'
        END AS reason,
        record_text
    FROM records ANTI JOIN keyed USING (line_id)"""

CREATE_TYPED_TABLE = f"""
    WITH {PARSED_FILES},
    columns AS (
        SELECT file_id, len(names) AS width,
            unnest(range(1, len(names) + 2))::INT AS ordinal,
            unnest(names || ['data_loaded_at_dttm']) AS column_name
        FROM headers WHERE len(names) > 0)
    SELECT file_id, ordinal, column_name,
        CASE WHEN ordinal > width THEN 'timestamp_ntz'
            ELSE coalesce((MAP {FIELD_TYPES})[column_name], 'string') END AS column_type,
        list_contains({RAW_KEY}, column_name) AS is_key,
        column_name != '' AND count(*) OVER (PARTITION BY file_id, column_name) = 1 AS is_usable
    FROM columns"""

HEADER_DRIFT_CHECK = f"""
    WITH {PARSED_FILES}
    SELECT file_id, file_name, loadable,
        list_sort(list_distinct([n FOR n IN names IF NOT list_contains({_FIELD_LIST}, n)]))
            AS unknown_columns,
        list_sort([n FOR n IN {_FIELD_LIST} IF NOT list_contains(names, n)]) AS missing_columns,
        list_sort(list_distinct([n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1]))
            AS repeated_columns,
        (SELECT count(*) FROM csv_lines WHERE csv_lines.file_id = headers.file_id) AS records
    FROM headers"""

REDELIVERED_RECORDS = """
    SELECT file_id, count(*) AS records, count(*) FILTER (nth_file > 1) AS resent,
        min(nth_file) > 1 AS is_all_resent
    FROM (SELECT file_id,
              dense_rank() OVER (PARTITION BY record_text ORDER BY received_at, file_id) AS nth_file
          FROM csv_lines JOIN csv_files USING (file_id))
    GROUP BY file_id"""
