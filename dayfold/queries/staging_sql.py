"""DuckDB SQL equivalents of :mod:`.staging`, computed from the individual values in the stage archive."""


def spelled(value: str) -> str:
    """Return SQL that infers the type category of the string expression ``value``."""
    return rf"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN lower({value}) IN ('true', 'false') THEN 'boolean'
        WHEN regexp_full_match({value}, '-?([0-9]+|[0-9]*\.[0-9]+)') THEN 'number'
        WHEN try_cast({value} AS TIMESTAMP) IS NULL THEN 'text'
        WHEN regexp_full_match({value}, '\d\d\d\d-\d\d-\d\d') THEN 'date'
        WHEN regexp_full_match({value}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?')
            THEN 'timestamp'
        ELSE 'text' END"""


def type_size(type_expr: str) -> str:
    """Return SQL for the precision or length of the type named by ``type_expr``."""
    return rf"if({type_expr} = 'bigint', 18, try_cast(regexp_extract({type_expr}, '\((\d+)', 1) AS INT))"


def type_scale(type_expr: str) -> str:
    """Return SQL for the scale of the type named by ``type_expr`` (null for non-numeric types)."""
    return rf"if({type_expr} = 'bigint', 0, try_cast(regexp_extract({type_expr}, ',(\d+)', 1) AS INT))"


def fits(type_expr: str) -> str:
    """Return a SQL predicate that checks whether a cell's value fits the type named by ``type_expr``.

    A number fits if its digits, zero-padded to the type's width, sort below 99...95, where rounding overflows.
    """
    integer_digits = f"({type_size(type_expr)} - {type_scale(type_expr)})"
    return f"""CASE
        WHEN value IS NULL OR {type_expr} = 'string' THEN true
        WHEN {type_expr} LIKE 'varchar%' THEN length(value) <= {type_size(type_expr)}
        WHEN {type_expr} = 'boolean' THEN spelled = 'boolean'
        WHEN {type_expr} IN ('date', 'timestamp_ntz') THEN spelled IN ('date', 'timestamp')
        ELSE spelled = 'number' AND length(whole) <= {integer_digits}
            AND lpad(whole, {integer_digits}, '0') || fraction < repeat('9', {type_size(type_expr)}) || '5' END"""


def is_breaking_type_change(source: str, target: str) -> str:
    """Return a SQL predicate for a narrowing conversion from type ``source`` to ``target``, regardless of the values."""
    return f"""coalesce(
        {type_scale(source)} > {type_scale(target)}
        OR {type_size(source)} - {type_scale(source)} > {type_size(target)} - {type_scale(target)}
        OR ({source} LIKE 'varchar%' AND {target} LIKE 'varchar%' AND {type_size(source)} > {type_size(target)})
        OR ({source} = 'timestamp_ntz' AND {target} = 'date'), false)"""


_HISTORY_TYPES = " UNION ALL ".join(
    f"""SELECT '{feed.upper()}' AS feed, column_name, CASE column_type
            WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
        END AS target_type
    FROM (DESCRIBE {feed}_hist) WHERE column_name <> 'calc_dt'"""
    for feed in ("asset", "client", "invoice", "lease")
)

STAGE_CTES = rf"""
files AS MATERIALIZED (
    SELECT file_path, split_part(file_path, '/', 3) AS file_name,
        try_cast(replace(split_part(file_path, '/', 2), '_', '-') AS DATE) AS calc_dt,
        upper(regexp_replace(split_part(file_name, '.', 1), '_(\d{{8}})*$', '')) AS feed,
        string_split(lower(nullif(ltrim(max(line_text) FILTER (line_no = 1), chr(65279)), '')), '|') AS names
    FROM stage_lines
    WHERE regexp_full_match(file_path, '\d{{4}}_\d\d/\d{{4}}_\d\d_\d\d/[^/]+') AND calc_dt IS NOT NULL
    GROUP BY file_path
),
file_columns AS MATERIALIZED (
    SELECT file_path, feed, calc_dt, column_name, list_position(names, column_name) AS place
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM files)
),
records AS MATERIALIZED (
    SELECT file_path, feed, calc_dt, line_no, line_text, names, string_split(line_text, '|') AS fields,
        len(fields) <> len(names) AS ragged
    FROM stage_lines JOIN files USING (file_path)
    WHERE names IS NOT NULL AND line_no > 1 AND line_text <> ''
),
cells AS MATERIALIZED (
    SELECT file_path, feed, calc_dt, line_no, column_name, value, {spelled("value")} AS spelled,
        ltrim(split_part(value, '.', 1), '-0') AS whole, split_part(value, '.', 2) AS fraction
    FROM (
        SELECT file_path, line_no, nullif(unnest(fields), '') AS value, generate_subscripts(fields, 1) AS place
        FROM records WHERE NOT ragged
    ) JOIN file_columns USING (file_path, place)
),
value_types AS (
    SELECT feed, calc_dt, column_name, count(*) AS non_null, CASE
        WHEN bool_and(spelled = 'boolean') THEN 'boolean'
        WHEN bool_and(spelled = 'number' AND NOT regexp_matches(value, '^-?0\d'))
            AND greatest(max(length(whole)), 1) + max(length(fraction)) <= 38
            THEN printf('decimal(%d,%d)', greatest(max(length(whole)), 1) + max(length(fraction)),
                max(length(fraction)))
        WHEN bool_and(spelled = 'date') THEN 'date'
        WHEN bool_and(spelled IN ('date', 'timestamp')) THEN 'timestamp_ntz' END AS data_type
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
inferred AS MATERIALIZED (
    SELECT feed, calc_dt, column_name,
        row_number() OVER (PARTITION BY feed, calc_dt ORDER BY first_seen) AS column_order,
        coalesce(data_type, 'string') AS data_type, coalesce(non_null, 0) AS non_null
    FROM (SELECT feed, calc_dt, column_name, min((file_path, place)) AS first_seen FROM file_columns GROUP BY ALL)
    LEFT JOIN value_types USING (feed, calc_dt, column_name)
),
forced AS MATERIALIZED (
    SELECT i.feed, i.calc_dt, i.column_name, i.data_type AS inferred_type,
        if(o.data_type = 'VARCHAR', 'string', replace(lower(o.data_type), 'number', 'decimal')) AS applied_type,
        try_cast(o.start_dt AS DATE) AS start_dt, non_null
    FROM inferred i JOIN type_overrides o ON o.table_name = i.feed AND o.column_name = upper(i.column_name)
    WHERE schema_name = 'LANDING' AND calc_dt BETWEEN try_cast(o.start_dt AS DATE) AND try_cast(end_dt AS DATE)
        AND regexp_full_match(o.data_type, 'NUMBER\(\d+,\d+\)|VARCHAR(\(\d+\))?|BOOLEAN|DATE|TIMESTAMP_NTZ')
    QUALIFY row_number() OVER (PARTITION BY feed, calc_dt, i.column_name ORDER BY o.start_dt DESC) = 1
),
history_types AS MATERIALIZED ({_HISTORY_TYPES}),
history_misfits AS (
    SELECT * FROM cells JOIN history_types USING (feed, column_name) WHERE NOT {fits("target_type")}
),
verdicts AS (
    SELECT feed, calc_dt, column_name, column_order, data_type AS source_type, target_type, CASE
        WHEN target_type IS NULL THEN 'NEW'
        WHEN misfits > 0 OR {is_breaking_type_change("data_type", "target_type")} THEN 'BREAKING'
        ELSE 'COMPATIBLE' END AS verdict
    FROM inferred
    LEFT JOIN history_types USING (feed, column_name)
    LEFT JOIN (SELECT feed, calc_dt, column_name, count(*) AS misfits FROM history_misfits GROUP BY ALL)
        USING (feed, calc_dt, column_name)
    WHERE feed IN (SELECT feed FROM history_types)
),
finished AS (SELECT DISTINCT base_name AS feed, calc_dt FROM load_ledger WHERE raw_loaded AND hist_loaded)"""


def field(name: str, data_type: str = "VARCHAR") -> str:
    """Return a SELECT expression that extracts the named field from a record and casts it to ``data_type``."""
    return f"try_cast(nullif(fields[list_position(names, '{name}')], '') AS {data_type}) AS {name}"


STAGE_DISCOVER = f"""
WITH {STAGE_CTES}
SELECT file_path, file_name, calc_dt, feed, feed || strftime(calc_dt, '_%Y%m%d_RAW') AS raw_table,
    NOT EXISTS (FROM finished f WHERE f.feed = files.feed AND f.calc_dt = files.calc_dt) AS pending
FROM files
"""

FILE_QUARANTINE = f"""
WITH {STAGE_CTES}
SELECT file_path, coalesce(max(len(files.names)), 0) AS column_count, count(line_no) AS record_count,
    count(*) FILTER (ragged) AS ragged_count,
    CASE WHEN column_count = 0 THEN 'QUARANTINED' WHEN ragged_count > 0 THEN 'RAGGED'
        WHEN record_count = 0 THEN 'HEADER_ONLY' ELSE 'VALID' END AS status
FROM files LEFT JOIN records USING (file_path) GROUP BY file_path
"""

CSV_INFER_SCHEMA = f"WITH {STAGE_CTES} SELECT * FROM inferred"

TYPE_OVERRIDE = f"""
WITH {STAGE_CTES}
SELECT forced.*, count(*) FILTER (NOT {fits("applied_type")}) AS misfit_count
FROM forced LEFT JOIN cells USING (feed, calc_dt, column_name) GROUP BY ALL
"""

SCHEMA_DRIFT_GATE = f"""
WITH {STAGE_CTES},
classed AS (
    SELECT feed, calc_dt, column_name, value, CASE
        WHEN NOT {fits("target_type")}
            THEN if(spelled = 'number' AND {type_scale("target_type")} IS NOT NULL, 'overflowing', 'unreadable')
        WHEN length(rtrim(fraction, '0')) > {type_scale("target_type")} THEN 'truncated'
        WHEN target_type = 'date' AND try_cast(value AS TIMESTAMP) <> try_cast(value AS DATE) THEN 'truncated'
        END AS problem
    FROM inferred JOIN history_types USING (feed, column_name) LEFT JOIN cells USING (feed, calc_dt, column_name)
    WHERE target_type <> 'string'
)
SELECT feed, calc_dt, column_name, count(value) AS non_null, count(*) FILTER (problem = 'unreadable') AS unreadable,
    count(*) FILTER (problem = 'overflowing') AS overflowing, count(*) FILTER (problem = 'truncated') AS truncated
FROM classed GROUP BY ALL
"""

REJECTED_RECORDS = f"""
WITH {STAGE_CTES}
SELECT file_path, line_no, column_name, 'MISFIT' AS reason, value AS bad_text FROM history_misfits
UNION ALL
SELECT file_path, line_no, NULL, 'RAGGED', line_text FROM records WHERE ragged
"""

SCHEMA_TIMELINE = f"""
WITH {STAGE_CTES},
steps AS (
    SELECT *, lag(calc_dt) OVER (PARTITION BY feed ORDER BY calc_dt) AS previous_dt
    FROM (SELECT DISTINCT feed, calc_dt FROM file_columns)
)
SELECT s.feed, s.calc_dt, column_name, previous_dt,
    CASE WHEN previous_dt IS NULL THEN 'INITIAL' WHEN max(c.calc_dt) = s.calc_dt THEN 'ADDED'
        ELSE 'DROPPED' END AS change_kind
FROM steps s JOIN file_columns c ON c.feed = s.feed AND c.calc_dt IN (s.calc_dt, s.previous_dt)
GROUP BY s.feed, s.calc_dt, column_name, previous_dt HAVING count(DISTINCT c.calc_dt) = 1
"""

RECONCILE_SCHEMA_DRY_RUN = (
    f"WITH {STAGE_CTES} SELECT * EXCLUDE (column_order) FROM verdicts"
)

RECONCILE_SCHEMA_APPLY = f"""
WITH {STAGE_CTES},
latest AS (
    SELECT *, bool_or(verdict = 'BREAKING') OVER (PARTITION BY feed, calc_dt) AS broken
    FROM verdicts QUALIFY calc_dt = max(calc_dt) OVER (PARTITION BY feed)
),
entries AS (
    SELECT DISTINCT feed, 0 AS step, NULL AS column_name, 'INFO' AS log_action, 'STARTED' AS status FROM latest
    UNION ALL
    SELECT feed, column_order, upper(column_name),
        CASE verdict WHEN 'NEW' THEN 'ADD_COLUMN' WHEN 'BREAKING' THEN 'ERROR' ELSE 'INFO' END,
        CASE WHEN verdict = 'BREAKING' THEN 'ERROR' WHEN verdict = 'NEW' AND broken THEN 'INFO' ELSE 'SUCCESS' END
    FROM latest
    UNION ALL
    SELECT feed, count(*) + 1, NULL, 'INFO', if(broken, 'WARNING', 'SUCCESS') FROM latest GROUP BY feed, broken
)
SELECT (SELECT coalesce(max(log_id), 0) FROM schema_audit_log) + row_number() OVER (ORDER BY feed, step) AS log_id,
    feed || '_HIST' AS target_table, column_name, log_action, status
FROM entries
"""
