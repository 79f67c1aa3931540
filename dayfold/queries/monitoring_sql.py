"""DuckDB SQL equivalents of the queries in :mod:`.monitoring`."""

LOAD_SUMMARY = """
SELECT calc_dt, count(*) AS total_loads, count(*) FILTER (raw_loaded) AS raw_loaded,
    count(*) FILTER (hist_loaded) AS hist_loaded, count(*) FILTER (raw_loaded AND hist_loaded) AS succeeded,
    count(*) FILTER (NOT raw_loaded OR NOT hist_loaded) AS failed
FROM load_ledger GROUP BY calc_dt
"""

RECENT_ACTIVITY = """
SELECT base_name, count(*) FILTER (recent) AS recent_loads, max(last_load_dttm) FILTER (recent) AS last_load_time
FROM (SELECT *, last_load_dttm >= TIMESTAMP '2025-04-24 03:00:00' AS recent FROM load_ledger)
GROUP BY ROLLUP (base_name)
"""

LEDGER_REPORT = """
SELECT calc_dt,
    row_number() OVER (PARTITION BY calc_dt ORDER BY last_load_dttm DESC NULLS FIRST, base_name, stage_path)
        AS report_order,
    base_name, stage_path, raw_table, hist_table, raw_loaded, hist_loaded, last_load_dttm
FROM load_ledger
"""

FEED_GAPS = """
WITH expected AS (
    SELECT base_name,
        unnest(generate_series(min(calc_dt), (SELECT max(calc_dt) FROM load_ledger), INTERVAL 1 DAY))::DATE AS calc_dt
    FROM load_ledger GROUP BY base_name
),
uncovered AS (
    SELECT base_name, calc_dt, count(stage_path) > 0 AS attempted,
        calc_dt - (row_number() OVER (PARTITION BY base_name ORDER BY calc_dt))::INT AS run
    FROM expected LEFT JOIN load_ledger USING (base_name, calc_dt)
    GROUP BY base_name, calc_dt HAVING count(*) FILTER (raw_loaded AND hist_loaded) = 0
)
SELECT base_name, min(calc_dt) AS gap_start, max(calc_dt) AS gap_end, count(*)::INT AS gap_days,
    (count(*) FILTER (attempted))::INT AS attempted_days
FROM uncovered GROUP BY base_name, run
"""

LEDGER_RESET = """
SELECT calc_dt, stage_path, base_name, raw_loaded, if(reopened, false, hist_loaded) AS hist_loaded, enable_ind,
    last_load_dttm, if(reopened, TIMESTAMP '2025-05-02 00:00:00', last_update_dttm) AS last_update_dttm
FROM (
    SELECT *, hist_loaded AND enable_ind = 'Y'
        AND calc_dt > max(calc_dt) FILTER (raw_loaded AND NOT hist_loaded) OVER (PARTITION BY base_name) AS reopened
    FROM load_ledger
)
"""

STATUS_VIEW = """
SELECT log_id, row_number() OVER (ORDER BY execution_timestamp DESC, log_id DESC) AS report_order, target_table,
    column_name, CASE status WHEN 'SUCCESS' THEN 'PASS' WHEN 'ERROR' THEN 'FAIL' ELSE 'NOTICE' END AS outcome,
    execution_timestamp, error_message
FROM schema_audit_log WHERE target_table LIKE '%REPAIRS%'
"""

LATEST_RUN = """
SELECT log_id, target_table, run_start_id, column_name, log_action, status,
    bool_or(status = 'ERROR') OVER (PARTITION BY target_table) AS blocked
FROM (
    SELECT *, max(log_id) FILTER (status = 'STARTED') OVER (PARTITION BY target_table) AS run_start_id
    FROM schema_audit_log
)
WHERE log_id >= run_start_id
"""
