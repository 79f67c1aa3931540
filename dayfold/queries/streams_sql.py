"""Batch DuckDB SQL queries that reproduce the final results of :mod:`.streams`."""

from dayfold.queries.documents_sql import document_ctes
from dayfold.queries.loading_sql import INITIAL_ROW_COUNTS, STAGED_DATES, load_ctes
from dayfold.queries.staging_sql import type_scale

STREAM_INGEST_AVAILABLE = f"""
WITH {load_ctes(*STAGED_DATES)}
SELECT feed, calc_dt, coalesce(outcomes.hist_rows, given.hist_rows) AS hist_rows, column_count
FROM ({INITIAL_ROW_COUNTS}) given FULL JOIN outcomes USING (feed, calc_dt)
JOIN (SELECT feed, (count(*) + 1)::INT AS column_count FROM final_types WHERE column_name <> 'calc_dt' GROUP BY feed)
    USING (feed)
WHERE coalesce(outcomes.hist_rows, given.hist_rows) > 0
"""

_ALL_LINES = "(FROM stage_lines UNION ALL BY NAME FROM late_lines ANTI JOIN stage_lines USING (file_path))"
_INITIAL_VALUES = " UNION ALL ".join(
    f"""SELECT '{feed.upper()}' AS feed, calc_dt::DATE AS calc_dt, column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {feed}_hist) ON COLUMNS(* EXCLUDE calc_dt)
        INTO NAME column_name VALUE value)"""
    for feed in ("asset", "client", "invoice", "lease")
)

STREAM_INGEST_RETRACTION = f"""
WITH {load_ctes(*STAGED_DATES, reload=True, lines=_ALL_LINES)},
held AS (
    FROM ({_INITIAL_VALUES}) ANTI JOIN (FROM outcomes WHERE status = 'LOADED') USING (feed, calc_dt)
    UNION ALL
    SELECT stored_records.feed, stored_records.calc_dt, column_name, value
    FROM stored_records JOIN cells USING (file_path, line_no)
)
SELECT feed, calc_dt, column_name, target_type AS data_type, coalesce(outcomes.hist_rows, given.hist_rows) AS hist_rows,
    count(value) AS non_null,
    sum(CASE {type_scale("target_type")}
        {" ".join(f"WHEN {scale} THEN value::DECIMAL(38,{scale})::DECIMAL(38,15)" for scale in range(16))}
    END)::DOUBLE AS value_total
FROM ({INITIAL_ROW_COUNTS}) given FULL JOIN outcomes USING (feed, calc_dt)
JOIN final_types USING (feed) LEFT JOIN held USING (feed, calc_dt, column_name)
WHERE coalesce(outcomes.hist_rows, given.hist_rows) > 0 AND column_name <> 'calc_dt' GROUP BY ALL
"""

STREAM_DELTA_STATE = """
SELECT asset_id, calc_dt, loaded_at, vin, interest_rate, garagestate, sold_dt
FROM vehicle_raw QUALIFY calc_dt = max(calc_dt) OVER (PARTITION BY asset_id)
"""

STREAM_DOCUMENTS = f"""
WITH {document_ctes()}
SELECT calc_dt, fleetco_id, count(*) AS documents, count(*) FILTER (receivables_count = 0) AS childless,
    sum(receivables_count)::BIGINT AS receivables_count, sum(open_total)::DECIMAL(20,2) AS open_total
FROM built GROUP BY calc_dt, fleetco_id
"""

STREAM_INVOICE_LIFECYCLE = """
SELECT invoicenumber, min(calc_dt) AS first_seen, max(calc_dt) AS last_seen, count(*)::INT AS days_seen,
    arg_min(amount, calc_dt) AS first_open, arg_max(amount, calc_dt) AS last_open,
    max(calc_dt) < max(max(calc_dt)) OVER () AS cleared
FROM (
    SELECT invoicenumber, calc_dt, coalesce(sum(assetinvoiceopenar), 0)::DECIMAL(20,2) AS amount
    FROM invoice_hist WHERE invoicenumber IS NOT NULL GROUP BY ALL
) GROUP BY invoicenumber
"""

STREAM_LOAD_ACTIVITY = """
SELECT (last_load_dttm::DATE - days_back::INT)::TIMESTAMP AS period_start, count(*) AS loads,
    count(*) FILTER (NOT raw_loaded OR NOT hist_loaded) AS failed,
    count(*) FILTER (last_load_dttm::DATE - calc_dt > 1) AS late_loads, max(last_load_dttm) AS last_load_time
FROM (SELECT *, unnest(range(7)) AS days_back FROM load_ledger WHERE last_load_dttm IS NOT NULL) GROUP BY ALL
"""

STREAM_SCHEMA_RUNS = """
SELECT run_start_id, target_table, max(log_id) AS last_log_id, count(column_name) AS columns_checked,
    count(*) FILTER (log_action = 'ADD_COLUMN' AND status = 'SUCCESS') AS columns_added,
    count(*) FILTER (status = 'ERROR') AS errors,
    CASE WHEN errors > 0 THEN 'BLOCKED' WHEN bool_or(column_name IS NULL AND status = 'SUCCESS') THEN 'PASSED'
        ELSE 'UNFINISHED' END AS outcome
FROM (
    SELECT *, max(log_id) FILTER (status = 'STARTED') OVER (PARTITION BY target_table ORDER BY log_id) AS run_start_id
    FROM schema_audit_log
)
WHERE run_start_id IS NOT NULL GROUP BY run_start_id, target_table
"""
