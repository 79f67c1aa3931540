"""DuckDB SQL equivalents of the exact queries in :mod:`.quality`. Approximate ones are tested against error bounds."""

from itertools import combinations

from dayfold.queries.documents_sql import as_number
from dayfold.queries.histories_sql import vehicle_snapshots
from dayfold.queries.loading_sql import INITIAL_ROW_COUNTS
from dayfold.queries.staging_sql import STAGE_CTES, type_scale, type_size

_KEYED_ROWS = """keyed AS (
    SELECT 'asset_hist' AS table_name, calc_dt, calcdate, clientnumber, assetnumber, NULL::BIGINT AS invoicenumber,
        (clientnumber || assetnumber) IS NOT NULL AS complete, to_json(t)::VARCHAR AS content FROM asset_hist t
    UNION ALL
    SELECT 'lease_hist', calc_dt, calcdate, clientnumber, assetnumber, NULL,
        (clientnumber || assetnumber) IS NOT NULL, to_json(t) FROM lease_hist t
    UNION ALL
    SELECT 'client_hist', calc_dt, calcdate, clientid, NULL, NULL, clientid IS NOT NULL, to_json(t) FROM client_hist t
    UNION ALL
    SELECT 'invoice_hist', calc_dt, calcdate, clientnumber::VARCHAR, assetnumber::VARCHAR, invoicenumber,
        (clientnumber::VARCHAR || assetnumber || invoicenumber) IS NOT NULL, to_json(t) FROM invoice_hist t
),
tables AS (SELECT unnest(['asset_hist', 'client_hist', 'invoice_hist', 'lease_hist']) AS table_name)"""

QUALITY_SUITE = f"""
WITH {_KEYED_ROWS},
counts AS (
    SELECT table_name, count(calc_dt) AS NOT_EMPTY, count(*) FILTER (NOT complete) AS KEY_FILLED,
        count(*) FILTER (complete) - count(DISTINCT (clientnumber, assetnumber, invoicenumber)) FILTER (complete)
            AS KEY_UNIQUE,
        count(*) FILTER (calcdate IS DISTINCT FROM calc_dt) AS SOURCE_DATE,
        (SELECT count(*) FROM load_ledger l WHERE l.calc_dt = DATE '2025-04-29' AND raw_loaded AND hist_loaded
            AND base_name || '_HIST' = upper(table_name)) AS LOAD_FINISHED
    FROM tables LEFT JOIN (FROM keyed WHERE calc_dt = DATE '2025-04-29') USING (table_name) GROUP BY table_name
)
SELECT *, if((observed > 0) = (check_name IN ('NOT_EMPTY', 'LOAD_FINISHED')), 'PASS', 'FAIL') AS status
FROM counts UNPIVOT (observed FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
"""

RECONCILE_COUNTS = f"""
WITH {STAGE_CTES},
counts AS (
    SELECT feed, calc_dt, raw_rows, 0 AS carried_rows, coalesce(hist_rows, 0) AS hist_rows
    FROM (
        SELECT feed, calc_dt, count(line_no) AS raw_rows FROM files LEFT JOIN records USING (file_path, feed, calc_dt)
        WHERE feed IN (SELECT feed FROM history_types) GROUP BY ALL
    ) LEFT JOIN ({INITIAL_ROW_COUNTS}) USING (feed, calc_dt)
    UNION ALL
    SELECT 'VEHICLE', calc_dt, count(*) FILTER (delivered_on = calc_dt), count(*) FILTER (delivered_on < calc_dt),
        count(*)
    FROM {vehicle_snapshots(False)} GROUP BY ALL
)
SELECT *, CASE WHEN raw_rows = 0 THEN 'RAW_EMPTY' WHEN hist_rows = 0 THEN 'HIST_EMPTY'
    WHEN hist_rows <> raw_rows + carried_rows THEN 'MISMATCH' ELSE 'PASS' END AS status
FROM counts
"""

KEY_UNIQUENESS = f"""
WITH {_KEYED_ROWS}
SELECT table_name, calc_dt, clientnumber, assetnumber, invoicenumber, count(*) AS row_count,
    count(DISTINCT content) AS versions
FROM keyed WHERE complete GROUP BY ALL HAVING row_count > 1
"""

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, calc_dt, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count FROM {table} GROUP BY ALL"""
    for table, columns in {
        "asset_hist": "assetnumber clientnumber vin lendercode",
        "client_hist": "clientid clientkey clientname",
        "lease_hist": "assetnumber clientnumber contractnumber remainingbookvalue",
        "invoice_hist": "invoicenumber clientnumber assetnumber assetinvoiceopenar",
    }.items()
    for column in columns.split()
)

REQUIRED_COLUMNS = (
    f"SELECT *, if(null_count = 0, 'PASS', 'FAIL') AS status FROM ({_NULL_COUNTS})"
)

HISTORY_ROW_COUNTS = f"""
WITH {_KEYED_ROWS}
SELECT table_name, count(calc_dt) AS total_rows, count(DISTINCT calc_dt) AS day_count, min(calc_dt) AS first_dt,
    max(calc_dt) AS last_dt, count(*) FILTER (calc_dt = DATE '2025-04-29') AS day_rows,
    if(day_rows > 0, 'PASS', 'FAIL') AS status
FROM tables LEFT JOIN keyed USING (table_name) GROUP BY table_name
"""

ORPHAN_CHECK = f"""
WITH links AS (
    SELECT 'ASSET_CLIENT' AS link_name, calc_dt, clientnumber IS NULL AS null_key,
        EXISTS (FROM client_hist p WHERE p.calc_dt = c.calc_dt AND p.clientid = c.clientnumber) AS found
    FROM asset_hist c
    UNION ALL
    SELECT 'CLIENT_PARENT', calc_dt, parentclientid IS NULL,
        EXISTS (FROM client_hist p WHERE p.calc_dt = c.calc_dt AND p.clientid = c.parentclientid)
    FROM client_hist c
    UNION ALL
    SELECT 'LEASE_ASSET', calc_dt, clientnumber IS NULL OR assetnumber IS NULL,
        EXISTS (FROM asset_hist p WHERE p.calc_dt = c.calc_dt
            AND p.clientnumber = c.clientnumber AND p.assetnumber = c.assetnumber)
    FROM lease_hist c
    UNION ALL
    SELECT 'INVOICE_ASSET', calc_dt, clientnumber IS NULL OR assetnumber IS NULL,
        EXISTS (FROM asset_hist p WHERE p.calc_dt = c.calc_dt
            AND {as_number("p.clientnumber")} = c.clientnumber AND {as_number("p.assetnumber")} = c.assetnumber)
    FROM invoice_hist c
)
SELECT link_name, calc_dt, count(*) AS child_rows, count(*) FILTER (null_key) AS null_key_rows,
    count(*) FILTER (found) AS matched_rows, count(*) FILTER (NOT null_key AND NOT found) AS orphan_rows
FROM links GROUP BY ALL
"""

LOOKUP_COVERAGE = """
SELECT codes.*, count(*) FILTER (calc_dt BETWEEN start_dt AND end_dt) AS periods,
    count(*) FILTER (calc_dt BETWEEN start_dt AND coalesce(end_dt, calc_dt)) AS open_ended_periods,
    CASE WHEN count(start_dt) = 0 THEN 'UNKNOWN_CODE' WHEN periods = 0 THEN 'OUT_OF_PERIOD'
        WHEN periods = 1 THEN 'SINGLE' ELSE 'MULTIPLIED' END AS outcome
FROM (SELECT calc_dt, lendercode, count(*) AS asset_rows FROM asset_hist GROUP BY ALL) codes
LEFT JOIN fleetco_lookup ON fleetco_id_input = lendercode GROUP BY calc_dt, lendercode, asset_rows
"""

COLUMN_PROFILE = """
WITH cells AS (
    SELECT *, if(regexp_matches(column_type, 'INT|DECIMAL'), try_cast(value AS DECIMAL(24,5)), NULL) AS number
    FROM (SELECT calc_dt, COLUMNS(* EXCLUDE (calc_dt))::VARCHAR FROM lease_hist)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (calc_dt))))
    JOIN (DESCRIBE lease_hist) USING (column_name)
)
SELECT calc_dt, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(*) FILTER (regexp_matches(value, if(column_type = 'VARCHAR', '^ *$', '^1900-01-01'))) AS placeholder_count,
    min(number) AS min_number, max(number) AS max_number
FROM cells GROUP BY ALL
"""

_KEY_GROUPS = " UNION ALL ".join(
    f"""SELECT '{",".join(key)}' AS key_columns, coalesce(sum(size), 0)::BIGINT AS row_count,
        coalesce(sum(size) FILTER (NOT complete), 0)::BIGINT AS null_rows,
        count(*) FILTER (complete AND size = 1) AS unique_rows,
        coalesce(max(size) FILTER (complete), 0) AS largest_group
    FROM (SELECT ({" || ".join(key)}) IS NOT NULL AS complete, count(*) AS size FROM leases
        GROUP BY calc_dt, {", ".join(key)})"""
    for key_size in (1, 2)
    for key in combinations(
        ("assetnumber", "assetsuffix", "clientnumber", "contractnumber", "vin"),
        key_size,
    )
)

KEY_DISCOVERY = f"""
WITH leases AS MATERIALIZED (SELECT DISTINCT * FROM lease_hist)
SELECT *, (row_number() OVER (ORDER BY unique_rows DESC, contains(key_columns, ','), key_columns))::INT AS key_rank
FROM ({_KEY_GROUPS})
"""

_DIGIT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, lower(column_type) AS data_type,
        length(ltrim(split_part(value, '.', 1), '-0')) AS digits
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    RIGHT JOIN (DESCRIBE {table}) USING (column_name) WHERE regexp_matches(column_type, 'INT|DECIMAL')"""
    for table in ("asset_hist", "client_hist", "invoice_hist", "lease_hist")
)

TYPE_HEADROOM = f"""
SELECT table_name, column_name, data_type, integer_digits, coalesce(max(digits), 0)::INT AS digits_used,
    count(*) FILTER (digits >= integer_digits) AS rows_at_limit,
    CASE WHEN digits_used >= integer_digits THEN 'FULL' WHEN digits_used = integer_digits - 1 THEN 'TIGHT'
        ELSE 'OK' END AS status
FROM (SELECT *, {type_size("data_type")} - {type_scale("data_type")} AS integer_digits FROM ({_DIGIT_COUNTS}))
GROUP BY table_name, column_name, data_type, integer_digits
"""
