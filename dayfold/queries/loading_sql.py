"""DuckDB SQL equivalents of the queries in :mod:`.loading`.

A delivery's load status depends on earlier deliveries, so the SQL chains one block of CTEs per date.
"""

from dayfold.queries.documents_sql import document_ctes
from dayfold.queries.staging_sql import (
    STAGE_CTES,
    field,
    fits,
    type_scale,
    type_size,
    is_breaking_type_change,
)

STAGED_DATES = ("2025-04-29", "2025-04-30", "2025-05-01", "2025-05-02", "2025-05-03")

INITIAL_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{feed.upper()}' AS feed, calc_dt, count(*) AS hist_rows FROM {feed}_hist GROUP BY ALL"
    for feed in ("asset", "client", "invoice", "lease")
)


def _load_step_ctes(step: int, day: str) -> str:
    """Build the CTEs for one date's load statuses, history types and delta keys from the previous step's state."""
    return f"""
    columns_{step} AS MATERIALIZED (
        SELECT feed, calc_dt, column_name, target_type, coalesce(
            if(feed IN (SELECT feed FROM types_{step - 1} EXCEPT SELECT feed FROM dynamic), target_type, applied_type),
            data_type) AS load_type
        FROM inferred
        LEFT JOIN forced USING (feed, calc_dt, column_name) LEFT JOIN types_{step - 1} USING (feed, column_name)
        WHERE calc_dt = DATE '{day}'
    ),
    checks_{step} AS MATERIALIZED (
        SELECT feed, bool_and({fits("load_type")}) AS loads, bool_or(target_type IS NOT NULL
            AND (NOT {fits("target_type")} OR {is_breaking_type_change("load_type", "target_type")})) AS breaks
        FROM columns_{step} LEFT JOIN cells USING (feed, calc_dt, column_name) GROUP BY feed
    ),
    status_{step} AS MATERIALIZED (
        SELECT feed, calc_dt, CASE
            WHEN skipped THEN 'SKIPPED' WHEN loads IS NULL THEN 'QUARANTINED' WHEN ragged OR NOT loads THEN 'FAILED'
            WHEN breaks THEN 'BLOCKED' ELSE 'LOADED' END AS status
        FROM deliveries LEFT JOIN checks_{step} USING (feed) WHERE calc_dt = DATE '{day}'
    ),
    types_{step} AS MATERIALIZED (
        FROM types_{step - 1}
        UNION ALL
        SELECT feed, column_name, load_type FROM columns_{step} JOIN status_{step} USING (feed)
        WHERE status = 'LOADED' AND target_type IS NULL
    ),
    keys_{step} AS MATERIALIZED (
        SELECT feed, calc_dt, key, file_path, line_no FROM (
            SELECT feed, key, file_path, line_no FROM record_keys WHERE calc_dt = DATE '{day}'
            UNION ALL
            SELECT feed, key, file_path, line_no
            FROM keys_{step - 1} ANTI JOIN (FROM record_keys WHERE calc_dt = DATE '{day}') USING (feed, key)
            WHERE key IS NOT NULL
        ) JOIN status_{step} USING (feed) WHERE status = 'LOADED'
    )"""


def load_ctes(*days: str, reload: bool = False, lines: str = "stage_lines") -> str:
    """Build the CTEs that load ``days`` in order, including ``outcomes`` and the history tables' ``final_types``."""
    steps = range(1, len(days) + 1)
    return f"""{STAGE_CTES.replace("stage_lines", lines)},
    dynamic AS (SELECT base_name AS feed FROM feed_config WHERE dynamic_raw_ind),
    record_keys AS MATERIALIZED (
        SELECT feed, calc_dt, file_path, line_no, array_to_string(
            [coalesce(fields[list_position(names, name)], '') FOR name IN key_names], '|') AS key
        FROM records LEFT JOIN (
            SELECT base_name AS feed, list(DISTINCT lower(delta_key)) AS key_names
            FROM feed_config WHERE delta_ind AND delta_key IS NOT NULL GROUP BY ALL
        ) USING (feed)
    ),
    deliveries AS MATERIALIZED (
        FROM (
            SELECT feed, calc_dt, count(*) AS file_count, string_agg(file_name, ', ' ORDER BY file_name) AS file_names
            FROM files GROUP BY ALL
        )
        LEFT JOIN (SELECT feed, calc_dt, count(*) AS record_count, bool_or(ragged) AS ragged FROM records GROUP BY ALL)
            USING (feed, calc_dt)
        LEFT JOIN (SELECT *, {not reload} AS skipped FROM finished) USING (feed, calc_dt)
    ),
    types_0 AS (FROM history_types),
    keys_0 AS (FROM record_keys WHERE false),
    {",".join(map(_load_step_ctes, steps, days))},
    final_types AS (FROM types_{len(days)}),
    stored_records AS MATERIALIZED ({" UNION ALL ".join(f"FROM keys_{step}" for step in steps)}),
    load_types AS ({" UNION ALL ".join(f"FROM columns_{step}" for step in steps)}),
    outcomes AS MATERIALIZED (
        SELECT feed, calc_dt, status, file_count, file_names,
            if(status = 'LOADED', coalesce(record_count, 0), NULL) AS raw_rows,
            if(status = 'LOADED', coalesce(stored, 0), NULL) AS hist_rows
        FROM ({" UNION ALL ".join(f"FROM status_{step}" for step in steps)})
        JOIN deliveries USING (feed, calc_dt)
        LEFT JOIN (SELECT feed, calc_dt, count(*) AS stored FROM stored_records GROUP BY ALL) USING (feed, calc_dt)
    ),
    raw_records AS (FROM records JOIN outcomes USING (feed, calc_dt) WHERE status IN ('LOADED', 'BLOCKED'))"""


def _typed_records(feed: str, column_specs: str) -> str:
    """Build a typed SELECT over a feed's RAW records. ``column_specs`` has one column name and type per line."""
    select_list = ", ".join(
        field(*line.split()) for line in column_specs.strip().splitlines()
    )
    return f"SELECT calc_dt, {select_list} FROM raw_records WHERE feed = '{feed}'"


INGEST_DAY = f"WITH {load_ctes('2025-04-30')} SELECT feed, status, file_count, raw_rows, hist_rows FROM outcomes"

INGEST_BACKFILL = f"WITH {load_ctes(*STAGED_DATES)} SELECT feed, calc_dt, status, raw_rows, hist_rows FROM outcomes"

INGEST_RELOAD_DAY = f"""
WITH {load_ctes("2025-04-29", reload=True)}
SELECT feed, calc_dt, coalesce(given.hist_rows, 0) AS rows_before,
    coalesce(outcomes.hist_rows, given.hist_rows, 0) AS rows_after
FROM ({INITIAL_ROW_COUNTS}) given FULL JOIN outcomes USING (feed, calc_dt)
WHERE feed IN (SELECT feed FROM history_types) AND rows_before + rows_after > 0
"""

INGEST_RESUME = f"""
WITH {load_ctes("2025-04-30")},
attempted AS (
    SELECT '@landing/2025_04/2025_04_30' AS stage_path, feed AS base_name, file_names,
        feed || '_20250430_RAW' AS raw_table, feed || '_HIST' AS hist_table,
        status IN ('LOADED', 'BLOCKED') AS raw_loaded, status = 'LOADED' AS hist_loaded,
        if(status = 'QUARANTINED', 'N', 'Y') AS enable_ind
    FROM outcomes WHERE status <> 'SKIPPED'
)
FROM attempted
UNION ALL
SELECT stage_path, base_name, file_names, raw_table, hist_table, raw_loaded, hist_loaded, enable_ind
FROM load_ledger ANTI JOIN attempted USING (stage_path, base_name) WHERE calc_dt = DATE '2025-04-30'
"""

_INVOICE_COLUMNS = """
    calcdate DATE
    invoicenumber BIGINT
    invoicedate DATE
    invoiceduedate DATE
    clientnumber DECIMAL(18,0)
    assetnumber DECIMAL(18,0)
    assetsuffix VARCHAR
    invoicetotal DECIMAL(12,2)
    assetinvoicetotal DECIMAL(10,2)
    assetprincipalrenttotal DECIMAL(10,2)
    assetfleetmanagementtotal DECIMAL(10,2)
    assetnonprincipalrenttotal DECIMAL(10,2)
    assetinvoicepercentage DECIMAL(18,15)
    invoiceopenar DECIMAL(12,2)
    assetinvoiceopenar DECIMAL(10,2)
    assetinvoiceopenprincipalrentar DECIMAL(10,2)
"""

INGEST_RAW_TEMPLATED = f"""
WITH {load_ctes("2025-04-30", reload=True)}
SELECT * EXCLUDE (calc_dt) FROM ({_typed_records("INVOICE", _INVOICE_COLUMNS)})
"""

_ASSET_VALUE_COLUMNS = """
    assetid VARCHAR
    fleetid VARCHAR
    assetstatus VARCHAR
    stipcostamt DECIMAL(18,2)
    bookvalueamt DECIMAL(20,4)
    chargeoffflag VARCHAR
    saleamt DECIMAL(18,2)
    purchasedate DATE
"""

INGEST_RAW_INFERRED = f"""
WITH {load_ctes("2025-04-30", reload=True)}
SELECT * EXCLUDE (calc_dt) FROM ({_typed_records("ASSET_VALUES", _ASSET_VALUE_COLUMNS)})
"""

_ASSET_COLUMNS = """
    calcdate DATE
    clientnumber VARCHAR
    assetnumber VARCHAR
    vin VARCHAR
    vehicletrim VARCHAR
    upfitcost DECIMAL(14,2)
    telematicsid VARCHAR
"""

PROMOTE_HISTORY_FULL = f"""
WITH {load_ctes("2025-04-30", reload=True)}
{_typed_records("ASSET", _ASSET_COLUMNS)}
UNION ALL
SELECT calc_dt, calcdate, clientnumber, assetnumber, vin, vehicletrim, upfitcost, NULL FROM asset_hist
WHERE calc_dt NOT IN (SELECT calc_dt FROM outcomes WHERE feed = 'ASSET' AND status = 'LOADED')
"""


def _loaded_records(feed: str, *select_exprs: str) -> str:
    """Build a subquery over a feed's loaded records with ``select_exprs`` and all field values as ``content``."""
    return f"""(
        SELECT calc_dt, content, {", ".join(select_exprs)}
        FROM raw_records JOIN contents USING (file_path, line_no) WHERE feed = '{feed}' AND status = 'LOADED')"""


_ASSET_KEY = (field("clientnumber"), field("assetnumber"))

_LOADED_DOCUMENTS = document_ctes(
    assets=_loaded_records("ASSET", *_ASSET_KEY, field("lendercode")),
    clients=_loaded_records("CLIENT", field("clientid")),
    leases=_loaded_records(
        "LEASE", *_ASSET_KEY, field("remainingbookvalue", "DECIMAL(14,2)")
    ),
    invoices=f"({_typed_records('INVOICE', _INVOICE_COLUMNS)} AND status = 'LOADED')",
)

DAILY_CLOSE = f"""
WITH {load_ctes("2025-04-30")},
contents AS (
    SELECT file_path, line_no, string_agg(column_name || '=' || CASE
        WHEN target_type IN ('date', 'timestamp_ntz') THEN try_cast(value AS TIMESTAMP)::VARCHAR
        WHEN target_type LIKE 'decimal%' THEN try_cast(value AS DECIMAL(38,15))::VARCHAR
        ELSE value END, '|' ORDER BY column_name) AS content
    FROM cells JOIN final_types USING (feed, column_name) GROUP BY ALL
),
{_LOADED_DOCUMENTS}
SELECT fleetco_id, count(*) AS documents, count(c.clientid) AS with_client, count(l.assetnumber) AS with_lease,
    sum(receivables_count)::BIGINT AS receivables_count, sum(open_total)::DECIMAL(20,2) AS open_total,
    coalesce(sum(l.remainingbookvalue), 0)::DECIMAL(20,2) AS book_value
FROM built GROUP BY ALL
"""

_BULK_LINES = """(
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_order) AS line_no,
        regexp_replace(line_text, chr(13) || '$', '') AS line_text
    FROM bulk_lines)"""

INGEST_LARGE_FILE = f"""
WITH {STAGE_CTES.replace("stage_lines", _BULK_LINES)},
rejected AS (
    SELECT file_path, 'RAGGED' AS outcome, line_no, NULL AS column_name, line_text AS bad_text FROM records WHERE ragged
    UNION ALL SELECT file_path, 'MISFIT', line_no, column_name, value FROM history_misfits
)
FROM rejected
UNION ALL BY NAME
SELECT file_path, 'LOADED' AS outcome, {field("invoicenumber", "BIGINT")}, {field("clientnumber", "DECIMAL(18,0)")},
    {field("assetnumber", "DECIMAL(18,0)")}, {field("assetinvoiceopenar", "DECIMAL(10,2)")},
    {field("remark", "VARCHAR")}
FROM records ANTI JOIN rejected USING (file_path)
"""

HISTORY_WIDEN_TYPES = f"""
WITH {load_ctes(*STAGED_DATES, reload=True)},
blocked AS (
    SELECT feed, calc_dt, column_name, load_type, final_types.target_type
    FROM load_types JOIN outcomes USING (feed, calc_dt) JOIN final_types USING (feed, column_name)
    WHERE feed = 'ASSET_VALUES' AND status = 'BLOCKED'
),
needs AS (
    SELECT column_name, max({type_scale("kind")}) AS decimals, max({type_size("kind")} - {type_scale("kind")}) AS digits
    FROM (SELECT column_name, unnest([load_type, target_type]) AS kind FROM blocked
        WHERE load_type LIKE 'decimal%' AND target_type LIKE 'decimal%')
    GROUP BY ALL HAVING decimals + digits <= 38
),
widened AS (
    SELECT column_name, coalesce('decimal(' || digits + decimals || ',' || decimals || ')', target_type) AS wide
    FROM final_types LEFT JOIN needs USING (column_name) WHERE feed = 'ASSET_VALUES'
),
still_blocked AS (
    FROM blocked JOIN widened USING (column_name) LEFT JOIN cells USING (feed, calc_dt, column_name)
    WHERE NOT {fits("wide")} OR {is_breaking_type_change("load_type", "wide")}
)
SELECT calc_dt, {field("assetid", "VARCHAR")}, {field("bookvalueamt", "DECIMAL(20,4)")},
    {field("appraiser", "VARCHAR")},
    (SELECT wide FROM widened WHERE column_name = 'bookvalueamt') AS book_type, status = 'BLOCKED' AS recovered
FROM raw_records ANTI JOIN still_blocked USING (calc_dt) WHERE feed = 'ASSET_VALUES'
"""
