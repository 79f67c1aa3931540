"""DuckDB reference queries for :mod:`.histories`."""


def vehicle_snapshots(across_gaps: bool) -> str:
    """Return a subquery for the vehicle history, with the latest rows per key as of each delivery date.

    Rows are carried forward across missing dates only if ``across_gaps`` is set.
    """
    return f"""(
        WITH days AS (
            SELECT calc_dt, calc_dt - (row_number() OVER (ORDER BY calc_dt))::INT AS unbroken_run
            FROM (SELECT DISTINCT calc_dt FROM vehicle_raw)
        )
        SELECT snapshot.calc_dt, v.* EXCLUDE (calc_dt), v.calc_dt AS delivered_on
        FROM vehicle_raw v JOIN days delivered USING (calc_dt)
        JOIN days snapshot
            ON snapshot.calc_dt >= v.calc_dt AND ({across_gaps} OR snapshot.unbroken_run = delivered.unbroken_run)
        QUALIFY v.calc_dt = max(v.calc_dt) OVER (PARTITION BY snapshot.calc_dt, asset_id)
    )"""


PROMOTE_HISTORY_DELTA = f"""
SELECT calc_dt, asset_id, loaded_at, vin, interest_rate, garagestate, sold_dt FROM {vehicle_snapshots(False)}
"""

CARRY_FORWARD_RULE = f"""
SELECT calc_dt, asset_id, loaded_at, vin, sold_dt, calc_dt > delivered_on AND is_sold AS retired
FROM (SELECT *, coalesce(sold_dt <> 'pending', false) AS is_sold FROM {vehicle_snapshots(False)})
WHERE NOT is_sold OR calc_dt - delivered_on <= 1
"""

DELTA_REPLAY_LATE = f"SELECT calc_dt, asset_id, loaded_at, interest_rate, garagestate FROM {vehicle_snapshots(True)}"

KEYED_UPSERT = """
WITH register AS (FROM lease_hist WHERE calc_dt = DATE '2025-04-23'),
newer AS (
    FROM lease_hist WHERE calc_dt = DATE '2025-04-29' AND clientnumber IS NOT NULL AND assetnumber IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY clientnumber, assetnumber
        ORDER BY remainingbookvalue DESC, leasestatus DESC, contractnumber DESC, calcdate DESC) = 1
)
SELECT clientnumber, assetnumber,
    if(t.calc_dt IS NULL, s.contractnumber, t.contractnumber) AS contractnumber,
    if(s.calc_dt IS NULL, t.remainingbookvalue, s.remainingbookvalue) AS remainingbookvalue,
    if(s.calc_dt IS NULL, t.leasestatus, s.leasestatus) AS leasestatus,
    coalesce(s.calc_dt, t.calc_dt) AS calc_dt,
    if(t.calc_dt IS NULL, s.calcdate, t.calcdate) AS calcdate
FROM register t FULL JOIN newer s USING (clientnumber, assetnumber)
"""

SNAPSHOT_DIFF = """
WITH value_sets AS (
    SELECT calc_dt, clientnumber, assetnumber,
        to_json(list_sort(list(DISTINCT COLUMNS(* EXCLUDE (calc_dt, calcdate, clientnumber, assetnumber)))))::VARCHAR
    FROM (SELECT *, struct_update(l, calc_dt := NULL::DATE, calcdate := NULL::DATE) AS whole_row FROM lease_hist l)
    GROUP BY calc_dt, clientnumber, assetnumber
),
days AS (SELECT calc_dt AS day FROM lease_hist INTERSECT SELECT calc_dt + 1 FROM lease_hist),
compared AS (
    SELECT day, clientnumber, assetnumber, name,
        max(value) FILTER (calc_dt < day) AS old_values, max(value) FILTER (calc_dt = day) AS new_values
    FROM value_sets UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (calc_dt, clientnumber, assetnumber))))
    JOIN days ON calc_dt IN (day, day - 1) GROUP BY ALL
)
SELECT day AS calc_dt, clientnumber, assetnumber,
    CASE WHEN count(old_values) = 0 THEN 'ADDED' WHEN count(new_values) = 0 THEN 'REMOVED'
        ELSE 'CHANGED' END AS change_kind,
    if(change_kind = 'CHANGED', coalesce(string_agg(nullif(name, 'whole_row'), ',' ORDER BY name), ''), NULL)
        AS changed_columns
FROM compared WHERE old_values IS DISTINCT FROM new_values GROUP BY day, clientnumber, assetnumber
"""

HISTORY_INTERVALS = """
WITH runs AS (
    SELECT *, calc_dt - (row_number() OVER (
        PARTITION BY clientnumber, assetnumber, lendercode, vehiclestatus ORDER BY calc_dt))::INT AS run
    FROM (SELECT DISTINCT clientnumber, assetnumber, lendercode, vehiclestatus, calc_dt FROM asset_hist)
)
SELECT clientnumber, assetnumber, lendercode, vehiclestatus, min(calc_dt) AS start_dt,
    if(max(calc_dt) = (SELECT max(calc_dt) FROM asset_hist), DATE '2099-12-31', max(calc_dt)) AS end_dt
FROM runs GROUP BY clientnumber, assetnumber, lendercode, vehiclestatus, run
"""

HISTORY_EXPORT_RESTORE = """
SELECT calc_dt, clientkey, clientid, clientname, address2, zip, marketdescription, creditexpirationdate, lastupdate
FROM client_hist
"""

CARRIED_ROW_AGE = f"""
SELECT calc_dt, (calc_dt - delivered_on)::INT AS age_days, count(DISTINCT [asset_id]) AS key_count,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY calc_dt) AS row_share
FROM {vehicle_snapshots(True)} GROUP BY calc_dt, age_days
"""
