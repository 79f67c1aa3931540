"""DuckDB SQL equivalents of :mod:`.portfolio`. Graphs are traversed naively, one edge per iteration."""

from dayfold.queries.documents_sql import LOOKUP_JOIN_CONDITION, as_number

RECEIVABLES_AGING = f"""
WITH funded AS (
    SELECT DISTINCT calc_dt, {as_number("a.clientnumber")} AS clientnumber, {as_number("a.assetnumber")} AS assetnumber,
        fleetco_id
    FROM asset_hist a JOIN fleetco_lookup f ON {LOOKUP_JOIN_CONDITION} WHERE fleetco_id IS NOT NULL
)
SELECT calc_dt, fleetco_id,
    CASE WHEN invoiceduedate IS NULL THEN 'UNKNOWN' WHEN calc_dt < invoiceduedate THEN 'NOT_DUE'
        WHEN calc_dt - invoiceduedate <= 60 THEN '0_60' WHEN calc_dt - invoiceduedate <= 270 THEN '61_270'
        ELSE '270_PLUS' END AS band,
    count(*) AS invoice_rows, coalesce(sum(assetinvoiceopenar), 0)::DECIMAL(20,2) AS open_total
FROM invoice_hist LEFT JOIN funded USING (calc_dt, clientnumber, assetnumber) GROUP BY ALL
"""

COLLECT_ORDERED = """
SELECT calc_dt, clientnumber, assetnumber,
    list(struct_pack(invoiceduedate, invoicenumber, assetinvoiceopenar)
        ORDER BY invoiceduedate, invoicenumber, assetinvoiceopenar) AS receivables,
    count(*) AS receivables_count,
    coalesce(string_agg(invoicenumber, ', ' ORDER BY invoiceduedate, invoicenumber), '') AS invoice_list
FROM invoice_hist WHERE clientnumber IS NOT NULL AND assetnumber IS NOT NULL GROUP BY ALL
"""

INVOICE_ALLOCATION_CHECK = """
SELECT calc_dt, invoicenumber, count(*) AS asset_rows, max(invoicetotal) AS stated,
    coalesce(sum(assetinvoicetotal), 0)::DECIMAL(20,2) AS allocated, (stated - allocated)::DECIMAL(20,2) AS difference,
    CASE WHEN stated IS NULL THEN 'NO_TOTAL' WHEN count(DISTINCT invoicetotal) > 1 THEN 'TOTALS_DIFFER'
        WHEN difference <> 0 THEN 'NOT_BALANCED' END AS problem
FROM (SELECT DISTINCT * FROM invoice_hist WHERE invoicenumber IS NOT NULL)
GROUP BY calc_dt, invoicenumber HAVING problem IS NOT NULL
"""

PORTFOLIO_ROLLFORWARD = """
WITH asset_values AS (
    SELECT calc_dt, struct_pack(clientnumber, assetnumber) AS asset, coalesce(sum(remainingbookvalue), 0) AS value
    FROM (SELECT DISTINCT * FROM lease_hist) GROUP BY ALL
),
pairs AS (
    SELECT calc_dt, asset, y.value AS old_value, t.value AS new_value
    FROM asset_values t FULL JOIN (SELECT * REPLACE (calc_dt + 1 AS calc_dt) FROM asset_values) y USING (calc_dt, asset)
)
SELECT calc_dt, asset.clientnumber,
    coalesce(sum(old_value), 0)::DECIMAL(20,2) AS opening,
    coalesce(sum(new_value) FILTER (old_value IS NULL), 0)::DECIMAL(20,2) AS added,
    coalesce(sum(old_value) FILTER (new_value IS NULL), 0)::DECIMAL(20,2) AS removed,
    coalesce(sum(new_value - old_value), 0)::DECIMAL(20,2) AS revalued,
    coalesce(sum(new_value), 0)::DECIMAL(20,2) AS closing
FROM pairs WHERE calc_dt IN (SELECT calc_dt FROM lease_hist INTERSECT SELECT calc_dt + 1 FROM lease_hist) GROUP BY ALL
"""

CLIENT_CONCENTRATION = f"""
WITH trusts AS (
    SELECT DISTINCT calc_dt, clientnumber, assetnumber, fleetco_entity
    FROM asset_hist a JOIN fleetco_lookup f ON {LOOKUP_JOIN_CONDITION} WHERE fleetco_entity IS NOT NULL
),
clients AS (
    SELECT calc_dt, fleetco_entity, clientnumber, sum(remainingbookvalue)::DECIMAL(20,2) AS book_value
    FROM (SELECT DISTINCT * FROM lease_hist) JOIN trusts USING (calc_dt, clientnumber, assetnumber)
    WHERE remainingbookvalue > 0 AND leaseineligibleind IS DISTINCT FROM 1 GROUP BY ALL
)
SELECT calc_dt, fleetco_entity, (row_number() OVER (pool ORDER BY book_value DESC, clientnumber))::INT AS client_rank,
    clientnumber, book_value, book_value::DOUBLE / (sum(book_value) OVER pool)::DOUBLE AS pool_share
FROM clients WINDOW pool AS (PARTITION BY calc_dt, fleetco_entity) QUALIFY client_rank <= 10
"""

CROSS_SOURCE_VEHICLES = """
WITH assets AS (
    SELECT upper(trim(vin, ' ')) AS vin, count(DISTINCT (clientnumber, assetnumber)) AS carriers,
        list(upper(trim(make, ' '))) FILTER (make IS NOT NULL) AS makes
    FROM asset_hist WHERE calc_dt = DATE '2025-04-29' GROUP BY 1
),
vehicles AS (
    SELECT upper(trim(vin, ' ')) AS vin, count(DISTINCT [asset_id]) AS carriers,
        list(upper(trim(make, ' '))) FILTER (make IS NOT NULL) AS makes
    FROM (
        FROM vehicle_raw WHERE calc_dt <= DATE '2025-04-29' QUALIFY calc_dt = max(calc_dt) OVER (PARTITION BY asset_id)
    ) GROUP BY 1
)
SELECT vin, coalesce(a.carriers, 0) AS asset_count, coalesce(v.carriers, 0) AS vehicle_count,
    CASE WHEN vehicle_count = 0 THEN 'ASSET_ONLY' WHEN asset_count = 0 THEN 'VEHICLE_ONLY' ELSE 'BOTH' END AS presence,
    list_has_any(a.makes, v.makes) AS make_agrees
FROM assets a FULL JOIN vehicles v USING (vin) WHERE length(vin) = 17
"""

_OWNERSHIP = """
snapshot AS (FROM client_hist WHERE calc_dt = DATE '2025-04-29' AND clientid IS NOT NULL),
clients AS MATERIALIZED (
    SELECT clientid, min(parentclientid)
        FILTER (parentclientid <> clientid AND parentclientid IN (SELECT clientid FROM snapshot)) AS parent_id
    FROM snapshot GROUP BY clientid
),
reaches (member, owner) AS (
    SELECT clientid, clientid FROM clients
    UNION
    SELECT member, parent_id FROM reaches JOIN clients ON clientid = owner WHERE parent_id IS NOT NULL
)"""

CLIENT_HIERARCHY = f"""
WITH RECURSIVE {_OWNERSHIP}
SELECT c.*, max(owner) FILTER (o.parent_id IS NULL) AS root_id,
    if(root_id IS NULL, NULL, count(*) - 1)::INT AS depth, root_id IS NULL AS cyclic
FROM clients c JOIN reaches ON member = c.clientid JOIN clients o ON o.clientid = owner GROUP BY c.clientid, c.parent_id
"""

GROUP_EXPOSURE = f"""
WITH RECURSIVE {_OWNERSHIP},
owed AS (
    SELECT clientid AS member, coalesce(sum(assetinvoiceopenar), 0) AS amount
    FROM clients LEFT JOIN invoice_hist ON calc_dt = DATE '2025-04-29' AND clientnumber = {as_number("clientid")}
    GROUP BY ALL
)
SELECT owner AS clientid, (max(amount) FILTER (member = owner))::DECIMAL(20,2) AS own_open,
    count(*) AS member_count, sum(amount)::DECIMAL(20,2) AS group_open
FROM reaches JOIN owed USING (member) GROUP BY owner
"""

ASSET_LINEAGE = """
WITH RECURSIVE tokens AS MATERIALIZED (
    SELECT DISTINCT struct_pack(clientnumber, assetnumber) AS asset, unnest([
        if(length(upper(trim(vin, ' '))) = 17, 'V' || upper(trim(vin, ' ')), NULL),
        'C' || nullif(upper(trim(contractnumber, ' ')), '')]) AS token
    FROM lease_hist WHERE clientnumber IS NOT NULL AND assetnumber IS NOT NULL
),
reaches (asset, other) AS (
    SELECT asset, asset FROM tokens
    UNION
    SELECT r.asset, far.asset FROM reaches r JOIN tokens near ON near.asset = r.other JOIN tokens far USING (token)
)
SELECT asset.clientnumber, asset.assetnumber, min(other).clientnumber AS lineage_client,
    min(other).assetnumber AS lineage_asset, count(*) AS lineage_size
FROM reaches GROUP BY asset
"""

STATEMENT_PAGES = """
SELECT calc_dt, clientnumber, assetnumber, (line + 39) // 40 AS page,
    list(struct_pack(invoiceduedate, invoicenumber, assetinvoiceopenar) ORDER BY line) AS receivables,
    count(*) AS receivables_count, coalesce(string_agg(invoicenumber, ', ' ORDER BY line), '') AS invoice_list
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY calc_dt, clientnumber, assetnumber ORDER BY invoiceduedate, invoicenumber, assetinvoiceopenar
    ) AS line
    FROM invoice_hist WHERE clientnumber IS NOT NULL AND assetnumber IS NOT NULL
) GROUP BY ALL
"""
