"""DuckDB reference queries for :mod:`.documents`, computed from the history tables without writing anything."""

from dayfold.queries.staging_sql import STAGE_CTES, field, fits


def as_number(key_expr: str) -> str:
    """Return SQL that casts a digits-only string key to a decimal and yields NULL for any other value."""
    return f"if(regexp_full_match({key_expr}, '[0-9]+'), try_cast({key_expr} AS DECIMAL(38,0)), NULL)"


LOOKUP_JOIN_CONDITION = (
    "f.fleetco_id_input = a.lendercode AND a.calc_dt BETWEEN f.start_dt AND f.end_dt"
)


def document_ctes(
    assets: str = "asset_hist",
    clients: str = "client_hist",
    leases: str = "lease_hist",
    invoices: str = "invoice_hist",
    repeats: str = "DISTINCT",
) -> str:
    """Return the CTEs that define ``built``.

    It has one row per document, with asset, client and lease structs (``a``, ``c``, ``l``) and a ``receivables`` list.
    """
    return f"""
    pairings AS (
        SELECT {repeats} a, c, l, f.fleetco_id
        FROM {assets} a
        JOIN fleetco_lookup f ON {LOOKUP_JOIN_CONDITION}
        LEFT JOIN {clients} c ON c.calc_dt = a.calc_dt AND c.clientid = a.clientnumber
        LEFT JOIN {leases} l
            ON l.calc_dt = a.calc_dt AND l.clientnumber = a.clientnumber AND l.assetnumber = a.assetnumber
    ),
    lists AS (
        SELECT calc_dt, clientnumber, assetnumber, list(i) AS receivables, sum(assetinvoiceopenar) AS open_total
        FROM {invoices} i GROUP BY ALL
    ),
    built AS (
        SELECT p.*, a.calc_dt, a.assetnumber AS asset_id, a.clientnumber, receivables,
            coalesce(len(receivables), 0) AS receivables_count, coalesce(open_total, 0)::DECIMAL(20,2) AS open_total
        FROM pairings p LEFT JOIN lists r ON r.calc_dt = a.calc_dt
            AND r.clientnumber = {as_number("a.clientnumber")} AND r.assetnumber = {as_number("a.assetnumber")}
    )"""


_CLOSED_DATE_CTES = (
    f"{document_ctes()}, closed AS (FROM built WHERE calc_dt = DATE '2025-04-29')"
)

COMBINE_DOCUMENTS = f"""
WITH {_CLOSED_DATE_CTES}
SELECT calc_dt, asset_id, fleetco_id, false AS ineligible_ind, 'Inputs_Combined_V1' AS mapping_id, clientnumber,
    c.clientname, l.contractnumber, receivables_count, open_total
FROM closed
"""

DOCUMENTS_BACKFILL = f"""
WITH {document_ctes()},
offered AS (
    SELECT calc_dt, count(*) AS asset_rows,
        count(*) FILTER (NOT EXISTS (FROM fleetco_lookup f WHERE {LOOKUP_JOIN_CONDITION})) AS dropped_rows
    FROM asset_hist a GROUP BY ALL
)
SELECT offered.*, count(receivables_count) AS documents,
    coalesce(sum(receivables_count), 0)::BIGINT AS receivables_count,
    coalesce(max(receivables_count), 0) AS longest_list
FROM offered LEFT JOIN built USING (calc_dt) GROUP BY ALL
"""

DOCUMENT_EXTRACT = f"""
WITH {_CLOSED_DATE_CTES}
SELECT asset_id, fleetco_id, a.assetnumber AS asset_number, a.vehicledeliverydate AS delivery_date,
    NULL::VARCHAR AS telematics_id, c.clientname AS client_name, c.zip AS client_zip,
    c.lastupdate AS client_updated, l.contractnumber AS contract_number, l.leaserate AS lease_rate
FROM closed
"""

_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{section}' AS section_name, key_name, object_count, filled_count
    FROM (
        SELECT count(*) AS object_count, count(COLUMNS(*)) FROM (SELECT unnest({column}, recursive := true) FROM closed)
    )
    UNPIVOT (filled_count FOR key_name IN (COLUMNS(* EXCLUDE (object_count))))"""
    for section, column in {
        "ASSET_DATA": "a",
        "CLIENT_DATA": "c",
        "LEASE_DATA": "l",
        "RECV_JSON": "receivables",
    }.items()
)

DOCUMENT_KEYS = (
    f"WITH {_CLOSED_DATE_CTES} SELECT * FROM ({_KEY_COUNTS}) WHERE object_count > 0"
)

DOCUMENT_PREVIEW = f"""
WITH {_CLOSED_DATE_CTES}
SELECT row_number() OVER (ORDER BY asset_id, clientnumber, fleetco_id) AS report_order,
    calc_dt, asset_id, clientnumber, fleetco_id, receivables_count
FROM closed QUALIFY report_order <= 5
"""

DOCUMENT_UNNEST = f"""
WITH {_CLOSED_DATE_CTES}
SELECT asset_id, fleetco_id, clientnumber, c.clientname, receivables_count,
    r.invoicenumber, r.invoiceduedate, r.assetinvoiceopenar, r.assetinvoicepercentage
FROM (SELECT *, unnest(coalesce(receivables, [NULL])) AS r FROM closed)
"""

_CLEAR_DATES_TEMPLATE = (
    "struct_update({0}, calc_dt := NULL::DATE, calcdate := NULL::DATE)"
)

DOCUMENT_CHANGES = f"""
WITH {document_ctes()},
contents AS (
    SELECT calc_dt, clientnumber, asset_id,
        list_sort(list(DISTINCT to_json((fleetco_id, {", ".join(map(_CLEAR_DATES_TEMPLATE.format, "acl"))}))::VARCHAR)) AS bodies,
        any_value(coalesce(list_sort([to_json({_CLEAR_DATES_TEMPLATE.format("r")})::VARCHAR FOR r IN receivables]), [])) AS listed
    FROM built WHERE calc_dt IN (DATE '2025-04-28', DATE '2025-04-29') GROUP BY ALL
)
SELECT clientnumber, asset_id,
    CASE WHEN count(*) = 2 THEN 'CHANGED' WHEN max(calc_dt) = DATE '2025-04-29' THEN 'ADDED'
        ELSE 'REMOVED' END AS change_kind,
    if(count(*) = 2, count(DISTINCT bodies) = 2, NULL) AS body_changed,
    if(count(*) = 2, count(DISTINCT listed) = 2, NULL) AS receivables_changed
FROM contents GROUP BY clientnumber, asset_id HAVING count(*) = 1 OR body_changed OR receivables_changed
"""

_ASSET_JOIN_CONDITION = (
    f"o.calc_dt = i.calc_dt AND {as_number('o.clientnumber')} = i.clientnumber "
    f"AND {as_number('o.assetnumber')} = i.assetnumber"
)

DOCUMENT_RECONCILIATION = f"""
WITH {_CLOSED_DATE_CTES},
traced AS (
    SELECT *, EXISTS (FROM asset_hist o WHERE {_ASSET_JOIN_CONDITION}) AS has_asset,
        (SELECT count(*) FROM (SELECT calc_dt, clientnumber, asset_id AS assetnumber FROM closed) o WHERE {_ASSET_JOIN_CONDITION})
            AS documents
    FROM invoice_hist i WHERE calc_dt = DATE '2025-04-29'
)
SELECT calc_dt, CASE WHEN clientnumber IS NULL OR assetnumber IS NULL THEN 'NO_KEY'
        WHEN NOT has_asset THEN 'UNKNOWN_ASSET' WHEN documents = 0 THEN 'NOT_FUNDED' WHEN documents = 1 THEN 'ONCE'
        ELSE 'REPEATED' END AS outcome,
    count(*) AS invoice_rows, coalesce(sum(assetinvoiceopenar), 0)::DECIMAL(20,2) AS open_total,
    coalesce(sum(assetinvoiceopenar * documents), 0)::DECIMAL(20,2) AS documented_total
FROM traced GROUP BY ALL
"""

VEHICLE_DOCUMENTS = f"""
WITH {STAGE_CTES},
declared (feed, column_name, target_type) AS (
    VALUES ('ASSET_VALUES', 'bookvalueamt', 'decimal(20,4)'), ('VEHICLE', 'interest_rate', 'decimal(10,8)'),
        ('VEHICLE', 'batterykwh', 'bigint')
),
unsound AS (
    SELECT feed, calc_dt FROM records WHERE ragged
    UNION
    SELECT feed, calc_dt FROM cells JOIN declared USING (feed, column_name) WHERE NOT {fits("target_type")}
),
sound AS (FROM records ANTI JOIN unsound USING (feed, calc_dt) WHERE calc_dt <= DATE '2025-05-03'),
asset_values AS (
    SELECT {field("assetid")}, {field("fleetid")}, {field("bookvalueamt", "DECIMAL(20,4)")}
    FROM sound WHERE feed = 'ASSET_VALUES' AND calc_dt = DATE '2025-05-03'
),
vehicles AS (
    SELECT {field("asset_id")}, {field("vin")}, {field("interest_rate", "DECIMAL(10,8)")},
        {field("batterykwh", "BIGINT")}
    FROM sound WHERE feed = 'VEHICLE' QUALIFY calc_dt = max(calc_dt) OVER (PARTITION BY asset_id)
),
fleets AS (
    SELECT {field("fleet_id")}, {field("fleet_name")}, {field("bankruptcy_type")}
    FROM sound WHERE feed = 'FLEET' QUALIFY calc_dt = max(calc_dt) OVER (PARTITION BY fleet_id)
)
SELECT asset_values.*, vin, interest_rate, batterykwh, fleet_name, bankruptcy_type
FROM asset_values LEFT JOIN vehicles ON asset_id = assetid LEFT JOIN fleets ON fleet_id = fleetid
"""
