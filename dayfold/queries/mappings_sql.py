"""DuckDB SQL equivalents of the queries in :mod:`.mappings`, written by hand rather than generated from mappings."""

from dayfold.queries.documents_sql import (
    LOOKUP_JOIN_CONDITION,
    as_number,
    document_ctes,
)

_RUN_DATE = "DATE '2025-04-29'"


def _json_number_field(json_expr: str, name: str, sql_type: str) -> str:
    is_number = f"json_type({json_expr}, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast(json_extract_string({json_expr}, '$.{name}') AS {sql_type}), NULL) AS {name}"


LOAD_MAPPING_DOCUMENTS = f"""
WITH {document_ctes(repeats="ALL")}
SELECT calc_dt, asset_id, fleetco_id, false AS ineligible_ind, 'Inputs_Combined_V1' AS mapping_id,
    clientnumber AS a_clientnumber, a.vin AS a_vin, c.clientname AS c_clientname,
    l.remainingbookvalue AS l_remainingbookvalue, receivables_count
FROM built WHERE calc_dt = {_RUN_DATE}
"""

LOAD_MAPPING_CREATE = """
SELECT calc_dt, assetnumber AS asset_id, clientnumber AS client_id,
    (capcosttotal - accumdepreciation)::DECIMAL(18,2) AS net_cost, contractnumber AS contract,
    originalleaseterm AS term_months, leaserate AS lease_rate, 2 AS terms_keys
FROM lease_hist
"""

LOAD_MAPPING_INSERT = """
WITH billed AS (
    SELECT calc_dt, invoicenumber, clientnumber, assetnumber, assetinvoicetotal AS billed_amount,
        NULL::VARCHAR AS remark
    FROM invoice_hist WHERE invoicedate = calc_dt
)
FROM billed UNION ALL FROM billed WHERE calc_dt = (SELECT max(calc_dt) FROM invoice_hist)
"""

LOAD_MAPPING_DELETE = f"""
SELECT calc_dt, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    coalesce(sum(assetinvoiceopenar) FILTER (stays), 0)::DECIMAL(20,2) AS open_after
FROM (
    SELECT *, ({_RUN_DATE} - calc_dt > 5 OR assetinvoiceopenar <= 0 OR {_RUN_DATE} - invoiceduedate > 270)
        IS NOT TRUE AS stays
    FROM invoice_hist
) GROUP BY ALL
"""

LOAD_MAPPING_REPLACE = f"""
SELECT calc_dt, clientnumber, assetnumber, leaseineligibleind,
    if(restated, residualvalue, remainingbookvalue) AS book_value, restated
FROM (SELECT *, (calc_dt = {_RUN_DATE} AND leaseineligibleind = 1) IS TRUE AS restated FROM lease_hist)
WHERE NOT restated OR remainingmonths > 0
"""

_FIRST_ELEMENT = (
    "json_extract(if(json_valid(max(variable_json)), max(variable_json), NULL), '$[0]')"
)

_PAST_DUE = f"""past_due AS (
    SELECT {_json_number_field("element", "min_days", "INT")}, {_json_number_field("element", "min_open", "DECIMAL(20,6)")},
        json_extract_string(element, '$.label') AS label
    FROM (
        SELECT {_FIRST_ELEMENT} AS element FROM load_variables
        WHERE variable_name = 'PAST_DUE' AND calc_dt = {_RUN_DATE} HAVING count(DISTINCT variable_json) = 1
    )
)"""

LOAD_MAPPING_VARIABLES = f"""
WITH {_PAST_DUE}
SELECT calc_dt, invoicenumber, clientnumber, assetnumber, assetinvoiceopenar,
    (calc_dt - invoiceduedate)::INT AS days_past_due, label AS list_label
FROM invoice_hist JOIN past_due ON calc_dt - invoiceduedate >= min_days AND assetinvoiceopenar >= min_open
WHERE calc_dt = {_RUN_DATE} AND label IS NOT NULL
"""

LOAD_MAPPING_LEVELS = f"""
WITH terms AS (
    SELECT clientnumber, {_json_number_field("element", "grace_days", "INT")},
        {_json_number_field("element", "credit_limit", "DECIMAL(14,2)")}
    FROM (
        SELECT clientnumber, {_FIRST_ELEMENT} AS element FROM load_variables
        WHERE variable_name = 'CLIENT_TERMS' AND calc_dt = {_RUN_DATE} AND clientnumber IS NOT NULL
        GROUP BY clientnumber HAVING count(DISTINCT variable_json) = 1
    )
)
SELECT t.*, count(i.calc_dt) AS overdue_rows,
    coalesce(sum(assetinvoiceopenar), 0)::DECIMAL(20,2) AS overdue_total, overdue_total > credit_limit AS over_limit
FROM terms t LEFT JOIN invoice_hist i ON i.calc_dt = {_RUN_DATE}
    AND i.clientnumber = {as_number("t.clientnumber")} AND i.calc_dt - i.invoiceduedate > grace_days
WHERE grace_days IS NOT NULL AND credit_limit IS NOT NULL GROUP BY t.clientnumber, grace_days, credit_limit
"""

LOAD_MAPPING_GROUPED = """
SELECT (3 - grouping(calc_dt) - grouping(lendercode) - grouping(vehicletype))::INT AS depth,
    calc_dt, lendercode, vehicletype, count(*) AS asset_rows, count(DISTINCT clientnumber) AS client_count,
    sum(vendorinvoiceamount)::DECIMAL(24,2) AS cost_total, max(vehicledeliverydate) AS last_delivery
FROM asset_hist GROUP BY ROLLUP (calc_dt, lendercode, vehicletype) HAVING asset_rows > 0
"""

LOAD_MAPPING_JOIN_CHAIN = """
SELECT calc_dt, clientnumber, assetnumber, a.calc_dt IS NOT NULL AS has_asset, l.calc_dt IS NOT NULL AS has_lease,
    contractnumber, originalleaseterm, if(originalleaseterm > term_limit, term_limit, NULL) AS exceeded_limit
FROM asset_hist a FULL JOIN lease_hist l USING (calc_dt, clientnumber, assetnumber)
LEFT JOIN (SELECT calc_dt AS day, clientid, max(maxleaseterms) AS term_limit FROM client_hist GROUP BY ALL)
    ON day = l.calc_dt AND clientid = l.clientnumber
"""

LOAD_MAPPING_CUSTOM = f"""
WITH {_PAST_DUE},
overdue AS (
    SELECT clientnumber, assetnumber, sum(assetinvoiceopenar) AS amount, max(calc_dt - invoiceduedate) AS days
    FROM invoice_hist JOIN past_due ON calc_dt - invoiceduedate >= min_days
    WHERE calc_dt = {_RUN_DATE} GROUP BY ALL HAVING amount >= max(min_open)
),
funded AS (
    SELECT DISTINCT calc_dt, fleetco_entity, clientnumber, assetnumber
    FROM asset_hist a JOIN fleetco_lookup f ON {LOOKUP_JOIN_CONDITION} WHERE calc_dt = {_RUN_DATE}
)
SELECT calc_dt, fleetco_entity, a.clientnumber, trim(clientname) AS clientname, salesperson,
    count(*) AS overdue_assets, sum(amount)::DECIMAL(20,2) AS overdue_total,
    coalesce(sum(book_value), 0)::DECIMAL(20,2) AS book_value_at_risk,
    CASE WHEN max(days) > 270 THEN 'REPOSSESS' WHEN max(days) > 120 THEN 'FINAL_NOTICE'
        ELSE 'REMINDER' END AS next_step
FROM funded a
LEFT JOIN (
    SELECT calc_dt, clientnumber, assetnumber, max(remainingbookvalue) AS book_value FROM lease_hist GROUP BY ALL
) USING (calc_dt, clientnumber, assetnumber)
LEFT JOIN (
    SELECT calc_dt, clientid AS clientnumber, min(clientname) AS clientname, min(salesperson) AS salesperson
    FROM client_hist GROUP BY ALL
) USING (calc_dt, clientnumber)
JOIN overdue o ON o.clientnumber = {as_number("a.clientnumber")} AND o.assetnumber = {as_number("a.assetnumber")}
GROUP BY ALL
"""

JSON_FLATTEN = f"""
WITH arrays AS (
    SELECT *, json_extract(if(json_valid(variable_json), variable_json, NULL), '$[*]') AS elements FROM load_variables
)
SELECT variable_name, calc_dt, clientnumber, (place - 1)::INT AS element_no,
    if(json_type(element) = 'OBJECT', len(json_keys(element)), NULL)::INT AS field_count,
    {_json_number_field("element", "grace_days", "INT")}, {_json_number_field("element", "credit_limit", "DECIMAL(14,2)")},
    if(json_type(element, '$.note') = 'VARCHAR', json_extract_string(element, '$.note'), NULL) AS note
FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM arrays)
"""
