"""Test reports against hand-computed results on small synthetic extracts with nulls, duplicates and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dayfold.fleet.portfolio import build_asset_statements
from dayfold.queries.catalog import discover_queries
from tests.helpers import row_multiset

BEFORE, DAY, NEXT = (date(2025, 4, day) for day in (28, 29, 30))
LOOKUP = (
    "fleetco_id_input fleetco_id fleetco_entity start_dt end_dt",
    ("A", 1, "T", BEFORE, DAY),
    ("A", 1, "T", DAY, DAY),
    ("B", 2, None, DAY, DAY),
    ("OPEN", 3, "U", BEFORE, None),
)


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a function that runs a query on tables given as (column names, *rows).

    Omitted columns are null, except calc_dt, which defaults to DAY. Omitted history tables are empty.
    """

    def run_query(name: str, *args, **tables: tuple):
        empty_tables = dict.fromkeys(
            ("asset_hist", "client_hist", "invoice_hist", "lease_hist"), ("",)
        )
        for table, (columns, *rows) in (empty_tables | tables).items():
            schema = pq.read_schema(data_root / "sf0.001" / f"{table}.parquet")
            records = [
                {"calc_dt": DAY} | dict(zip(columns.split(), row, strict=True))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
            )
        return discover_queries()[name](spark, str(tmp_path), *args)

    return run_query


def staged(*files: tuple) -> tuple:
    """Build the stage_lines table from files given as (date, file name, *lines)."""
    rows = (
        (f"{day:%Y_%m/%Y_%m_%d}/{name}", *line)
        for day, name, *lines in files
        for line in enumerate(lines, 1)
    )
    return "file_path line_no line_text", *rows


def test_load_summary(run):
    ledger = (
        "raw_loaded hist_loaded",
        (True, True),
        (True, True),
        (True, None),
        (None, False),
        (False, True),
    )
    assert row_multiset(run("load_summary", load_ledger=ledger)) == row_multiset(
        [(DAY, 5, 3, 3, 2, 2)]
    )


def test_recent_activity(run):
    cutoff = datetime(2025, 4, 24, 3)
    future = datetime(2026, 1, 1)
    loads = [
        ("A", cutoff),
        ("A", cutoff),
        ("a", future),
        ("B", cutoff - timedelta(microseconds=1)),
        ("B", None),
    ]
    report_df = run("recent_activity", load_ledger=("base_name last_load_dttm", *loads))
    assert row_multiset(report_df) == row_multiset(
        [("A", 2, cutoff), ("a", 1, future), ("B", 0, None), (None, 3, future)]
    )


def test_status_view(run):
    earlier = datetime(2025, 4, 1)
    later = datetime(2025, 4, 2)
    audit_log = [
        (1, "REPAIRS", "SUCCESS", later),
        (2, "X_REPAIRS_", "ERROR", earlier),
        (3, "REPAIRS", "WARNING", earlier),
    ]
    audit_log = (
        "log_id target_table status execution_timestamp",
        *audit_log,
        (4, "repairs", "ERROR", later),
    )
    actual = row_multiset(
        run("status_view", schema_audit_log=audit_log),
        "log_id",
        "report_order",
        "outcome",
        "column_name",
    )
    assert actual == row_multiset(
        [(1, 1, "PASS", None), (3, 2, "NOTICE", None), (2, 3, "FAIL", None)]
    )


def test_ledger_reset(run):
    ledger = (
        "stage_path base_name calc_dt raw_loaded hist_loaded enable_ind",
        ("stuck", "A", DAY, True, False, "Y"),
        ("same day", "A", DAY, True, True, "Y"),
        ("later", "A", NEXT, None, True, "Y"),
        ("unknown if enabled", "A", NEXT, True, True, None),
        ("unknown if stuck", "B", DAY, True, None, "Y"),
        ("other feed", "B", NEXT, True, True, "Y"),
    )
    unchanged_rows = [(row[0], row[4], None) for row in ledger[1:] if row[0] != "later"]
    actual = row_multiset(
        run("ledger_reset", load_ledger=ledger),
        "stage_path",
        "hist_loaded",
        "last_update_dttm",
    )
    assert actual == row_multiset(
        [*unchanged_rows, ("later", False, datetime(2025, 5, 2))]
    )


def test_key_uniqueness(run):
    assets = [
        ("1", "7", None),
        ("1", "7", None),
        ("1", "7", "v"),
        ("1", "007", None),
        *[(None, "7", None)] * 2,
    ]
    report_df = run(
        "key_uniqueness",
        asset_hist=("clientnumber assetnumber vin", *assets),
        client_hist=("calc_dt clientid", (DAY, "1"), (BEFORE, "1")),
        invoice_hist=("clientnumber assetnumber invoicenumber", (1, 7, 5), (1, 7, 5)),
    )
    assert row_multiset(report_df) == row_multiset(
        [
            ("asset_hist", DAY, "1", "7", None, 3, 2),
            ("invoice_hist", DAY, "1", "7", 5, 2, 1),
        ]
    )


def test_required_columns(run):
    report_df = run(
        "required_columns",
        client_hist=("clientid clientname", ("", None), ("", None), (" ", "x")),
    )
    expected = [
        ("clientid", 3, 0, "PASS"),
        ("clientkey", 3, 3, "FAIL"),
        ("clientname", 3, 2, "FAIL"),
    ]
    assert row_multiset(report_df) == row_multiset(
        [("client_hist", DAY, *row) for row in expected]
    )


def test_history_row_counts(run):
    assets = ("calc_dt", (DAY,), (DAY,), (NEXT,))
    leases = ("calc_dt", (BEFORE,))
    report_df = run("history_row_counts", asset_hist=assets, lease_hist=leases)
    expected_empty = [
        (table, 0, 0, None, None, 0, "FAIL")
        for table in ("client_hist", "invoice_hist")
    ]
    expected_populated = [
        ("asset_hist", 3, 2, DAY, NEXT, 2, "PASS"),
        ("lease_hist", 1, 1, BEFORE, BEFORE, 0, "FAIL"),
    ]
    assert row_multiset(report_df) == row_multiset(expected_empty + expected_populated)


def test_orphan_check(run):
    report_df = run(
        "orphan_check",
        client_hist=(
            "calc_dt clientid parentclientid",
            (DAY, "1", None),
            (DAY, "1", "2"),
            (BEFORE, "2", "2"),
        ),
        asset_hist=(
            "clientnumber assetnumber",
            ("1", "007"),
            ("1", "007"),
            ("2", " 8"),
            (None, "9"),
        ),
        lease_hist=("clientnumber assetnumber", ("1", "007"), ("1", "7"), (None, "9")),
        invoice_hist=("clientnumber assetnumber", (1, 7), (1, 7), (2, 8), (1, None)),
    )
    assert row_multiset(report_df) == row_multiset(
        [
            ("CLIENT_PARENT", DAY, 2, 1, 0, 1),
            ("CLIENT_PARENT", BEFORE, 1, 0, 1, 0),
            ("ASSET_CLIENT", DAY, 4, 1, 2, 1),
            ("LEASE_ASSET", DAY, 3, 1, 1, 1),
            ("INVOICE_ASSET", DAY, 4, 1, 2, 1),
        ]
    )


def test_lookup_coverage(run):
    assets = ("lendercode", *zip(["A", "A", "B", "OPEN", "a", None]))
    assert row_multiset(
        run("lookup_coverage", asset_hist=assets, fleetco_lookup=LOOKUP).drop("calc_dt")
    ) == row_multiset(
        [
            ("A", 2, 2, 2, "MULTIPLIED"),
            ("B", 1, 1, 1, "SINGLE"),
            ("OPEN", 1, 0, 1, "OUT_OF_PERIOD"),
            ("a", 1, 0, 0, "UNKNOWN_CODE"),
            (None, 1, 0, 0, "UNKNOWN_CODE"),
        ]
    )


def test_column_profile(run):
    rows = [
        (" ", -1, date(1900, 1, 1)),
        (" ", -1, DAY),
        ("", 0, None),
        ("v", None, None),
    ]
    profile = run(
        "column_profile", lease_hist=("vin monthsbilled datefunded", *rows)
    ).collect()
    stats_by_column = {row.column_name: row[2:] for row in profile}
    assert stats_by_column.pop("vin") == (4, 0, 3, 3, None, None)
    assert stats_by_column.pop("monthsbilled") == (4, 1, 2, 0, -1, 0)
    assert stats_by_column.pop("datefunded") == (4, 2, 2, 1, None, None)
    assert set(stats_by_column.values()) == {(4, 4, 0, 0, None, None)}


def test_key_discovery(run):
    rows = [
        (DAY, "1", "v"),
        (DAY, "1", "v"),
        (DAY, "1", "w"),
        (DAY, "2", None),
        (BEFORE, "1", "v"),
    ]
    ranked_keys_df = run("key_discovery", lease_hist=("calc_dt assetnumber vin", *rows))
    assert row_multiset(
        ranked_keys_df.where("key_rank IN (1, 2, 3, 4, 15)")
    ) == row_multiset(
        [
            ("vin", 4, 1, 3, 1, 1),
            ("assetnumber,vin", 4, 1, 3, 1, 2),
            ("assetnumber", 4, 0, 2, 2, 3),
            ("assetsuffix", 4, 4, 0, 0, 4),
            ("contractnumber,vin", 4, 4, 0, 0, 15),
        ]
    )


def test_type_headroom(run):
    leases = ("leaserate spreadrate", (-10, 9), (-10, None), (Decimal("9.99999"), None))
    report_df = run("type_headroom", lease_hist=leases).where(
        "column_name IN ('leaserate', 'spreadrate', 'residualvalue')"
    )
    assert row_multiset(
        report_df, "column_name", "digits_used", "rows_at_limit", "status"
    ) == row_multiset(
        [
            ("leaserate", 2, 2, "FULL"),
            ("spreadrate", 1, 0, "TIGHT"),
            ("residualvalue", 0, 0, "OK"),
        ]
    )


def test_receivables_aging(run):
    invoices = [
        (1, 7, DAY - timedelta(days_overdue), 1)
        for days_overdue in (-1, 0, 60, 60, 61, 270, 271)
    ]
    invoices += [(1, 8, None, -5), (1, None, DAY, None)]
    assets = [("1", "007", "A"), ("1", "7", "A"), ("1", "8", "A"), ("1", "8", "B")]
    report_df = run(
        "receivables_aging",
        invoice_hist=(
            "clientnumber assetnumber invoiceduedate assetinvoiceopenar",
            *invoices,
        ),
        asset_hist=("clientnumber assetnumber lendercode", *assets),
        fleetco_lookup=LOOKUP,
    )
    expected_buckets = [
        (1, "NOT_DUE", 1, 1),
        (1, "0_60", 3, 3),
        (1, "61_270", 2, 2),
        (1, "270_PLUS", 1, 1),
    ]
    expected_buckets += [
        (1, "UNKNOWN", 1, -5),
        (2, "UNKNOWN", 1, -5),
        (None, "0_60", 1, 0),
    ]
    assert row_multiset(report_df.drop("calc_dt")) == row_multiset(expected_buckets)


def test_client_concentration(run):
    clients = [str(number) for number in range(11)]
    leases = [(client, "7", 10, None) for client in clients] * 2
    leases += [("9", "7", 90, 0), ("1", "7", 500, 1), ("1", "7", -5, 0)]
    assets = [(client, "7", code) for client in clients for code in "AB"]
    report_df = run(
        "client_concentration",
        lease_hist=(
            "clientnumber assetnumber remainingbookvalue leaseineligibleind",
            *leases,
        ),
        asset_hist=("clientnumber assetnumber lendercode", *assets),
        fleetco_lookup=LOOKUP,
    )
    tied_rows = [
        (rank, client, 10, 0.05)
        for rank, client in enumerate(["0", "1", "10", *"234567"], 2)
    ]
    assert row_multiset(report_df) == row_multiset(
        [(DAY, "T", *row) for row in [(1, "9", 100, 0.5), *tied_rows]]
    )


def test_invoice_allocation_check(run):
    rows = [(1, 5, 7), (1, 5, 7), (1, 5, -2), (2, None, 1), (3, 5, 6), (3, 6, None)]
    rows += [(4, 1, Decimal("0.99")), (None, 1, 2)]
    report_df = run(
        "invoice_allocation_check",
        invoice_hist=("invoicenumber invoicetotal assetinvoicetotal", *rows),
    )
    assert row_multiset(report_df.drop("calc_dt")) == row_multiset(
        [
            (2, 1, None, 1, None, "NO_TOTAL"),
            (3, 2, 6, 6, 0, "TOTALS_DIFFER"),
            (4, 1, 1, Decimal("0.99"), Decimal("0.01"), "NOT_BALANCED"),
        ]
    )


def test_cross_source_vehicles(run):
    vin_a, vin_b, vin_c, vin_d = (letter * 17 for letter in "ABCD")
    assets = [
        ("1", f" {vin_a.lower()}", "ford "),
        ("1", vin_a, "Kia"),
        (None, vin_a, None),
    ]
    assets += [("2", vin_b, "Kia"), ("3", vin_c, "Kia"), ("4", "A", "Kia")]
    vehicles = [
        (DAY, "x", vin_a, "FORD"),
        (BEFORE, "x", vin_c, "Kia"),
        (BEFORE, None, vin_b, "Ford"),
    ]
    vehicles += [(NEXT, None, vin_c, "Kia"), (DAY, "y", vin_d, None)]
    report_df = run(
        "cross_source_vehicles",
        asset_hist=("assetnumber vin make", *assets),
        vehicle_raw=("calc_dt asset_id vin make", *vehicles),
    )
    assert row_multiset(report_df) == row_multiset(
        [
            (vin_a, 2, 1, "BOTH", True),
            (vin_b, 1, 1, "BOTH", False),
            (vin_c, 1, 0, "ASSET_ONLY", None),
            (vin_d, 0, 1, "VEHICLE_ONLY", None),
        ]
    )


def test_vehicle_documents(run):
    may_1, may_2, may_3 = (date(2025, 5, day) for day in (1, 2, 3))
    files = staged(
        (NEXT, "Vehicle.txt", "asset_id|vin", "1|old", "2|kept", "2|kept", "|keyless"),
        (may_1, "Vehicle.txt", "VIN|batterykwh|asset_id", "new|60|1"),
        (may_2, "Vehicle.txt", "asset_id|vin|batterykwh", "1|unsound|n/a"),
        (NEXT, "Fleet.txt", "fleet_id|fleet_name", "07|Seven"),
        (
            may_3,
            "Asset_Values.txt",
            "assetid|fleetid|bookvalueamt",
            "1|07|.00005",
            "2|7|",
            "||1",
        ),
    )
    documents_df = run("vehicle_documents", stage_lines=files)
    assert row_multiset(
        documents_df, "assetid", "bookvalueamt", "vin", "batterykwh", "fleet_name"
    ) == {
        ("1", Decimal("0.0001"), "new", 60, "Seven"): 1,
        ("2", None, "kept", None, None): 2,
        (None, 1, None, None, None): 1,
    }


def test_statements_with_and_without_pagination(run):
    lines = [(BEFORE, 9, None), (DAY, 2, 1), (DAY, 2, 1), (DAY, None, 1), (None, 1, 1)]
    rows = [(1, 7, *line) for line in reversed(lines)] + [
        (1, 8, None, None, None),
        (None, 7, DAY, 3, 1),
    ]
    invoices = (
        "clientnumber assetnumber invoiceduedate invoicenumber assetinvoiceopenar",
        *rows,
    )
    unpaginated = row_multiset(run("collect_ordered", invoice_hist=invoices))
    assert unpaginated == row_multiset(
        [(DAY, 1, 7, lines, 5, "9, 2, 2, 1"), (DAY, 1, 8, [(None, None, None)], 1, "")]
    )
    paginated = row_multiset(
        run("statement_pages", 2, invoice_hist=invoices),
        "assetnumber",
        "page",
        "invoice_list",
    )
    assert paginated == row_multiset(
        [(7, 1, "9, 2"), (7, 2, "2"), (7, 3, "1"), (8, 1, "")]
    )


def test_chunked_sort_of_skewed_asset_produces_one_complete_statement(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    invoices_df = spark.range(3000).selectExpr(
        *(
            "current_date() AS calc_dt",
            "1 AS clientnumber",
            "7 AS assetnumber",
            "current_date() AS invoiceduedate",
        ),
        *("id * 7 % 3000 AS invoicenumber", "1 AS assetinvoiceopenar"),
    )
    statements_df = build_asset_statements(invoices_df, lines_per_sort=100)
    assert row_multiset(statements_df, "receivables.invoicenumber") == row_multiset(
        [(list(range(3000)),)]
    )


def test_carried_row_age(run):
    start_date = date(2025, 4, 26)
    changes = (
        "calc_dt asset_id",
        (start_date, "1"),
        (start_date, "1"),
        (start_date, None),
        (DAY, None),
        (DAY, "2"),
    )
    report_df = run("carried_row_age", vehicle_raw=changes)
    assert row_multiset(report_df) == row_multiset(
        [(start_date, 0, 2, 3, 1.0), (DAY, 3, 1, 2, 0.5), (DAY, 0, 2, 2, 0.5)]
    )


def test_schema_timeline(run):
    files = staged(
        (BEFORE, "a.csv", "\ufeffId|Old|ID"),
        (DAY, "a.csv", "", "x"),
        (NEXT, "a.csv", "id"),
        (NEXT, "a.2.csv", "new|ID"),
    )
    initial = [("A", BEFORE, name, None, "INITIAL") for name in ("id", "old")]
    changes = [
        ("A", NEXT, "old", BEFORE, "DROPPED"),
        ("A", NEXT, "new", BEFORE, "ADDED"),
    ]
    assert row_multiset(run("schema_timeline", stage_lines=files)) == row_multiset(
        initial + changes
    )


def test_type_override(run):
    overrides = (
        "schema_name table_name column_name data_type start_dt end_dt",
        ("LANDING", "A", "N", "VARCHAR", str(BEFORE), str(NEXT)),
        ("LANDING", "A", "N", "NUMBER(2,1)", str(DAY), str(DAY)),
        ("LANDING", "A", "T", "DATE", str(DAY), None),
        ("LANDING", "A", "ABSENT", "DATE", str(DAY), str(DAY)),
    )
    files = staged((DAY, "a.csv", "n|t", "9.94|x", "9.95|x", "9.95|x", "|x", "ragged"))
    report_df = run("type_override", stage_lines=files, type_overrides=overrides)
    assert row_multiset(report_df) == row_multiset(
        [("A", DAY, "n", "decimal(3,2)", "decimal(2,1)", DAY, 3, 2)]
    )
