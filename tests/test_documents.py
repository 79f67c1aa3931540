from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from dayfold.fleet import document_reports as reports
from dayfold.fleet.documents import (
    DOCUMENTS_TABLE,
    backfill_documents,
    rebuild_documents,
    open_documents,
)
from dayfold.operators.nesting import nest_children
from dayfold.session import generate_unique_name
from dayfold.sources.warehouse import Warehouse
from tests.helpers import MON, TUE, row_multiset
from tests.small_fleet import LONG_NUMBER, small_fleet


@pytest.fixture(scope="module")
def fleet(spark):
    return small_fleet(spark)


@pytest.fixture(scope="module", params=[1000, 2], ids=["whole", "paged"])
def stored(request, spark, fleet, tmp_path_factory):
    """Build documents for both dates. Every report must return the same result with and without pagination."""
    warehouse = Warehouse.open(
        spark, generate_unique_name("test"), str(tmp_path_factory.mktemp("documents"))
    )
    assert (
        rebuild_documents(
            warehouse, [MON, TUE], fleet, page_size=request.param
        ).documents
        == 15
    )
    documents = open_documents(warehouse)
    assert documents.pages.where("recv_page > 0").isEmpty() == (request.param == 1000)
    assert warehouse.read(DOCUMENTS_TABLE).count() == 15
    return documents


@pytest.fixture
def monday(stored):
    return stored.between(MON, MON)


def test_reassembled_document_contains_all_receivables(monday):
    lengths = row_multiset(monday.whole(), "json_array_length(to_json(recv_json))")
    assert lengths == {(11,): 2, (1,): 1, (3,): 2, (0,): 3}


def test_documents_join_distinct_rows_and_nest_only_matching_invoices(monday):
    paths = {
        "name": ("CLIENT_DATA.clientname", "string"),
        "value": ("LEASE_DATA.remainingbookvalue", "int"),
    }
    assert row_multiset(
        reports.compute_document_totals(
            monday, ["asset_id", "fleetco_id", "clientnumber"], paths
        )
    ) == row_multiset(
        [
            ("7", 1, "1", "One", 100, 11, Decimal("6.5")),
            ("7", 1, "1", "One", None, 11, Decimal("6.5")),
            ("007", 1, "2", None, 5, 1, 0),
            (" 7", 1, "1", "One", None, 0, 0),
            (str(LONG_NUMBER), 1, "1", "One", None, 3, 6),
            (str(LONG_NUMBER), None, "1", "One", None, 3, 6),
            (None, 1, None, None, None, 0, 0),
            ("8", 2, "1", "One", None, 0, 0),
        ]
    )


def test_control_totals_count_each_document_once(monday):
    assert row_multiset(reports.compute_control_totals(monday, [])) == row_multiset(
        [(8, 6, 3, 3, 29, 11, 25, 105)]
    )


def test_explode_returns_all_invoice_rows_and_one_row_per_empty_array(monday):
    invoice_counts = row_multiset(
        reports.explode_receivables(
            monday, [], {}, {"invoice": ("invoicenumber", "int")}
        ),
        "invoice",
    )
    assert invoice_counts == {
        (1,): 12,
        **{(number,): 2 for number in range(2, 7)},
        (7,): 1,
        (11,): 6,
        (None,): 3,
    }


def test_document_keys_are_preserved_for_nulls_and_unmatched_joins(monday):
    key_counts = {
        row[:2]: row[2:] for row in reports.profile_document_keys(monday).collect()
    }
    assert len(key_counts) == 5 + 4 + 5 + 6
    assert key_counts["CLIENT_DATA", "calc_dt"] == (8, 6)
    assert key_counts["RECV_JSON", "assetinvoiceopenar"] == (29, 28)


def test_change_detection_ignores_dates_and_order_but_counts_duplicate_receivables(
    stored,
):
    assert row_multiset(reports.get_document_changes(stored, TUE)) == row_multiset(
        [
            ("2", "007", "CHANGED", True, False),
            ("1", str(LONG_NUMBER), "CHANGED", False, True),
            ("1", "8", "REMOVED", None, None),
        ]
    )


def test_reconciliation_accounts_for_every_invoice_row(monday, fleet):
    snapshot = fleet.on([MON])
    assert row_multiset(
        reports.reconcile_receivables(monday, snapshot.assets, snapshot.invoices).drop(
            "calc_dt"
        )
    ) == row_multiset(
        [
            ("REPEATED", 14, Decimal("12.5"), 25),
            ("ONCE", 1, 0, 0),
            ("UNKNOWN_ASSET", 1, 5, 0),
            ("NO_KEY", 1, 9, 0),
            ("NOT_FUNDED", 1, 3, 0),
        ]
    )


def test_backfill_resumes_and_rebuild_overwrites_only_target_date_with_new_columns(
    warehouse, fleet
):
    assert backfill_documents(warehouse, "june", last=MON, inputs=fleet) == [MON]
    assert backfill_documents(warehouse, "june", inputs=fleet) == [TUE]
    assert backfill_documents(warehouse, "june", inputs=fleet) == []

    rebuild_documents(
        warehouse,
        TUE,
        fleet._replace(assets=fleet.assets.withColumn("colour", lit("red"))),
    )
    colours_df = reports.extract_document_values(
        open_documents(warehouse), ["calc_dt"], {"c": ("ASSET_DATA.colour", "string")}
    )
    assert row_multiset(colours_df) == {(MON, None): 8, (TUE, "red"): 7}
    assert (
        reports.get_document_changes(open_documents(warehouse), TUE)
        .where("body_changed")
        .count()
        == 5
    )

    assert (
        rebuild_documents(
            warehouse, TUE, fleet._replace(assets=fleet.assets.limit(0))
        ).documents
        == 0
    )
    assert warehouse.days(DOCUMENTS_TABLE) == [MON]


def test_skewed_parent_is_split_into_small_pages_despite_duplicate_children(spark):
    children_df = spark.range(9000).selectExpr(
        "if(id < 6000, 0, id) AS parent", "if(id < 3000, 0, id) AS value"
    )
    nested_df = nest_children(
        spark.range(9000), children_df, {"parent": col("id")}, "listed", page_size=100
    )
    pages = nested_df.where("id = 0").select("listed.*").collect()
    assert len(pages) == 60 and {page.total for page in pages} == {6000}
    assert max(len(page.rows) for page in pages) < 150
    assert row_multiset(
        [child for page in pages for child in page.rows]
    ) == row_multiset(children_df.where("parent = 0"))
