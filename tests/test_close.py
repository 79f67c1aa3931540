import pytest

from dayfold.fleet.close import CountMismatchError, run_daily_close
from dayfold.fleet.documents import open_documents
from dayfold.fleet.tables import (
    ASSETS,
    CLIENTS,
    FEED_KEYS,
    FUNDING_LOOKUP,
    INVOICES,
    LEASES,
    SOURCE_DATE,
)
from dayfold.plans.checks import QUALITY_RESULTS, run_quality_suite
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS
from tests.helpers import MON, TUE, row_multiset, write_stage_file
from tests.small_fleet import small_fleet


def test_daily_close_tolerates_rejected_feed_but_fails_on_count_mismatch(
    spark, loader, stage, warehouse
):
    fleet = small_fleet(spark).on([MON])
    for table, df in zip((ASSETS, CLIENTS, LEASES, INVOICES), fleet):
        warehouse.replace(table, df, DATE_PARTITION_COLUMNS)
    warehouse.replace(FUNDING_LOOKUP, fleet.lookup)
    write_stage_file(
        stage,
        TUE,
        "asset.csv",
        "calcdate|clientnumber|assetnumber|lendercode",
        *[f"{TUE}|1|07|A"] * 2,
    )
    write_stage_file(stage, TUE, "client.csv", "clientid", "1")
    write_stage_file(
        stage,
        TUE,
        "invoice.csv",
        "clientnumber|assetnumber|assetinvoiceopenar",
        "1|7|2",
        "1|7|3",
    )
    write_stage_file(stage, TUE, "lease.csv")

    for _ in range(2):
        assert row_multiset(run_daily_close(loader, TUE)) == row_multiset(
            [(1, 1, 1, 0, 2, 5, 0)]
        )

    run_quality_suite(warehouse, TUE, FEED_KEYS, SOURCE_DATE)
    assert row_multiset(
        warehouse.read(QUALITY_RESULTS).where("status = 'FAIL'"),
        "table_name",
        "check_name",
        "observed",
    ) == row_multiset(
        [
            (ASSETS, "KEY_UNIQUE", 1),
            (CLIENTS, "SOURCE_DATE", 1),
            (INVOICES, "KEY_FILLED", 2),
            (INVOICES, "SOURCE_DATE", 2),
            (LEASES, "NOT_EMPTY", 0),
            (LEASES, "LOAD_FINISHED", 0),
        ]
    )

    warehouse.drop_partitions(INVOICES, DATE_PARTITION_COLUMNS, [(TUE,)])
    with pytest.raises(CountMismatchError, match="INVOICE"):
        run_daily_close(loader, TUE)
    assert row_multiset(
        open_documents(warehouse).with_sums(), "receivables_count"
    ) == row_multiset([(2,)])
