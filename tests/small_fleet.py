"""Synthetic fleet data for a few assets over two days, with the edge cases that document building must handle."""

from decimal import Decimal

from dayfold.fleet.documents import DocumentInputs
from dayfold.session import create_local_df
from tests.helpers import MON, TUE

# Consecutive integers that become equal when cast to double.
LONG_NUMBER = 900000000000000001
ITS_NEIGHBOUR = 900000000000000002


def small_fleet(spark) -> DocumentInputs:
    assets = [
        ("1", "7", "A"),
        ("1", "7", "A"),
        ("2", "007", "A"),
        ("1", " 7", "A"),
        ("1", str(LONG_NUMBER), "TWO"),
        (None, None, "A"),
        ("1", "8", "ENDS"),
        ("1", "9", "OPEN"),
        ("1", "10", "a"),
    ]
    invoices = [(1, 7, 1, "1.00")] * 6 + [
        (1, 7, invoice, "0.10") for invoice in range(2, 7)
    ]
    invoices += [
        (2, 7, 7, None),
        (1, ITS_NEIGHBOUR, 8, "5.00"),
        (None, None, 9, "9.00"),
        (1, 9, 10, "3.00"),
    ]
    invoices += [(1, LONG_NUMBER, 11, "2.00")] * 3
    invoices = [
        (
            Decimal(client) if client else None,
            Decimal(asset) if asset else None,
            invoice,
            open_ar and Decimal(open_ar),
        )
        for client, asset, invoice, open_ar in invoices
    ]
    lookup = [
        ("A", 1, MON, TUE),
        ("A", 1, TUE, TUE),
        ("TWO", 1, MON, TUE),
        ("TWO", None, MON, TUE),
        ("ENDS", 2, MON, MON),
        ("OPEN", 3, MON, None),
    ]

    def create_history_df(
        schema: str, monday_rows: list, tuesday_rows: list | None = None
    ):
        rows = [
            (day, day, *row)
            for day, snapshot in (
                (MON, monday_rows),
                (TUE, tuesday_rows or monday_rows),
            )
            for row in snapshot
        ]
        return create_local_df(
            spark, rows, f"calc_dt date, calcdate date, {schema}"
        ).coalesce(2)

    return DocumentInputs(
        create_history_df(
            "clientnumber string, assetnumber string, lendercode string", assets
        ),
        create_history_df(
            "clientid string, clientname string",
            [("1", "One"), ("1", "One"), (None, "Nobody")],
        ),
        create_history_df(
            "clientnumber string, assetnumber string, remainingbookvalue decimal(14,2)",
            [("1", "7", Decimal(100)), ("1", "7", None), ("2", "007", Decimal(5))],
            [("1", "7", Decimal(100)), ("1", "7", None), ("2", "007", Decimal(4))],
        ),
        create_history_df(
            "clientnumber decimal(18,0), assetnumber decimal(18,0), invoicenumber int, assetinvoiceopenar decimal(9,2)",
            invoices,
            list(reversed(invoices[:-1])),
        ),
        create_local_df(
            spark,
            lookup,
            "fleetco_id_input string, fleetco_id bigint, start_dt date, end_dt date",
        ),
    )
