"""Test model accuracy on held-out data."""

import math
import random
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from dayfold.fleet.models import predict_charge_off_risks, predict_resale_values
from dayfold.operators.anomalies import fit_change_model, get_row_changes, score_changes
from dayfold.operators.snapshots import get_snapshot
from dayfold.queries import learning
from dayfold.queries.sandbox import CLOSED_DATE
from dayfold.session import create_local_df
from dayfold.sources.extract import Extract
from tests.helpers import MON, TUE, WED, row_multiset, connect_duckdb

SALES = """
FROM (SELECT DISTINCT * FROM asset_hist WHERE calc_dt = '2025-04-29')
WHERE least(solddate, vehicledeliverydate) > '1900-01-01' AND solddate - vehicledeliverydate IS NOT NULL
    AND grosssaleamount > 0 AND vendorinvoiceamount > 0
"""


@pytest.fixture
def small_extract(spark, data_root):
    return Extract(spark, str(data_root / "sf0.01"))


def test_resale_model_outperforms_historical_mean_baseline(spark, data_root):
    duckdb_conn = connect_duckdb(data_root / "sf0.1")
    ((train_mean,),) = duckdb_conn.sql(
        f"SELECT avg(grosssaleamount) {SALES} AND solddate < '2025-01-01'"
    ).fetchall()
    holdout_query = f"SELECT clientnumber, assetnumber, solddate, grosssaleamount {SALES} AND solddate >= '2025-01-01'"
    sales = learning.resale_value_model(spark, str(data_root / "sf0.1")).collect()

    assert row_multiset([sale[:4] for sale in sales]) == row_multiset(
        duckdb_conn.sql(holdout_query).fetchall()
    )
    mae = fmean(
        abs(float(sale.grosssaleamount) - sale.predicted_amount) for sale in sales
    )
    assert mae < 0.3 * fmean(
        abs(float(sale.grosssaleamount) - train_mean) for sale in sales
    )


def test_resale_model_avoids_target_leakage_and_handles_unseen_or_null_features(
    small_extract,
):
    assets_df = get_snapshot(small_extract.read("asset_hist"), CLOSED_DATE)
    cutoff = date(2025, 1, 1)

    def override_holdout_values(df, **overrides):
        is_holdout = col("solddate") >= cutoff
        return df.withColumns(
            {
                name: when(is_holdout, value).otherwise(col(name))
                for name, value in overrides.items()
            }
        )

    unseen_df = override_holdout_values(
        assets_df, make="never seen", vehicletype=None, gvwr=None, clientnumber=None
    )
    predictions, repriced_predictions = (
        sorted(
            sale.predicted_amount
            for sale in predict_resale_values(df, cutoff).collect()
        )
        for df in (
            unseen_df,
            override_holdout_values(unseen_df, grosssaleamount=1, netsaleamount=1),
        )
    )
    assert predictions and all(0 < amount < math.inf for amount in predictions)
    assert repriced_predictions == pytest.approx(predictions, rel=1e-3)
    assert predict_resale_values(assets_df, date(1950, 1, 1)).isEmpty()


def test_charge_off_model_has_high_auc_on_holdout_leases(spark, data_root):
    leases = learning.charge_off_risk_model(spark, str(data_root / "sf0.1")).collect()
    positive_scores, negative_scores = (
        [lease.risk for lease in leases if lease.charged_off == label]
        for label in (True, False)
    )
    assert all(0 <= lease.risk <= 1 for lease in leases)
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        > 0.8
    )


def test_charge_off_model_returns_default_risk_without_training_data(small_extract):
    leases_df = get_snapshot(small_extract.read("lease_hist"), CLOSED_DATE)
    assert set(
        row_multiset(predict_charge_off_risks(leases_df, date(1950, 1, 1)), "risk")
    ) == {(0.5,)}


def test_flags_only_injected_anomalies_on_holdout_date(spark):
    rng, rows = random.Random(8), []
    for record_id in range(600):
        first_payment = rng.randint(300, 600)
        second_payment = rng.randint(300, 600)
        rows += [
            (MON, record_id, "v", 20_000, 30),
            (TUE, record_id, "v", 20_000 - first_payment, 29),
        ]
        rows += [(WED, record_id, "v", 20_000 - first_payment - second_payment, 28)] * 2
    # The corrupted rows are synthetic test data.
    anomalies = {
        1: ("v", 2_000_000, 28),
        2: ("other", 19_100, 28),
        3: ("v", 19_100, 3),
        4: ("v", None, 29),
    }
    rows = [
        (*row[:2], *anomalies[row[1]]) if row[0] == WED and row[1] in anomalies else row
        for row in rows
    ]
    rows.append((WED, 5, "v", -999_999, 28))

    changes_df = get_row_changes(
        create_local_df(
            spark, rows, "calc_dt date, id int, vin string, balance int, months int"
        ),
        ["id"],
    )
    scores_df = score_changes(
        changes_df, fit_change_model(changes_df.where(col("calc_dt") < WED))
    )
    assert row_multiset(scores_df.where("flagged"), "calc_dt", "id") == row_multiset(
        [(WED, record_id) for record_id in [*anomalies, 5]]
    )


def test_anomaly_rate_is_low_for_real_lease_changes(spark, data_root):
    scores = learning.snapshot_anomaly_scores(spark, str(data_root / "sf0.1")).collect()
    assert len(scores) > 100 and all(
        0 <= row.anomaly_score < math.inf for row in scores
    )
    assert fmean(row.flagged for row in scores) < 0.05


def test_flags_capitalized_cost_changes_but_not_routine_billing(spark, data_root):
    scores = learning.balance_anomaly_scores(spark, str(data_root / "sf0.1")).collect()
    billing_columns = "accumdepreciation,monthsbilled,remainingbookvalue"
    assert (
        fmean(row.flagged for row in scores if row.changed_columns == "capcosttotal")
        == 1
    )
    assert (
        fmean(row.flagged for row in scores if row.changed_columns == billing_columns)
        < 0.05
    )
