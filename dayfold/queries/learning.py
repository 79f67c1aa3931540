"""Prediction, anomaly detection and fuzzy name matching queries, tested on held-out data instead of reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dayfold.fleet.models import predict_charge_off_risks, predict_resale_values
from dayfold.fleet.second_source import get_current_fleets, match_fleets
from dayfold.fleet.tables import ASSET_KEY, ASSETS, CLIENTS, LEASES, SOURCE_DATE
from dayfold.operators.anomalies import fit_change_model, get_row_changes, score_changes
from dayfold.operators.dedup import latest_rows
from dayfold.operators.matching import MIN_TYPO_LENGTH
from dayfold.operators.snapshots import get_snapshot
from dayfold.queries.sandbox import CLOSED_DATE
from dayfold.queries.staging import read_feed_lines
from dayfold.session import checkpoint_df
from dayfold.sources.extract import Extract


def resale_value_model(
    spark: SparkSession,
    data_dir: str,
    calc_dt: date = CLOSED_DATE,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Train a resale value model on vehicle sales before ``cutoff`` and predict values for later sales."""
    return predict_resale_values(
        get_snapshot(Extract(spark, data_dir).read(ASSETS), calc_dt), cutoff
    )


def charge_off_risk_model(
    spark: SparkSession,
    data_dir: str,
    calc_dt: date = CLOSED_DATE,
    cutoff: date = date(2023, 7, 1),
) -> DataFrame:
    """Train a charge-off risk model on leases funded before ``cutoff`` and score the later leases."""
    return predict_charge_off_risks(
        get_snapshot(Extract(spark, data_dir).read(LEASES), calc_dt), cutoff
    )


def snapshot_anomaly_scores(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Score every day-over-day lease change with an anomaly model trained on changes before ``calc_dt``.

    That date is held out of training so that a bad delivery cannot contaminate the baseline.
    """
    changes_df = checkpoint_df(
        get_row_changes(
            Extract(spark, data_dir).read(LEASES), ASSET_KEY, ignore=[SOURCE_DATE]
        )
    )
    return score_changes(
        changes_df, fit_change_model(changes_df.where(col("calc_dt") < calc_dt))
    )


def balance_anomaly_scores(
    spark: SparkSession, data_dir: str, checked_until: date = CLOSED_DATE
) -> DataFrame:
    """Score daily changes in unvalidated lease balances with a model trained on the earlier, validated history.

    A value that is wrong for one day is flagged twice: when it appears and when it is corrected.
    """
    extract = Extract(spark, data_dir)
    balances_df = extract.read("lease_balances")
    is_validated = col("calc_dt") <= checked_until
    snapshots_df = (
        extract.read(LEASES)
        .where(is_validated)
        .select(balances_df.columns)
        .union(balances_df.where(~is_validated))
    )
    changes_df = checkpoint_df(get_row_changes(snapshots_df, ASSET_KEY))
    return score_changes(
        changes_df.where(~is_validated),
        fit_change_model(changes_df.where(is_validated)),
    )


def client_name_matching(
    spark: SparkSession, data_dir: str, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Fuzzy-match each staged fleet to a client's latest name, allowing formatting differences or a typo.

    Typos are not tolerated in names shorter than ``min_typo_length`` letters.
    """
    extract = Extract(spark, data_dir)
    clients_df = latest_rows(extract.read(CLIENTS), ["clientid"])
    return match_fleets(
        get_current_fleets(read_feed_lines(extract, ["FLEET"])),
        clients_df,
        min_typo_length,
    )
