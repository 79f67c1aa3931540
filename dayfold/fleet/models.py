"""Resale value and charge-off risk models that train on records before a cutoff date and score the rest.

Both are regularised linear models on Spark ML, so training is a few distributed aggregations. Categorical
features are hashed, which needs no vocabulary and handles values not seen during training.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    try_divide,
    zip_with,
)

from dayfold.fleet.tables import ASSET_KEY
from dayfold.functions.amounts import signed_log
from dayfold.functions.keys import normalize_code
from dayfold.operators.profiling import SENTINEL_DATE
from dayfold.session import checkpoint_df

_NUM_HASH_FEATURES = 256


def predict_resale_values(assets: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``predicted_amount`` for each sale on or after ``cutoff``, training on earlier sales.

    Vehicles depreciate by a constant percentage per year, so the model fits the log of the ratio of sale
    amount to purchase price. Predicted ratios are clipped to the range seen in training.
    """
    price = col("vendorinvoiceamount").cast("double")
    is_training = col("solddate") < cutoff
    has_valid_dates = _is_set("solddate") & _is_set("vehicledeliverydate")
    sales_df = assets.where(
        has_valid_dates & (col("grosssaleamount") > 0) & (price > 0)
    )
    numeric_features = {
        "age": datediff("solddate", "vehicledeliverydate") / 365.25,
        "price": log(price),
        "weight": signed_log(col("gvwr")),
        "upfit": signed_log(col("upfitcost")),
        "casualty": col("casualtyind"),
    }
    labelled_df = sales_df.distinct().withColumn(
        "label", log(col("grosssaleamount") / price)
    )
    features_df = _with_features(
        labelled_df,
        is_training,
        numeric_features,
        ["vehicletype", "make", "fueltype", "programtype"],
    )
    train_df = features_df.where(is_training)
    test_df = features_df.where(~is_training)

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored_df = test_df.withColumn(
            "prediction", lit(min_label).cast("double")
        ).dropna(subset=["prediction"])
    else:
        scored_df = (
            LinearRegression(regParam=0.005, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    resale_ratio = exp(greatest(least("prediction", lit(max_label)), lit(min_label)))
    return scored_df.select(
        *ASSET_KEY,
        "solddate",
        "grosssaleamount",
        (price * resale_ratio).alias("predicted_amount"),
    )


def predict_charge_off_risks(leases: DataFrame, cutoff: date) -> DataFrame:
    """Return the charge-off ``risk`` for each lease funded on or after ``cutoff``, training on earlier leases.

    If the training set has fewer than two classes, fall back to its Laplace-smoothed charge-off rate.
    """
    is_training = col("datefunded") < cutoff
    unpaid_principal = col("unpaidprincipalrent")
    numeric_features = {
        "spread": col("spreadrate"),
        "base_rate": col("baseinstrumentrate"),
        "in_arrears": unpaid_principal > 0,
        "unpaid_share": try_divide(unpaid_principal, col("capcosttotal")),
        "cost": signed_log(col("capcosttotal")),
        "term": col("originalleaseterm"),
    }
    funded_df = leases.where(_is_set("datefunded")).distinct()
    labelled_df = funded_df.withColumn(
        "label", _is_set("chargeoffdate").eqNullSafe(True).cast("double")
    )
    features_df = _with_features(
        labelled_df,
        is_training,
        numeric_features,
        ["leasetype", "paymentfrequency", "interestratetype"],
    )
    train_df = features_df.where(is_training)
    test_df = features_df.where(~is_training)

    train_count, charge_off_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if charge_off_count in (0, train_count):
        scored_df = test_df.withColumn(
            "risk", lit((charge_off_count + 1) / (train_count + 2))
        )
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        scored_df = test_df.withColumn("risk", _probability_expr(model))
    return scored_df.select(
        *ASSET_KEY, "contractnumber", (col("label") == 1).alias("charged_off"), "risk"
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Return the model's positive-class probability as a column expression.

    ``model.transform`` would serialize the training summary, which references the Spark session.
    Spark 4.1 cannot serialize the session once any job has observed metrics.
    """
    terms = zip_with(
        vector_to_array(col("features")),
        lit(model.coefficients.toArray()),
        lambda x, w: x * w,
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, term: acc + term))
    )


def _is_set(date_column: str) -> Column:
    return col(date_column) > SENTINEL_DATE


def _with_features(
    df: DataFrame,
    is_training: Column,
    numeric_features: Mapping[str, Column],
    categorical_features: Sequence[str],
) -> DataFrame:
    """Add the ``features`` vector, using statistics from the training rows only.

    Missing numeric values are imputed with the median. Outliers are clipped to the 0.2 and 99.8 percentiles
    so that one mistyped date or amount cannot skew a linear model.
    """
    numeric_columns = {
        f"_{name}": value.cast("double") for name, value in numeric_features.items()
    }
    categorical_columns = {
        f"_{name}": normalize_code(name) for name in categorical_features
    }
    checkpointed_df = checkpoint_df(
        df.withColumns(numeric_columns | categorical_columns)
    )
    percentile_exprs = (
        percentile_approx(name, [0.002, 0.5, 0.998]) for name in numeric_columns
    )
    clipped_columns = {}
    for name, percentiles in zip(
        numeric_columns,
        checkpointed_df.where(is_training).agg(*percentile_exprs).first(),
    ):
        low, median, high = map(lit, percentiles or [0.0] * 3)
        clipped_columns[name] = greatest(low, least(high, coalesce(name, median)))
    hasher = FeatureHasher(
        inputCols=list(categorical_columns),
        outputCol="_categories",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, "_categories"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(checkpointed_df.withColumns(clipped_columns))
    )
