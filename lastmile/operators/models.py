"""Delivery failure model and daily volume forecast.

Both learn from the whole history with Spark: the failure model is a
distributed logistic regression (MLlib) over parcel features, the forecast
a seasonal day-of-week average per zipcode area computed by aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.text import zipcode_area
from lastmile.functions.time import utc_date, utc_hour

NUMERIC_FEATURES = ["log_volume", "weight", "cost", "hour", "weekday", "lines"]


def parcel_features(parcels: DataFrame, first: DataFrame) -> DataFrame:
    """Features of each order's parcel: area, log volume, weight, cost,
    order hour and weekday and the number of lines."""
    base = parcels.join(first.select("order_id", "line_count"), "order_id")
    return base.select(
        "order_id", F.coalesce(zipcode_area(F.col("zipcode")), F.lit("??")).alias("area"),
        F.log1p(F.coalesce("total_dimensions", F.lit(0)).cast("double")).alias("log_volume"),
        F.coalesce("total_weight", F.lit(0)).cast("double").alias("weight"),
        F.coalesce("total_cost", F.lit(0)).cast("double").alias("cost"),
        utc_hour(F.col("order_ts")).cast("double").alias("hour"),
        F.dayofweek(utc_date(F.col("order_ts"))).cast("double").alias("weekday"),
        F.col("line_count").cast("double").alias("lines"))


def holdout(order_id_col: str = "order_id", test_share: int = 2) -> F.Column:
    """Deterministic split: about ``test_share`` in ten orders are held out."""
    return F.pmod(F.xxhash64(F.col(order_id_col)), F.lit(10)) < test_share


def fit_failure_model(labelled: DataFrame, max_iter: int = 25):
    """Logistic regression of ``label`` (1.0 when the first status is not
    'delivered') on the area (one-hot) and the numeric features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    stages = [
        StringIndexer(inputCol="area", outputCol="area_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["area_idx"], outputCols=["area_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["area_vec", "numeric_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(labelled)


def failure_scores(model, features: DataFrame) -> DataFrame:
    """Probability that the first status will not be 'delivered'."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select("order_id", "area",
                         vector_to_array("probability")[1].alias("p_not_delivered"))


def delivery_failure_model(features: DataFrame, first_status: DataFrame) -> DataFrame:
    """Train on parcels whose first status is known and score the parcels
    still without a status."""
    # The features come from decoding, parcel totals and joins; each pipeline
    # stage and optimizer pass reads them again, so they are computed once.
    features = features.persist()
    labelled = (features.join(first_status.select("order_id", "status"), "order_id")
                .withColumn("label", (F.col("status") != "delivered").cast("double")))
    training = labelled.where(~holdout()).persist()
    try:
        model = fit_failure_model(training)
    finally:
        training.unpersist()
    open_parcels = features.join(first_status.select("order_id"), "order_id", "left_anti")
    return failure_scores(model, open_parcels).withColumn(
        "predicted_failure", F.col("p_not_delivered") >= F.lit(0.5))


def daily_area_volume(parcels: DataFrame) -> DataFrame:
    """Parcels and volume per zipcode area and UTC day."""
    return (parcels.select(F.coalesce(zipcode_area(F.col("zipcode")), F.lit("??")).alias("area"),
                           utc_date(F.col("order_ts")).alias("day"), "total_dimensions")
            .groupBy("area", "day")
            .agg(F.count(F.lit(1)).alias("n_parcels"),
                 F.coalesce(F.sum("total_dimensions"), F.lit(0)).alias("volume")))


def weekday_forecast(daily: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast each area's parcels and volume for the ``horizon_days`` after
    the last day of history: the mean of the same weekday over the whole
    history, where days without parcels count as zero. One row per area and day."""
    first, last = (daily.select(f("day")).scalar() for f in (F.min, F.max))
    weekday = F.pmod(F.datediff("day", F.lit("1970-01-01").cast("date")), F.lit(7))
    sums = (daily.groupBy("area", weekday.alias("weekday"))
            .agg(F.sum("n_parcels").alias("parcels"), F.sum("volume").alias("volume")))
    days = (daily.select("area").distinct()
            .select("area", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("day"))
            .withColumn("weekday", weekday))
    # How often the forecast day's weekday occurs from the first to the last day of history.
    back = F.pmod(F.datediff(last, "day"), F.lit(7))
    times = F.floor((F.datediff(last, first) - back) / 7) + 1
    mean = lambda c: F.when(times > 0, F.coalesce(F.col(c), F.lit(0)) / times).otherwise(F.lit(0.0))
    return days.join(sums, ["area", "weekday"], "left").select(
        "area", "day", mean("parcels").alias("forecast_parcels"), mean("volume").alias("forecast_volume"))
