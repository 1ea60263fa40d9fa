"""Learned alternatives to the rule tables, trained with Spark ML.

Training runs distributed (k-means||, L-BFGS logistic regression); features
are built with the same DataFrame expressions as the reports, so nothing is
collected to the driver but model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.exprs import month_start, months_apart, timestamp, whole_days
from sellerlens.operators.bases import TS, delivered_lines
from sellerlens.session import checkpoint_root
from sellerlens.sources.tables import Marketplace

RFM_FEATURES = ["recency_days", "log_frequency", "log_monetary"]


def rfm_kmeans_segments(metrics: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster sellers on standardised recency, log orders and log revenue.

    Segments are numbered 1..k by mean revenue of their centre, ascending, so
    the numbering reads like the rule tiers (higher is more valuable).
    """
    features = metrics.select(
        "seller_id", "seller_state", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("recency_days_f"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.col("monetary").cast("double")).alias("log_monetary"))
    # Every stage fit and each k-means iteration reads the features: write them once.
    checkpoint_root(features.sparkSession)
    features = features.checkpoint(eager=True)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days_f", "log_frequency", "log_monetary"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(features)
    clustered = model.transform(features)
    # Rank clusters by their members' mean log revenue: k rows, numbered in one small window.
    order = (clustered.groupBy("_cluster").agg(F.avg("log_monetary").alias("_value"))
             .withColumn("segment", F.row_number().over(Window.orderBy("_value", "_cluster")).cast("int")))
    return (clustered.join(F.broadcast(order), "_cluster")
            .select("seller_id", "seller_state", "recency_days", "frequency", "monetary", "segment"))


def activity_features(m: Marketplace, as_of: str) -> DataFrame:
    """Delivered activity of each known seller before ``as_of``: recency, orders, revenue, tenure."""
    lines = delivered_lines(m, order_cols=(TS,), until=as_of)
    per_seller = lines.groupBy("seller_id").agg(
        F.max(TS).alias("_last"), F.min(TS).alias("_first"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("revenue"))
    known = m.unique_sellers("seller_state")
    return known.join(per_seller, "seller_id").select(
        "seller_id", "seller_state",
        whole_days("_last", timestamp(as_of)).cast("double").alias("recency_days"),
        F.col("orders").cast("double").alias("orders"),
        F.log1p("revenue").alias("log_revenue"),
        whole_days("_first", timestamp(as_of)).cast("double").alias("tenure_days"))


CHURN_FEATURES = ["recency_days", "orders", "log_revenue", "tenure_days"]


def churn_training_set(m: Marketplace, cutoff: str, horizon_days: int) -> DataFrame:
    """Features at ``cutoff`` and label 1 when the seller has no delivered sale in the next ``horizon_days``."""
    end = F.date_add(timestamp(cutoff).cast("date"), horizon_days).cast("timestamp_ntz")
    later = (delivered_lines(m, item_cols=("seller_id",), order_cols=(TS,), since=cutoff)
             .filter(F.col(TS) < end).select("seller_id").distinct().withColumn("_sold", F.lit(1)))
    return (activity_features(m, cutoff).join(later, "seller_id", "left")
            .withColumn("label", F.when(F.col("_sold").isNull(), 1.0).otherwise(0.0)).drop("_sold"))


def seller_churn_model(m: Marketplace, as_of: str = "2018-10-01 00:00:00", horizon_days: int = 90,
                       reg_param: float = 0.01) -> DataFrame:
    """Chance that each active seller makes no delivered sale in the ``horizon_days`` after ``as_of``.

    The model learns from the previous window: features ``horizon_days``
    before ``as_of`` and whether a sale followed within the window.
    """
    cutoff_date = F.date_sub(timestamp(as_of).cast("date"), horizon_days)
    cutoff = m.orders.sparkSession.range(1).select(cutoff_date.cast("string")).first()[0] + " 00:00:00"
    checkpoint_root(m.orders.sparkSession)
    train = churn_training_set(m, cutoff, horizon_days).checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw")
    pipeline = Pipeline(stages=[
        assembler, StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param,
                           probabilityCol="_p", rawPredictionCol="_raw_pred", predictionCol="_pred")])
    model = pipeline.fit(train)
    scored = model.transform(activity_features(m, as_of))
    return scored.select("seller_id", "seller_state", "recency_days", "orders", "log_revenue", "tenure_days",
                         vector_to_array("_p")[1].alias("churn_probability"))


def monthly_delivered_gmv(m: Marketplace) -> DataFrame:
    """Delivered GMV of known sellers per purchase month, all history."""
    lines = delivered_lines(m, item_cols=("seller_id", "price"), order_cols=(TS,)).join(
        m.seller_ids(), "seller_id", "left_semi")
    return lines.groupBy(month_start(TS).alias("month")).agg(
        F.sum("price").cast("decimal(20,2)").alias("gmv"), F.max(TS).alias("_last_sale"))


def gmv_forecast(m: Marketplace, horizon: int = 3, window: int | None = None) -> DataFrame:
    """Linear-trend forecast of delivered GMV for the ``horizon`` months after the last complete month.

    The month of the latest purchase is treated as incomplete and left out;
    the trend is fitted on all complete months, or on the last ``window`` of them.
    """
    spark = m.orders.sparkSession
    checkpoint_root(spark)
    monthly = monthly_delivered_gmv(m).checkpoint()  # a row per month, read several times
    last = monthly.agg(F.max("month").alias("_open")).first()["_open"]  # one value
    complete = monthly.filter(F.col("month") < F.lit(last))
    anchor = F.lit(last)
    series = (complete.withColumn("t", months_apart(anchor, "month").cast("double"))
              .filter(F.lit(True) if window is None else F.col("t") >= -window)
              .select("t", F.col("gmv").cast("double").alias("gmv")))
    assembler = VectorAssembler(inputCols=["t"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="gmv").fit(assembler.transform(series))
    ahead = spark.range(0, horizon).select((F.col("id") + 0).cast("double").alias("t"))
    # Months 0.. horizon-1 after the last complete month start at the open month.
    predicted = model.transform(assembler.transform(ahead))
    return predicted.select(
        F.add_months(anchor, F.col("t").cast("int")).alias("month"),
        F.greatest(F.col("prediction"), F.lit(0.0)).cast("decimal(20,2)").alias("gmv_forecast"),
        F.lit(model.coefficients[0]).alias("monthly_trend"),
        F.lit(model.summary.r2).alias("fit_r2"),
        F.lit(series.count()).cast("long").alias("months_fitted"))
