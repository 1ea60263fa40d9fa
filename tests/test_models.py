"""Model-based queries: structure, a held-out check and an exact trend on invented data."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from sellerlens.operators import models, rfm
from sellerlens.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, SELLERS_SCHEMA, load_marketplace


def test_kmeans_gives_every_seller_one_segment(spark, sf001):
    metrics = rfm.rfm_metrics(load_marketplace(spark, sf001))
    seg = models.rfm_kmeans_segments(metrics, k=4)
    assert seg.count() == metrics.count() == seg.select("seller_id").distinct().count()
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {1, 2, 3, 4}


def test_churn_model_beats_chance_on_a_held_out_window(spark):
    m = load_marketplace(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    scored = models.seller_churn_model(m, as_of="2018-04-01 00:00:00")
    truth = models.churn_training_set(m, "2018-04-01 00:00:00", 90).select("seller_id", "label")
    joined = scored.join(truth, "seller_id").withColumnRenamed("churn_probability", "score")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc > 0.6


def test_forecast_extends_an_exact_linear_trend(spark):
    # Invented shop: one seller whose delivered GMV grows by 10 every month.
    folder = tempfile.mkdtemp(prefix="trend-")
    orders, items = [], []
    for k in range(14):
        oid = f"o{k:02d}"
        ts = dt.datetime(2017 + (k // 12), k % 12 + 1, 5, 12, 0)
        orders.append((oid, "c1", "delivered", ts, None, None, None, ts))
        items.append((oid, 1, "p1", "s1", ts, Decimal(100 + 10 * k), Decimal("0")))
    spark.createDataFrame([("s1", "01000", "x", "QP")], SELLERS_SCHEMA).write.parquet(f"{folder}/sellers.parquet")
    spark.createDataFrame(orders, ORDERS_SCHEMA).write.parquet(f"{folder}/order_headers.parquet")
    spark.createDataFrame(items, ITEMS_SCHEMA).write.parquet(f"{folder}/order_items.parquet")
    out = models.gmv_forecast(load_marketplace(spark, folder), horizon=3, window=12).orderBy("month").collect()
    assert [r["month"] for r in out] == [dt.date(2018, 2, 1), dt.date(2018, 3, 1), dt.date(2018, 4, 1)]
    assert [r["gmv_forecast"] for r in out] == [Decimal("230.00"), Decimal("240.00"), Decimal("250.00")]
