"""Sellers beside those most like them in price level, range and time on the platform.

Likeness is distance between short lists of numbers. Space is cut into boxes that hold
about as many points each. A point's nearest neighbours are first sought in its own box; then
every other box that might hold a nearer one is searched too, so the result is exact.
Sellers with equal profiles are one point, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.exprs import exact_ratio, whole_days
from sellerlens.operators.bases import TS, delivered_lines, known_seller_lines
from sellerlens.session import checkpoint_root
from sellerlens.sources.tables import Marketplace

BOX_POINTS = 2_000
#: The boxes are chosen by at most this many points.
SAMPLE_POINTS = 50_000
FOUND = "id string, at array<double>, near string, distance double"


def boxes(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` boxes that fill all space, each with a like share of ``points``: (box, low or high, dimension)."""
    def split(own: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> list:
        spread = np.ptp(own, axis=0) if len(own) else np.zeros(len(low))
        if count < 2 or not spread.max():
            return [(low, high)]
        axis = int(spread.argmax())
        values = np.sort(own[:, axis])
        cut = values[len(values) // 2]
        cut = cut if cut > values[0] else values[values > cut][0]
        middle_high, middle_low = high.copy(), low.copy()
        middle_high[axis] = middle_low[axis] = cut
        left = own[:, axis] < cut
        return split(own[left], low, middle_high, count // 2) + split(own[~left], middle_low, high, count - count // 2)
    ends = np.full(points.shape[1], np.inf)
    return np.array(split(points, -ends, ends, count))


def _own_box(boxes: np.ndarray, points: np.ndarray) -> np.ndarray:
    parts = [((p[:, None] >= boxes[:, 0]) & (p[:, None] < boxes[:, 1])).all(axis=2).argmax(axis=1)
             for p in np.array_split(points, len(points) // 512 + 1)]
    return np.concatenate(parts)


def _best(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k points nearest to each query, itself left out; ties go to the smaller id."""
    points = points.sort_values("id")
    ids, places, found = points["id"].to_numpy(), np.array(points["at"].tolist()), []
    for start in range(0, len(queries), 512):
        part = queries.iloc[start:start + 512]
        apart = np.sqrt(((np.array(part["at"].tolist())[:, None] - places) ** 2).sum(axis=2))
        apart[part["id"].to_numpy()[:, None] == ids] = np.inf
        order = np.argsort(apart, axis=1, kind="stable")[:, :k]
        rows = np.repeat(np.arange(len(part)), order.shape[1])
        frame = part[["id", "at"]].iloc[rows].assign(near=ids[order.ravel()], distance=apart[rows, order.ravel()])
        found.append(frame[np.isfinite(frame["distance"])])
    return pd.concat(found) if found else pd.DataFrame(columns=["id", "at", "near", "distance"])


def nearest_points(points: DataFrame, k: int, box_points: int = BOX_POINTS) -> DataFrame:
    """The ``k`` nearest other points of each point (id string, at array<double>), all if there are fewer.

    Columns: id, near, distance. Ids are distinct and ``at`` holds finite numbers.
    """
    checkpoint_root(points.sparkSession)
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_POINTS).select("at").collect()
    if not sample:
        return points.sparkSession.createDataFrame([], "id string, near string, distance double")
    space = boxes(np.array([r["at"] for r in sample]), min(-(-points.count() // box_points), max(1, len(sample) // 16)))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(box=_own_box(space, np.array(frame["at"].tolist())))

    def others(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 512):
                part = frame.iloc[start:start + 512]
                at = np.array(part["at"].tolist())[:, None]
                beside = np.maximum(np.maximum(space[:, 0] - at, at - space[:, 1]), 0)
                near = np.sqrt((beside ** 2).sum(axis=2)) <= part["reach"].to_numpy()[:, None]
                near[np.arange(len(part)), part["box"]] = False
                row, box = np.nonzero(near)
                yield part[["id", "at"]].iloc[row].assign(box=box)

    dealt = points.select("id", "at").mapInPandas(deal, "id string, at array<double>, box int").checkpoint()
    first = dealt.groupBy("box").applyInPandas(lambda own: _best(own, own, k), FOUND).checkpoint()
    if len(space) > 1:
        reach = first.groupBy("id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("reach"))
        asked = (dealt.join(reach, "id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
                 .mapInPandas(others, "id string, at array<double>, box int"))
        more = asked.groupBy("box").cogroup(dealt.groupBy("box")).applyInPandas(lambda asked, own: _best(asked, own, k), FOUND)
        first = first.union(more)
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "near"))
    return first.withColumn("place", place).filter(F.col("place") <= k).select("id", "near", "distance")


def seller_profiles(m: Marketplace) -> DataFrame:
    """seller_id, lifetime_revenue and the three numbers of each known seller with delivered sales."""
    per_seller = known_seller_lines(m, delivered_lines(m, order_cols=(TS,))).groupBy("seller_id").agg(
        F.sum("price").cast("decimal(20,2)").alias("lifetime_revenue"), F.count("price").alias("priced"),
        F.count_distinct("product_id").alias("products"), whole_days(F.min(TS), F.max(TS)).alias("days"))
    price = F.coalesce(F.try_divide(F.col("lifetime_revenue").cast("double"), F.col("priced")), F.lit(0.0))
    # prices below nothing and sellers without a product name have no logarithm and count as 0 and 1
    return per_seller.select("seller_id", "lifetime_revenue", F.log1p(F.greatest(price, F.lit(0.0))).alias("price"),
                             F.log(F.greatest("products", F.lit(1)).cast("double")).alias("range"),
                             F.log1p(F.coalesce("days", F.lit(0)).cast("double")).alias("age"))


def peer_comparison(m: Marketplace, k: int = 10, box_points: int = BOX_POINTS) -> DataFrame:
    """Each seller's revenue beside the mean of the ``k`` sellers most like it, nearest first.

    The three numbers are centred and scaled to variance one over all sellers first.
    """
    checkpoint_root(m.orders.sparkSession)
    sellers = seller_profiles(m).checkpoint()  # read five times
    numbers = ["price", "range", "age"]
    scale = sellers.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in numbers for f in (F.avg, F.stddev_pop)]).first()
    scaled = F.array(*[(F.col(c) - scale[f"{c}_avg"]) / scale[f"{c}_stddev_pop"] if scale[f"{c}_stddev_pop"] else F.lit(0.0)
                       for c in numbers])
    seller = F.struct("seller_id", "lifetime_revenue")
    # of equal sellers the k + 1 with the smallest ids stand for all
    place = F.row_number().over(Window.partitionBy(*numbers).orderBy("seller_id"))
    groups = (sellers.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy(*numbers)
              .agg(F.min("seller_id").alias("id"), F.sort_array(F.collect_list(seller)).alias("members"))
              .select("id", *numbers, scaled.alias("at"), "members").checkpoint())
    near = nearest_points(groups.select("id", "at"), k, box_points)
    own = groups.select("id", F.lit(-1.0).alias("distance"), "members")
    ranked = (near.join(groups.select(F.col("id").alias("near"), "members"), "near").select("id", "distance", "members").union(own)
              .select("id", "distance", F.explode("members").alias("peer"))
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("distance", "peer"))).alias("ranked"))
              .select("id", F.col("ranked.peer").alias("ranked")))
    listed = groups.select("id", *numbers).join(ranked, "id").drop("id")
    peers = F.slice(F.filter("ranked", lambda p: p["seller_id"] != F.col("seller_id")), 1, k)
    revenue = F.filter(F.col("peers.lifetime_revenue"), lambda r: r.isNotNull())
    total = F.aggregate("revenues", F.lit(0).cast("decimal(24,2)"), lambda s, r: (s + r).cast("decimal(24,2)"))
    count = F.size("revenues").cast("decimal(10,0)")
    return (sellers.join(listed, numbers).select("seller_id", "lifetime_revenue", peers.alias("peers"))
            .select("*", revenue.alias("revenues"))
            .select("seller_id", "lifetime_revenue", F.col("peers.seller_id").alias("peers"),
                    exact_ratio(total, count).cast("decimal(20,2)").alias("peer_revenue"),
                    exact_ratio(F.col("lifetime_revenue") * count, total).cast("decimal(20,2)").alias("revenue_ratio")))
