"""Seller master data and service figures: cleaned places, sales by place, delivery
times, returning customers, how far new sellers get and what to sell next.

Figures come from the delivered base. Each order counts once per seller, so items
are reduced to distinct (seller, order) rows before anything is measured.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sellerlens.functions.exprs import exact_ratio, month_start, round2, whole_days
from sellerlens.functions.tiles import add_positions
from sellerlens.operators.bases import TS, delivered_lines, with_seller_state
from sellerlens.session import checkpoint_root
from sellerlens.sources.tables import Marketplace

CARRIER, DELIVERED, ESTIMATED = ("order_delivered_carrier_date", "order_delivered_customer_date",
                                 "order_estimated_delivery_date")
MAX_CITY = 50


def _without_accents(text: Column) -> Column:
    """Canonically decomposed, without combining marks. Spark has no function for this."""
    # defined here so that it travels with the plan and executors need not have the library
    @F.arrow_udf(StringType())
    def strip(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else v if v.isascii() else
                         "".join(c for c in unicodedata.normalize("NFD", v) if unicodedata.category(c)[0] != "M")
                         for v in values.to_pylist()], pa.string())
    return strip(text)


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller with standard zip prefix, city and state, so that one place has one spelling.

    A value that can't be cleaned becomes null. Cleaning the result again changes nothing.
    """
    def tidy(c) -> Column:
        return F.trim(F.regexp_replace(c, r"[\s\p{Z}]+", " "))

    rows = sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state").distinct()
    zip_code, state = tidy("seller_zip_code_prefix"), F.upper(tidy("seller_state"))
    named = F.regexp_replace(tidy(_without_accents(F.col("seller_city"))), r"(/|,| - ).*", "")
    city = F.trim(F.translate(F.lower(named), "´", "'"))
    return rows.select(
        "seller_id",
        F.when(zip_code.rlike("^[0-9]{1,5}$"), F.lpad(zip_code, 5, "0")).alias("seller_zip_code_prefix"),
        F.when(F.length(city).between(1, MAX_CITY), city).alias("seller_city"),
        F.when(state.rlike("^[A-Z]{2}$"), state).alias("seller_state"))


def uncleaned_values(sellers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """(seller_id, column_name, value) for every stored value that cleaning turned into null."""
    columns = ["seller_zip_code_prefix", "seller_city", "seller_state"]
    after = cleaned.select("seller_id", *[F.col(c).isNull().alias(f"_{c}") for c in columns])
    lost = F.array(*[F.when(F.col(f"_{c}") & F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                     for c in columns])
    return (sellers.distinct().join(after, "seller_id")
            .select("seller_id", F.explode(F.array_compact(lost)).alias("_lost")).select("seller_id", "_lost.*"))


def monthly_sales_rollup(m: Marketplace) -> DataFrame:
    """Delivered sales per month by cleaned city, with subtotals per state and for the platform.

    ``level`` tells a subtotal from a group whose state or city is unknown. An order or customer is
    marked where it first occurs in the month, in a state and in a city of the month, its lines being sorted by place.
    Distinct counts are then sums of marks, and no line is repeated for each level.
    """
    places = clean_sellers(m.sellers).select("seller_id", "seller_state", "seller_city")
    lines = (delivered_lines(m, item_cols=("seller_id", "price", "freight_value"))
             .join(places, "seller_id").withColumn("year_month", month_start(TS)))
    place = ["year_month", "seller_state", "seller_city"]
    marks = []
    for key in ("order_id", "customer_id"):
        sorted_lines = Window.partitionBy(key, "year_month").orderBy(*place[1:])
        before = F.lag(F.struct(*place[1:])).over(sorted_lines)
        lines = lines.withColumn("_before", before)
        new_state = F.col("_before").isNull() | ~F.col("_before.seller_state").eqNullSafe(F.col("seller_state"))
        new_city = new_state | ~F.col("_before.seller_city").eqNullSafe(F.col("seller_city"))
        known = F.col(key).isNotNull()
        for level, first in enumerate((new_city, new_state, F.col("_before").isNull())):
            lines = lines.withColumn(f"_{key}_{level}", (first & known).cast("int"))
            marks.append(f"_{key}_{level}")
    cells = lines.groupBy(*place, "seller_id").agg(*[F.sum(c).alias(c) for c in [*marks, "price", "freight_value"]])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(c)
    by_level = lambda values: F.when(F.col("_set") == 0, values[0]).when(F.col("_set") == 1, values[1]).otherwise(values[2])
    sums = cells.groupingSets([place, place[:2], place[:1]], *place).agg(
        F.grouping_id().alias("_set"), F.count_distinct("seller_id").alias("active_sellers"),
        *[F.sum(c).alias(c) for c in marks], total("price"), total("freight_value"))
    counted = lambda key: by_level([F.col(f"_{key}_{level}") for level in range(3)])
    sums = sums.withColumns({"order_count": counted("order_id"), "customer_count": counted("customer_id")})
    level = by_level(["city", "state", "platform"])
    return sums.select("year_month", level.alias("level"), "seller_state", "seller_city", "active_sellers", "order_count",
                       "customer_count", F.col("price").alias("gmv"), F.col("freight_value").alias("freight"))


def _seller_orders(m: Marketplace, *order_cols: str) -> DataFrame:
    """Distinct (seller_id, order_id) of the delivered base, with columns of the order."""
    lines = delivered_lines(m, item_cols=("seller_id",), order_cols=order_cols)
    return lines.select("seller_id", "order_id", *order_cols).distinct()


def delivery_performance(m: Marketplace) -> DataFrame:
    """On-time rate, mean delay and transit time in calendar days per seller, next to its state's.

    A delivery up to the estimated day is on time; early ones have a negative delay.
    """
    delay = F.date_diff(F.col(DELIVERED).cast("date"), F.col(ESTIMATED).cast("date"))
    transit = F.date_diff(F.col(DELIVERED).cast("date"), F.col(CARRIER).cast("date"))
    per_seller = _seller_orders(m, CARRIER, DELIVERED, ESTIMATED).groupBy("seller_id").agg(
        F.count("*").alias("delivered_orders"), F.count(DELIVERED).alias("dated_orders"),
        F.count_if(delay <= 0).alias("_on_time"), F.sum(delay).alias("_delay"),
        F.sum(transit).alias("_transit"), F.count(transit).alias("_moved"))
    sellers = with_seller_state(m, per_seller)
    states = sellers.groupBy(F.col("seller_state").alias("_state")).agg(
        F.sum("dated_orders").alias("_state_dated"), F.sum("_on_time").alias("_state_on_time"), F.sum("_delay").alias("_state_delay"))
    rate = lambda part, whole: round2(exact_ratio(F.col(part) * 100, whole))
    average = lambda total, n: round2(exact_ratio(total, n))
    return sellers.join(states, F.col("seller_state").eqNullSafe(F.col("_state"))).select(
        "seller_id", "seller_state", "delivered_orders", "dated_orders",
        rate("_on_time", "dated_orders").alias("on_time_rate"), average("_delay", "dated_orders").alias("mean_delay_days"),
        average("_transit", "_moved").alias("mean_transit_days"),
        rate("_state_on_time", "_state_dated").alias("state_on_time_rate"),
        average("_state_delay", "_state_dated").alias("state_mean_delay_days"))


def repeat_customers(m: Marketplace, days: int = 90) -> DataFrame:
    """Share of each seller's customers with two orders from it at most ``days`` * 24 hours apart.

    Orders are first summed per customer and block of ``days`` days: two in one block are
    close enough, and otherwise only the edges of successive blocks can be. So a customer
    with very many orders leaves one row per block.
    """
    block = F.floor(F.unix_date(F.col(TS).cast("date")) / days)
    blocks = _seller_orders(m, "customer_id", TS).groupBy("seller_id", "customer_id", block.alias("block")).agg(
        F.min(TS).alias("first"), F.max(TS).alias("last"), F.count("*").alias("orders"))
    before = F.lag("last").over(Window.partitionBy("seller_id", "customer_id").orderBy("block"))
    close = (F.col("orders") > 1) | F.coalesce(F.col("first") <= before + F.make_dt_interval(F.lit(days)), F.lit(False))
    customers = (blocks.withColumn("close", close).groupBy("seller_id", "customer_id").agg(F.max("close").alias("again")))
    per_seller = customers.groupBy("seller_id").agg(
        F.count("customer_id").alias("customers"), F.count_if("again").alias("repeat_customers"))
    return with_seller_state(m, per_seller).select(
        "seller_id", "seller_state", "customers", "repeat_customers",
        round2(exact_ratio(F.col("repeat_customers") * 100, "customers")).alias("repeat_rate"))


def onboarding_funnel(m: Marketplace, milestones: tuple[int, ...] = (1, 3, 10, 20)) -> DataFrame:
    """Per month of first sale and milestone: how many sellers got that many orders, and after how many days.

    Sellers without a delivered order form the cohort null. Only a seller's first orders
    are ranked, so Spark drops the others of a large seller before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("seller_id").orderBy(TS))
    ranked = _seller_orders(m, TS).withColumn("rank", rank).filter(F.col("rank") <= max(milestones))
    reached = ranked.groupBy("seller_id").agg(
        F.min(TS).alias("first"), *[F.max(F.when(F.col("rank") == n, F.col(TS))).alias(f"at_{n}") for n in milestones])
    steps = F.array(*[F.struct(F.lit(n).alias("milestone"), whole_days("first", f"at_{n}").alias("days")) for n in milestones])
    sellers = (m.seller_ids().distinct().join(reached, "seller_id", "left")
               .select(month_start("first").alias("cohort_month"), F.explode(steps).alias("step")))
    return (sellers.groupBy("cohort_month", F.col("step.milestone").alias("milestone"))
            .agg(F.count("*").alias("cohort_size"), F.count("step.days").alias("reached"), F.median("step.days").alias("median_days"))
            .select("cohort_month", "milestone", "cohort_size", "reached",
                    round2(exact_ratio(F.col("reached") * 100, "cohort_size")).alias("reach_rate"), "median_days"))


def range_extension(m: Marketplace, n: int = 5) -> DataFrame:
    """For every trading seller, the ``n`` best-selling products of its state that it doesn't sell yet.

    Products have a place in their state's list of best sellers. Of the first ``n`` places
    that a seller leaves free, each is among the first ``n`` or at most ``n`` behind a product
    of its own. So only those places are looked at, never all products for every seller.
    """
    sold = (delivered_lines(m, item_cols=("seller_id", "product_id"), order_cols=())
            .select("seller_id", "product_id", "order_id").distinct())
    # Sellers of a state can share an order of a product: one of them counts it, while the order's lines still lie together.
    sharing = F.row_number().over(Window.partitionBy("order_id", "product_id", "seller_state").orderBy("seller_id"))
    checkpoint_root(m.items.sparkSession)
    ranges = (with_seller_state(m, sold).withColumn("_sharing", sharing)
              .groupBy("seller_id", "seller_state", "product_id").agg(F.count_if(F.col("_sharing") == 1).alias("_orders")).checkpoint())
    ranked = add_positions(
        ranges.groupBy("seller_state", "product_id").agg(
            F.sum("_orders").alias("state_orders"), F.count("*").alias("state_sellers")).checkpoint(),
        "seller_state", [("state_orders", True), ("product_id", False)], "place").checkpoint()
    listed = ranked.withColumnRenamed("seller_state", "_state")
    same_state = F.col("seller_state").eqNullSafe(F.col("_state"))
    products = m.items.select("seller_id", "product_id").filter("seller_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    # The last suggestion has at most all products of the seller and the other suggestions before it.
    reach = products.groupBy("seller_id").agg((F.count("*") + n).alias("_reach"))
    trading = ranges.select("seller_id", "seller_state").distinct()
    own = (products.join(trading.join(reach, "seller_id"), "seller_id")
           .join(listed.select("_state", F.col("product_id").alias("_product"), "place"),
                 same_state & (F.col("product_id") == F.col("_product")) & (F.col("place") <= F.col("_reach")))
           .select("seller_id", "seller_state", "place")).checkpoint()
    near = F.explode(F.sequence(F.col("place") + 1, F.col("place") + n)).alias("place")
    free = (own.union(trading.withColumn("place", F.lit(0).cast("long"))).select("seller_id", "seller_state", near).distinct()
            .join(own, ["seller_id", "place"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("seller_id").orderBy("place"))
    first = free.withColumn("suggestion_rank", rank).filter(F.col("suggestion_rank") <= n).withColumnRenamed("place", "_place")
    return (first.join(listed, same_state & (F.col("_place") == F.col("place")))
            .select("seller_id", "suggestion_rank", "product_id", "state_orders", "state_sellers"))
