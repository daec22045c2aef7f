"""Reports on products: the price before each purchase, and what the same shoppers also bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.operators.shop_reports import event_kind

#: Shoppers with more different products than this, mostly automated clients, are counted by groups of products.
DEFAULT_LARGE_BASKET = 200


def price_before_purchase(events: DataFrame) -> DataFrame:
    """Every purchase with the product's latest price from before its second, and the time of that price.

    ``events`` has the columns of ``add_time_columns``.  Any event of any shopper tells a price; of several in the same second,
    the lowest counts.  The events are first reduced to one row per product and second.  A busy product is then split by
    day: a day starts from the last price of the days before it, so no task holds more than a product's seconds of one day.
    """
    moment = ["product_id", "event_time_utc", "event_time_kst"]
    known = (
        events.where(F.col("event_time_utc").isNotNull()).groupBy(*moment, "event_date_kst")
        .agg(F.min("price").alias("price"), (F.count_if(event_kind() == "purchase") > 0).alias("is_asked"))
        .withColumn("known", F.when(F.col("price").isNotNull(), F.struct("event_time_kst", "price")))
    )
    earlier = lambda window: F.last("known", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    by_day = known.groupBy("product_id", "event_date_kst").agg(F.max_by("known", F.when(F.col("known").isNotNull(), F.col("event_time_utc"))).alias("known"))
    by_day = by_day.select("product_id", "event_date_kst", earlier(Window.partitionBy("product_id").orderBy("event_date_kst")).alias("before_day"))
    same_day = Window.partitionBy("product_id", "event_date_kst").orderBy("event_time_utc")
    asked = known.select(*moment, "event_date_kst", "is_asked", earlier(same_day).alias("same_day")).where("is_asked")
    found = asked.join(by_day, ["product_id", "event_date_kst"]).select(*moment, F.coalesce("same_day", "before_day").alias("previous"))
    return events.where(event_kind() == "purchase").join(found, moment, "left").select(
        "product_id", "user_id", F.col("event_time_kst").alias("purchase_time_kst"), "price",
        F.col("previous.price").alias("previous_price"), F.col("previous.event_time_kst").alias("previous_price_time_kst"),
    )


def products_bought_together(events: DataFrame, others: int = 10, large_basket: int = DEFAULT_LARGE_BASKET) -> DataFrame:
    """For each product, the ``others`` products that most of its buyers bought too; ties go to the smaller product_id.

    Pairs are listed only for shoppers with up to ``large_basket`` products.  An automated client that bought everything would
    give all pairs of products, so products are grouped by the set of such clients that bought them.  All products of a group share
    equally many of these clients with any other product, so the few smallest ids of each group are all that can enter a list
    through them alone.  The counts stay exact, whatever ``large_basket`` is.
    """
    bought = events.where((event_kind() == "purchase") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    bought = bought.withColumn("is_large", size > large_basket)
    few, many = bought.where(~F.col("is_large")).drop("is_large"), bought.where("is_large").drop("is_large")

    pairs = few.join(few.withColumnRenamed("product_id", "other"), "user_id").where("product_id <> other")
    pairs = pairs.groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("shoppers"))

    clients = many.groupBy("product_id").agg(F.array_sort(F.collect_set("user_id")).alias("clients"))
    place = F.row_number().over(Window.partitionBy("clients").orderBy("product_id"))
    smallest = clients.withColumn("place", place).where(F.col("place") <= others + 1).select(F.col("clients").alias("their"), F.col("product_id").alias("other"))
    groups = clients.select("clients").distinct()
    meeting = groups.select("clients", F.explode("clients").alias("client")).join(groups.select(F.col("clients").alias("their"), F.explode("clients").alias("client")), "client")
    shared = F.size(F.array_intersect("clients", "their"))
    best = F.row_number().over(Window.partitionBy("clients").orderBy(F.desc("shared"), "other"))
    likely = meeting.select("clients", "their").distinct().join(smallest, "their").select("clients", "other", shared.alias("shared"))
    likely = likely.withColumn("place", best).where(F.col("place") <= others + 1)
    through_clients = clients.join(likely, "clients").where("product_id <> other").select("product_id", "other", F.lit(0).cast("long").alias("shoppers"))

    counted = pairs.union(through_clients).groupBy("product_id", "other").agg(F.sum("shoppers").alias("shoppers"))
    counted = counted.join(clients, "product_id", "left").join(clients.select(F.col("product_id").alias("other"), F.col("clients").alias("their")), "other", "left")
    counted = counted.select("product_id", "other", (F.col("shoppers") + F.coalesce(shared, F.lit(0))).alias("shoppers"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shoppers"), "other")).alias("rank")
    listed = counted.select("product_id", rank, F.col("other").alias("other_product_id"), "shoppers").where(F.col("rank") <= others)
    return listed.join(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_shoppers")), "product_id")
