"""Where goods could come from, and which spellings mean one city."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.common import is_valid_order
from vitrine.operators.insights import EARTH_RADIUS_KM, distance_km

# Widths of the grids that are searched one after the other, in degrees; each divides 360.
GRID_DEGREES = (0.1, 1, 10, 60)


def _cell(degrees: float, down: int = 0, right: int = 0, lat: str = "lat", lng: str = "lng") -> list[Column]:
    """Row and column of the grid cell some cells away from a place. Columns go round the earth."""
    return [(F.floor((F.col(lat) + 90) / degrees) + down).cast("int").alias("_row"),
            F.pmod(F.floor((F.col(lng) + 180) / degrees) + right, F.lit(round(360 / degrees))).cast("int").alias("_column")]


def nearest_distance(places: DataFrame, goals: DataFrame, kind: str) -> DataFrame:
    """``places`` (kind, lat, lng) with ``nearest_km``: how far the nearest of the ``goals`` of the same kind is.

    Coordinates are in degrees and known. Places of a kind without goals are left out. Each place
    looks for goals in its own cell of a grid and the eight around it. A goal no farther away than
    the nearest point outside them is the nearest of all. Other places go on to a coarser grid, and
    the few that are far from everything are compared with all goals of their kind.
    """
    key = [kind, "lat", "lng"]
    left = places.select(*key).distinct()
    goals = goals.select(kind, F.col("lat").alias("_lat"), F.col("lng").alias("_lng")).distinct().checkpoint(eager=True)
    km = F.min(distance_km(*[F.col(c) for c in ("lat", "lng", "_lat", "_lng")])).alias("nearest_km")
    settled = None
    for degrees in (*GRID_DEGREES, None):
        if degrees is None:
            found = left.join(goals, kind).groupBy(*key).agg(km).withColumn("_sure", F.lit(True))
        else:
            around = F.array(*[F.struct(*_cell(degrees, down, right)) for down in (-1, 0, 1) for right in (-1, 0, 1)])
            near = (left.withColumn("_cell", F.explode(around)).select(*key, "_cell.*")
                    .join(goals.select("*", *_cell(degrees, lat="_lat", lng="_lng")), [kind, "_row", "_column"])
                    .groupBy(*key).agg(km))
            # Going straight to the next meridian is shortest, the more so near the poles.
            reach = F.asin(F.cos(F.radians("lat")) * math.sin(math.radians(degrees))) * EARTH_RADIUS_KM
            found = left.join(near, key, "left").withColumn("_sure", F.coalesce(F.col("nearest_km") <= reach, F.lit(False)))
        found = found.checkpoint(eager=True)
        sure = found.where("_sure").drop("_sure")
        settled = sure if settled is None else settled.unionByName(sure)
        left = found.where("NOT _sure").select(*key)
        if left.isEmpty():
            break
    return settled


def supply_gaps(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
                geolocation: DataFrame) -> DataFrame:
    """Per customer state and category: how far items travel, and how far the nearest seller of the category is.

    Counts items of valid orders whose product has an English category and whose customer and seller
    both have coordinates. A seller offers the categories of the items that are counted for them.
    """
    category = "product_category_name_english"

    def coordinates(side: str) -> DataFrame:
        known = geolocation.where("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL")
        return known.select(F.col("geolocation_zip_code_prefix").alias(f"{side}_zip_code_prefix"),
                            F.col("geolocation_lat").alias(f"{side}_lat"), F.col("geolocation_lng").alias(f"{side}_lng"))

    # One row for each route, whatever the number of items on it.
    routes = (items.select("order_id", "seller_id", "product_id")
              .join(orders.where(is_valid_order()).select("order_id", "customer_id"), "order_id")
              .join(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id")
              .join(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id")
              .join(products.where(F.col(category).isNotNull()).select("product_id", category), "product_id")
              .groupBy("customer_state", category, "customer_zip_code_prefix", "seller_zip_code_prefix").agg(F.count("*").alias("_items"))
              .join(coordinates("customer"), "customer_zip_code_prefix").join(coordinates("seller"), "seller_zip_code_prefix")
              .checkpoint(eager=True))
    customer_places, seller_places = (routes.select(category, F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng"))
                                      for side in ("customer", "seller"))
    nearest = nearest_distance(customer_places, seller_places, category)
    km = distance_km(*[F.col(c) for c in ("customer_lat", "customer_lng", "seller_lat", "seller_lng")])
    n = F.sum("_items")
    return (routes.withColumn("_km", km).withColumnsRenamed({"customer_lat": "lat", "customer_lng": "lng"})
            .join(nearest, [category, "lat", "lng"])
            .groupBy("customer_state", category)
            .agg(n.alias("items"), (F.sum(F.col("_km") * F.col("_items")) / n).alias("avg_distance_km"),
                 (F.sum(F.col("nearest_km") * F.col("_items")) / n).alias("avg_nearest_km")))


def _with_one_letter_less(text: str) -> str:
    """SQL for the different texts that ``text`` becomes without one of its characters, and itself."""
    return f"transform(sequence(0, length({text})), i -> if(i = 0, {text}, concat(left({text}, i - 1), substr({text}, i + 1))))"


def city_spellings(places: DataFrame) -> DataFrame:
    """Pairs of spellings of one state that are at most two edits apart, upper and lower case aside.

    ``places`` has a row (city, state, postcode) for every occurrence; those without a city or state
    are left out. An edit inserts, deletes or replaces a character. Two such spellings always become
    equal when at most two characters are taken out of each. So every spelling is listed under
    all that it can become, and only spellings that meet there are compared.
    """
    counted = (places.where("city IS NOT NULL AND state IS NOT NULL")
               .groupBy("state", F.lower("city").alias("spelling"), "postcode").agg(F.count("*").alias("_n")))
    known = counted.groupBy("state", "spelling").agg(F.sum("_n").alias("occurrences")).checkpoint(eager=True)
    shorter = F.expr(f"array_distinct(flatten(transform({_with_one_letter_less('spelling')}, t -> {_with_one_letter_less('t')})))")
    listed = known.withColumn("_left", F.explode(shorter)).withColumn("_left", F.xxhash64("_left"))
    a, b = (listed.select("state", "_left", F.col("spelling").alias(f"spelling_{side}"), F.col("occurrences").alias(f"occurrences_{side}"))
            for side in "ab")
    pairs = (a.join(b, ["state", "_left"]).where("spelling_a < spelling_b")
             .withColumn("edits", F.levenshtein("spelling_a", "spelling_b", 2)).where("edits BETWEEN 1 AND 2")
             .drop("_left").distinct())
    in_a, in_b = (counted.where("postcode IS NOT NULL").select("state", F.col("spelling").alias(f"spelling_{side}"), "postcode") for side in "ab")
    shared = (pairs.select("state", "spelling_a", "spelling_b").join(in_a, ["state", "spelling_a"])
              .join(in_b, ["state", "spelling_b", "postcode"])
              .groupBy("state", "spelling_a", "spelling_b").agg(F.count("*").alias("shared_postcodes")))
    return (pairs.join(shared, ["state", "spelling_a", "spelling_b"], "left")
            .select("state", "spelling_a", "spelling_b", "edits", "occurrences_a", "occurrences_b",
                    F.coalesce("shared_postcodes", F.lit(0)).cast("long").alias("shared_postcodes")))
