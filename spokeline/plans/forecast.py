"""Weekly sales forecasts per product, to plan stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weights of the newest week that are tried for each product; low ones suit steady products.
WEIGHTS = (0.05, 0.1, 0.2, 0.35, 0.5)
WEEKS_AHEAD = 4
#: Normal deviate of a band that holds the sales of four weeks in five.
BAND = 1.2816


def weekly_sales(transactions: DataFrame) -> DataFrame:
    """``sold``, the units of each week from a product's first sale to the last full week, as an
    array, and ``next_week``, the Monday after it. Cancelled orders and those without a date don't count."""
    kept = F.coalesce(F.lower(F.trim("order_status")) != "cancelled", F.lit(True)) & F.col("transaction_date").isNotNull()
    week = F.trunc("transaction_date", "week")
    # A week is full when a later one has begun.
    end = transactions.where(kept).agg(F.max(week).alias("next_week"))
    weeks = transactions.where(kept).groupBy("product_id", week.alias("week")).agg(F.count("*").alias("units"))
    by_week = (weeks.join(F.broadcast(end), F.col("week") < F.col("next_week")).groupBy("product_id", "next_week")
               .agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("units"), F.min("week").alias("first")))
    calendar = F.sequence("first", F.date_sub("next_week", 7), F.expr("INTERVAL 7 DAYS"))
    return by_week.select("product_id", "next_week", F.transform(
        calendar, lambda day: F.coalesce(F.col("units")[day], F.lit(0)).cast("double")).alias("sold"))


def _smoothed(weight: float):
    """The level after all weeks, smoothed with ``weight``, and the squared errors on the way,
    each of a week forecast from those before it."""
    start = F.struct(F.col("sold")[0].alias("level"), F.lit(0.0).alias("errors"))
    step = lambda state, units: F.struct(
        (state["level"] + weight * (units - state["level"])).alias("level"),
        (state["errors"] + (units - state["level"]) * (units - state["level"])).alias("errors"))
    found = F.aggregate(F.slice("sold", 2, F.greatest(F.size("sold") - 1, F.lit(0))), start, step)
    return F.struct(found["errors"].alias("errors"), F.lit(weight).alias("weight"), found["level"].alias("level"))


def sales_forecast(transactions: DataFrame, weeks: int = WEEKS_AHEAD) -> DataFrame:
    """Units that each product is expected to sell in each of the coming ``weeks``.

    Sales are smoothed exponentially, with the weight that would have forecast the product's own
    past best. Returns ``product_id``, ``week_start``, ``expected_units``, and ``low_units`` and
    ``high_units``, between which four weeks in five should fall (NULL for a product with a single
    week). Products first sold in the unfinished last week have no forecast yet.
    """
    best = weekly_sales(transactions).select("product_id", "next_week", F.size("sold").alias("known"), F.array_min(
        F.array(*[_smoothed(weight) for weight in WEIGHTS])).alias("best"))
    ahead = best.select("*", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead"))
    spread = F.when(F.col("known") > 1, BAND * F.sqrt(
        F.col("best.errors") / (F.col("known") - 1) * (1 + F.col("ahead") * F.col("best.weight") * F.col("best.weight"))))
    return ahead.select("product_id", F.expr("date_add(next_week, 7 * ahead)").alias("week_start"),
                        F.col("best.level").alias("expected_units"),
                        F.greatest(F.col("best.level") - spread, spread * 0).alias("low_units"),
                        (F.col("best.level") + spread).alias("high_units"))
