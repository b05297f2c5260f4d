"""What to expect of the next weeks: daily volumes, and which users will order.

Both are estimated from rows dated before ``as_of`` alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.time import as_date, day_of, day_start
from martlet.operators.calendar import date_spine
from martlet.operators.events import first_ingested_within
from martlet.operators.mart import daily_metrics

VOLUMES = ["new_users", "total_events", "total_orders"]


def forecast_volumes(users: DataFrame, events: DataFrame, orders: DataFrame, as_of, horizon: int = 28,
                     recent: int = 28, pattern: int = 84) -> DataFrame:
    """Expected sign-ups, events and orders of each of the ``horizon`` days from ``as_of`` on.

    A day gets the mean of the last ``recent`` days, times its weekday's share of
    an average day over the last ``pattern`` days. Both should be whole weeks.
    Everything after the daily counts is a few rows.
    """
    first = as_date(as_of)
    past = daily_metrics(users, events, orders, first - dt.timedelta(days=pattern), first - dt.timedelta(days=1))
    late = F.col("report_date") >= F.lit(first - dt.timedelta(days=recent))
    weekday = F.dayofweek("report_date").alias("_weekday")
    level = past.agg(*[F.avg(F.when(late, F.col(v))).alias(f"{v}_level") for v in VOLUMES], *[F.avg(v).alias(f"{v}_mean") for v in VOLUMES])
    shape = past.groupBy(weekday).agg(*[F.avg(v).alias(v) for v in VOLUMES])
    days = date_spine(users.sparkSession, first, first + dt.timedelta(days=horizon - 1)).withColumn("_weekday", F.dayofweek("report_date"))
    # one row on the right
    expected = days.join(F.broadcast(shape), "_weekday").join(F.broadcast(level), F.lit(True))
    value = lambda v: F.when(F.col(f"{v}_mean") > 0, F.col(v) * F.col(f"{v}_level") / F.col(f"{v}_mean")).otherwise(0.0).alias(v)
    return expected.select("report_date", *[value(v) for v in VOLUMES]).orderBy("report_date")


#: What a user is judged by: counts of orders by age in days, and days with a visit; each up to a most that all larger counts share.
_ORDER_AGES = [("orders_1m", 0, 28, 4), ("orders_3m", 28, 91, 4), ("orders_older", 91, None, 6)]
_VISIT_DAYS, _MOST_VISITS = 28, 3
HABITS = [name for name, *_ in _ORDER_AGES] + ["visits"]
#: How many average users a group's own rate is mixed with, so that small groups do not mislead.
_MIXED = 20


def buying_history(events: DataFrame, orders: DataFrame, as_of, days_back: int = 84) -> DataFrame:
    """``user_id, day, orders, visited``: order days before ``as_of``, and days with an event in the last ``days_back`` days.

    A user has one row a day at most, so a very active one stays small.
    """
    end = as_date(as_of)
    bought = orders.where((F.col("order_date") < day_start(end)) & F.col("user_id").isNotNull()).groupBy(
        "user_id", day_of(F.col("order_date")).alias("day")).agg(F.count("*").alias("orders"))
    seen = first_ingested_within(events, day_start(end - dt.timedelta(days=days_back)), day_start(end), ["user_id"])
    seen = seen.where("user_id IS NOT NULL").select("user_id", day_of(F.col("event_date")).alias("day")).distinct().withColumn("visited", F.lit(1))
    return bought.unionByName(seen, allowMissingColumns=True)


def user_habits(users: DataFrame, history: DataFrame, at) -> DataFrame:
    """The HABITS of every user who signed up before ``at``, as they were on that day."""
    day = F.lit(as_date(at))
    age = F.date_diff(day, "day")
    counts = [F.sum(F.when((age > low) & (F.lit(True) if high is None else age <= high), F.col("orders"))).alias(name) for name, low, high, _ in _ORDER_AGES]
    visits = F.sum(F.when(age <= _VISIT_DAYS, F.col("visited"))).alias("visits")
    found = history.where(F.col("day") < day).groupBy("user_id").agg(*counts, visits)
    most = {name: top for name, _, _, top in _ORDER_AGES} | {"visits": _MOST_VISITS}
    return users.where(F.col("signup_date") < day).select("user_id").join(found, "user_id", "left").select(
        "user_id", *[F.least(F.coalesce(h, F.lit(0)), F.lit(most[h])).cast("int").alias(h) for h in HABITS])


def with_outcome(habits: DataFrame, history: DataFrame, at, horizon: int) -> DataFrame:
    """``habits`` plus ``bought``: 1 for users with an order in the ``horizon`` days from ``at`` on."""
    first = as_date(at)
    inside = F.col("day").between(F.lit(first), F.lit(first + dt.timedelta(days=horizon - 1)))
    buyers = history.where(inside & (F.col("orders") > 0)).select("user_id").distinct().withColumn("_bought", F.lit(1))
    return habits.join(buyers, "user_id", "left").withColumn("bought", F.coalesce("_bought", F.lit(0))).drop("_bought")


def fit_buyers(judged: DataFrame) -> DataFrame:
    """The share of buyers for each combination of HABITS, and over all users in the row where these are NULL.

    At most a few hundred rows, whatever the number of users.
    """
    groups = judged.rollup(F.struct(*HABITS).alias("habits")).agg(F.count("*").alias("users"), F.sum("bought").alias("buyers"))
    overall = groups.where("habits IS NULL").select((F.col("buyers") / F.col("users")).alias("rate"))
    rate = (F.col("buyers") + _MIXED * F.col("rate")) / (F.col("users") + _MIXED)
    return groups.join(F.broadcast(overall), F.lit(True)).select(*[F.col(f"habits.{h}").alias(h) for h in HABITS], "users", rate.alias("buy_probability"))


def score_buyers(habits: DataFrame, model: DataFrame) -> DataFrame:
    """``user_id, buy_probability`` by the rates of ``model``; habits it never saw get the rate of all users."""
    overall = model.where(F.col(HABITS[0]).isNull()).select(F.col("buy_probability").alias("_overall"))
    scored = habits.join(F.broadcast(model.drop("users")), HABITS, "left").join(F.broadcast(overall), F.lit(True), "left")
    return scored.select("user_id", F.coalesce("buy_probability", "_overall", F.lit(0.0)).alias("buy_probability"))
