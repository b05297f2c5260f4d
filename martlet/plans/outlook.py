"""Stored forecasts: daily volumes, and users likely to order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.time import as_date
from martlet.operators.outlook import (
    buying_history, fit_buyers, forecast_volumes, score_buyers, user_habits, with_outcome,
)
from martlet.sinks import versioned
from martlet.sinks.storage import fresh_dir, remove_own


def store_forecast(users: DataFrame, events: DataFrame, orders: DataFrame, path: str, as_of, horizon: int = 28) -> DataFrame:
    """Replace the stored forecast at ``path`` by one from ``as_of`` on; returns it."""
    return versioned.replace(forecast_volumes(users, events, orders, as_of, horizon).coalesce(1), path)


def judge_scores(scored: DataFrame) -> DataFrame:
    """One row on scores (``buy_probability, bought``): users, buyers, expected buyers, and the share of buyers in the top tenth.

    Users of equal scores count by the part of their group that fits the tenth.
    """
    by_score = scored.groupBy("buy_probability").agg(F.count("*").alias("n"), F.sum("bought").alias("buyers"))
    # a row per score, of which a model has a few hundred
    ranked = by_score.selectExpr("*", "sum(n) OVER (ORDER BY buy_probability DESC) - n AS above", "ceil(sum(n) OVER () / 10) AS tenth")
    inside = F.greatest(F.lit(0), F.least("n", F.col("tenth") - F.col("above"))) / F.col("n")
    return ranked.agg(
        F.sum("n").alias("users"), F.sum("buyers").alias("buyers"), F.sum(F.col("n") * F.col("buy_probability")).alias("expected_buyers"),
        F.try_divide(F.sum(inside * F.col("buyers")), F.sum("buyers")).alias("share_in_top_tenth"))


def score_likely_buyers(users: DataFrame, events: DataFrame, orders: DataFrame, root: str, as_of, horizon: int = 28) -> DataFrame:
    """Every registered user's probability to order in the ``horizon`` days from ``as_of`` on.

    Stores under ``root`` the ``model``, fitted on the last ``horizon`` days, and
    a ``report``: how a model fitted on the days before those would have done on
    them. Later runs can score with the stored model through ``score_buyers``.
    """
    spark, root, now = users.sparkSession, root.rstrip("/"), as_date(as_of)
    last, before = now - dt.timedelta(days=horizon), now - dt.timedelta(days=2 * horizon)
    stage = fresh_dir(spark, "buyers")
    buying_history(events, orders, now, 3 * horizon).write.parquet(stage)
    history = spark.read.parquet(stage)
    judged = {at: with_outcome(user_habits(users, history, at), history, at, horizon) for at in (before, last)}
    tried = score_buyers(judged[last], fit_buyers(judged[before])).join(judged[last].select("user_id", "bought"), "user_id")
    versioned.replace(judge_scores(tried), f"{root}/report")
    model = versioned.replace(fit_buyers(judged[last]).coalesce(1), f"{root}/model")
    scores = versioned.replace(score_buyers(user_habits(users, history, now), model), f"{root}/scores")
    remove_own(spark, stage)
    return scores
