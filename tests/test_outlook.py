"""Forecasts against what came, and against rows they must not see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet import runs
from martlet.operators.events import deduplicate_events
from martlet.operators.mart import daily_metrics
from martlet.operators.outlook import VOLUMES, forecast_volumes
from martlet.plans import outlook
from martlet.schemas import EVENTS, ORDERS, USERS
from martlet.sinks import versioned
from martlet.sources.tables import ShopTables
from tests.compare import data_dir

DAYS = [runs.AS_OF + dt.timedelta(days=i) for i in range(28)]


@pytest.fixture(scope="module")
def shop(spark):
    return ShopTables(spark, data_dir("sf0.1"))


def test_volumes_are_closer_than_those_of_the_last_week(spark, shop):
    found = {r.report_date: r for r in runs.forecast_daily_metrics(spark, shop.folder).collect()}
    assert sorted(found) == DAYS and all(r[v] >= 0 for r in found.values() for v in VOLUMES)
    actual = {r.report_date: r for r in daily_metrics(shop.users, shop.events, shop.orders, DAYS[0] - dt.timedelta(days=7), DAYS[-1]).collect()}
    week = lambda day: DAYS[0] - dt.timedelta(days=7 - (day - DAYS[0]).days % 7)
    ratios = [sum(abs(found[d][v] - actual[d][v]) for d in DAYS) / sum(abs(actual[week(d)][v] - actual[d][v]) for d in DAYS) for v in VOLUMES]
    print(ratios)
    assert sum(ratios) / 3 < 1


def test_scores_find_the_buyers(spark, shop, tmp_path):
    scores = outlook.score_likely_buyers(shop.users, shop.events, shop.orders, str(tmp_path), runs.AS_OF)
    users = shop.users.where(F.col("signup_date") < runs.AS_OF)
    bought = shop.orders.where(F.to_date("order_date").between(DAYS[0], DAYS[-1])).select("user_id").distinct().withColumn("bought", F.lit(1))
    judged = users.select("user_id").join(scores, "user_id").join(bought, "user_id", "left").fillna(0, ["bought"])
    assert judged.count() == users.count() == scores.count()
    found = outlook.judge_scores(judged).first()
    print(found, spark.read.parquet(*versioned.data_paths(spark, f"{tmp_path}/report")).first())
    assert found.share_in_top_tenth >= 0.2 and abs(found.expected_buyers / found.buyers - 1) < 0.2
    assert judged.where("buy_probability IS NULL OR buy_probability NOT BETWEEN 0 AND 1").count() == 0


def test_later_rows_change_nothing(spark, tmp_path):
    t = ShopTables(spark, data_dir("sf0.001"))
    known = lambda rows, column: rows.where(F.col(column) < F.lit(runs.AS_OF))
    # an event is dated by its first copy, so copies go or stay together
    before = known(t.users, "signup_date"), known(deduplicate_events(t.events), "event_date"), known(t.orders, "order_date")
    for name, job in (("all", lambda *tables, path: outlook.score_likely_buyers(*tables, path, runs.AS_OF)),
                      ("volumes", lambda *tables, path: forecast_volumes(*tables, runs.AS_OF))):
        assert sorted(job(t.users, t.events, t.orders, path=f"{tmp_path}/{name}-a").collect()) == sorted(job(*before, path=f"{tmp_path}/{name}-b").collect())


def test_no_history_gives_zeros(spark, tmp_path):
    users, events, orders = (spark.createDataFrame([], s) for s in (USERS, EVENTS, ORDERS))
    assert {tuple(r)[1:] for r in forecast_volumes(users, events, orders, runs.AS_OF).collect()} == {(0.0, 0.0, 0.0)}
    assert outlook.score_likely_buyers(users, events, orders, str(tmp_path), runs.AS_OF).count() == 0
