"""Data-quality checks and quarantine of invalid rows.

Each check returns a small DataFrame of findings, one row per rule, so it can
be stored, shown or asserted on. The ``raise_*`` helpers turn findings into a
failed run for jobs whose next step must not proceed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.json import INVALID, OBJECT, with_json_kind
from martlet.functions.time import as_date

MEASURES = ["total_users", "new_users", "total_events", "total_orders", "total_revenue", "avg_order_amount"]

EVENT_TYPES = ["page_view", "click", "search", "add_to_cart", "checkout", "purchase", "signup"]
CURRENCIES = ["USD", "EUR", "RUB"]
ORDER_STATUSES = ["completed", "pending", "refunded", "cancelled"]

#: Tasks that share the rows of one key when they are joined with the keys that have no parent row.
_SHARES = 32
#: Rows of an input file that follow one another, as a power of two, and go to the same share.
_RUN_BITS = 14

# Declared column rules of the source tables: (table, column, rule). A rule is
# "not_null", "max_length_<N>" or "valid_json".
COLUMN_RULES = [
    ("shop_users", "username", "not_null"),
    ("shop_users", "username", "max_length_50"),
    ("shop_users", "email", "not_null"),
    ("shop_users", "email", "max_length_100"),
    ("shop_users", "country", "max_length_50"),
    ("shop_users", "signup_date", "not_null"),
    ("shop_events", "event_type", "not_null"),
    ("shop_events", "event_type", "max_length_50"),
    ("shop_events", "event_date", "not_null"),
    ("shop_events", "platform", "max_length_20"),
    ("shop_events", "session_id", "max_length_100"),
    ("shop_events", "properties", "valid_json"),
    ("shop_orders", "order_date", "not_null"),
    ("shop_orders", "amount", "not_null"),
    ("shop_orders", "currency", "max_length_3"),
    ("shop_orders", "status", "max_length_20"),
    ("shop_orders", "product_category", "max_length_50"),
]


class CheckFailed(ValueError):
    """A blocking data-quality rule failed."""


def check_mart_fresh(mart: DataFrame, as_of) -> DataFrame:
    """One row for the day before ``as_of``: whether the mart stores it, and its order figures.

    ``row_count`` is 0 when the row is missing; a stored row of zeros passes.
    """
    d = as_date(as_of) - dt.timedelta(days=1)
    return (
        mart.filter(F.col("report_date") == F.lit(d))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max("total_orders").alias("total_orders"),
            F.max("total_revenue").alias("total_revenue"),
        )
        .select(
            F.lit(d).alias("report_date"), "row_count",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            F.col("total_revenue").cast("decimal(12,2)").alias("total_revenue"),
        )
    )


def raise_if_not_fresh(findings: DataFrame) -> None:
    """Raise :class:`CheckFailed` naming the day when :func:`check_mart_fresh` found no row."""
    row = findings.first()
    if row is None or row["row_count"] == 0:
        day = None if row is None else row["report_date"]
        raise CheckFailed(f"daily_metrics has no row for {day}")


def check_mart_invariants(mart: DataFrame) -> DataFrame:
    """``rule, violations, blocking`` for the mart's three rules.

    * ``null_measure`` (blocking): rows with a NULL measure;
    * ``users_fall`` (blocking): rows whose ``total_users`` is below that of the
      previous stored day (gaps are skipped, NULL on either side passes);
    * ``orders_without_revenue`` (warning): rows with orders but revenue NULL or <= 0.

    The comparison with the previous day is a window over the mart, which
    holds one row per day; its single ordered partition is bounded by the
    calendar, not by the fact tables.
    """
    prev = F.lag("total_users").over(Window.orderBy("report_date"))
    any_null = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in MEASURES])
    flagged = mart.select(
        any_null.alias("_null"),
        (F.col("total_users") < prev).alias("_fall"),
        ((F.col("total_orders") > 0) & (F.col("total_revenue").isNull() | (F.col("total_revenue") <= 0)))
        .alias("_no_rev"),
    )
    counts = flagged.agg(
        F.count_if("_null").alias("null_measure"),
        F.count_if("_fall").alias("users_fall"),
        F.count_if("_no_rev").alias("orders_without_revenue"),
    )
    return counts.select(
        F.explode(F.array(
            F.struct(F.lit("null_measure").alias("rule"), F.col("null_measure").alias("violations"),
                     F.lit(True).alias("blocking")),
            F.struct(F.lit("users_fall").alias("rule"), F.col("users_fall").alias("violations"),
                     F.lit(True).alias("blocking")),
            F.struct(F.lit("orders_without_revenue").alias("rule"),
                     F.col("orders_without_revenue").alias("violations"), F.lit(False).alias("blocking")),
        )).alias("r")
    ).select("r.rule", "r.violations", "r.blocking")


def raise_on_blocking(findings: DataFrame) -> list:
    """Raise :class:`CheckFailed` when a blocking rule has violations; return the warnings."""
    rows = findings.collect()
    failed = [r for r in rows if r["blocking"] and r["violations"] > 0]
    if failed:
        raise CheckFailed("; ".join(f"{r['rule']}: {r['violations']} rows" for r in failed))
    return [r for r in rows if not r["blocking"] and r["violations"] > 0]


def check_primary_keys(tables: Iterable[tuple[str, str | Sequence[str], DataFrame]]) -> DataFrame:
    """``table_name, key_column, duplicate_keys, null_keys`` for each ``(name, key, df)``.

    ``key`` is a column or a list of columns (reported comma-separated).
    ``duplicate_keys`` counts distinct keys without NULL parts stored on more
    than one row; ``null_keys`` counts rows with a NULL key part. Counting
    per key is a partial aggregate, so a key repeated on a third of all rows
    is a few rows by the time it is shuffled.
    """
    parts = []
    for name, key, df in tables:
        keys = [key] if isinstance(key, str) else list(key)
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        parts.append(
            per_key.agg(
                F.count_if(~any_null & (F.col("_n") > 1)).alias("duplicate_keys"),
                F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("key_column"),
                     "duplicate_keys", "null_keys")
        )
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(children: Iterable[tuple[str, DataFrame]], parent: DataFrame,
                       key: str = "user_id") -> DataFrame:
    """``child_table, orphan_rows, orphan_keys``: non-NULL keys with no parent row.

    Each child is reduced to one row per key before the anti-join, so hot
    keys cost nothing extra; repeated child rows still each count.
    """
    parent_keys = parent.select(key)
    parts = []
    for name, df in children:
        per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.join(parent_keys, key, "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                 F.count(F.lit(1)).alias("orphan_keys"))
            .select(F.lit(name).alias("child_table"), "orphan_rows", "orphan_keys")
        )
    return reduce(DataFrame.unionByName, parts)


def check_columns(tables: dict[str, DataFrame], rules: Sequence[tuple[str, str, str]] = COLUMN_RULES) -> DataFrame:
    """``table_name, column_name, rule, violations`` for each declared column rule.

    Lengths count characters (code points). NULL passes every rule but
    ``not_null``. All length and NULL rules of a table are one aggregate over
    one scan; JSON validity parses only the rows that are not ``{}`` or NULL.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in rules):
        df = tables[table]
        mine = [(c, r) for t, c, r in rules if t == table]
        simple = [(c, r) for c, r in mine if r != "valid_json"]
        if simple:
            aggs = []
            for i, (c, r) in enumerate(simple):
                if r == "not_null":
                    bad = F.col(c).isNull()
                elif r.startswith("max_length_"):
                    bad = F.length(F.col(c)) > F.lit(int(r.rsplit("_", 1)[1]))
                else:
                    raise ValueError(f"unknown rule {r!r}")
                aggs.append(F.count_if(bad).alias(f"_r{i}"))
            row = df.agg(*aggs)
            parts.append(row.select(F.explode(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.lit(r).alias("rule"), F.col(f"_r{i}").alias("violations"))
                for i, (c, r) in enumerate(simple)
            ])).alias("x")).select("x.*"))
        for c, r in mine:
            if r == "valid_json":
                kinds = with_json_kind(df.select(c), c, "_kind")
                parts.append(
                    kinds.agg(F.count_if(F.col("_kind") == F.lit(INVALID)).alias("violations"))
                    .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                            F.lit(r).alias("rule"), "violations")
                )
    return reduce(DataFrame.unionByName, parts)


def orphan_flag(df: DataFrame, parent: DataFrame, key: str = "user_id") -> DataFrame:
    """``df`` plus boolean ``_orphan``: its non-NULL ``key`` matches no parent row.

    The distinct orphan keys are found first (a partial aggregate, so hot keys
    collapse map-side) and then joined back; Spark picks the join by their size.
    Runs of rows are dealt to ``_SHARES`` shares, and each orphan key is copied
    to all of them, so a busy user's rows are spread over tasks while those of
    one visit mostly stay together, which keeps files small. Rows without a key
    match nothing and are spread over any number of shares.
    """
    orphans = (
        df.filter(F.col(key).isNotNull()).select(key).distinct()
        .join(parent.select(key), key, "left_anti")
        .select(key, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_SHARES - 1).cast("bigint"))).alias("_share"),
                F.lit(True).alias("_orphan"))
    )
    run = F.xxhash64(F.shiftright(F.monotonically_increasing_id(), _RUN_BITS))
    shares = F.when(F.col(key).isNull(), F.lit(1 << 31)).otherwise(F.lit(_SHARES).cast("bigint"))
    return (
        df.withColumn("_share", F.pmod(run, shares)).join(orphans, [key, "_share"], "left")
        .select(*df.columns, F.coalesce(F.col("_orphan"), F.lit(False)).alias("_orphan"))
    )


def event_quarantine_reasons(events: DataFrame, users: DataFrame) -> DataFrame:
    """Every event row plus ``reason``: the first rule it breaks, or NULL when clean.

    Rules in order: ``unknown_event_type`` (not exactly a known type),
    ``orphan_user`` (user_id set but not a user), ``bad_properties`` (set but not
    one well-formed JSON object; blanks and repeated keys allowed).
    """
    flagged = with_json_kind(orphan_flag(events, users), "properties", "_kind")
    reason = (
        F.when(~F.coalesce(F.col("event_type").isin(EVENT_TYPES), F.lit(False)), F.lit("unknown_event_type"))
        .when(F.col("_orphan"), F.lit("orphan_user"))
        .when(F.col("properties").isNotNull() & (F.col("_kind") != F.lit(OBJECT)), F.lit("bad_properties"))
    )
    return flagged.withColumn("reason", reason).drop("_orphan", "_kind")


def order_quarantine_reasons(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order plus ``reason``: the first rule it breaks, or NULL when clean.

    Rules in order: ``bad_amount`` (negative), ``bad_currency`` and ``bad_status``
    (set but not exactly a known value), ``orphan_user``.
    """
    flagged = orphan_flag(orders, users)
    reason = (
        F.when(F.col("amount") < 0, F.lit("bad_amount"))
        .when(F.col("currency").isNotNull() & ~F.col("currency").isin(CURRENCIES), F.lit("bad_currency"))
        .when(F.col("status").isNotNull() & ~F.col("status").isin(ORDER_STATUSES), F.lit("bad_status"))
        .when(F.col("_orphan"), F.lit("orphan_user"))
    )
    return flagged.withColumn("reason", reason).drop("_orphan")
