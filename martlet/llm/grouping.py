"""Groups of similar items: candidate pairs from shared buckets, and connected components of the links."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.text import slices

_MEMBERS_PER_TASK = 64
#: Links that one task ties together in its memory.
_LINKS_PER_TASK = 200_000
#: Items of a bucket up to which all its pairs are looked at, where finer keys are at hand.
_CROWD = 256


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one task's links: every node with the smallest node it is tied to here."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while (up := parent.setdefault(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    roots = [(x, find(x)) for x in parent]
    pairs = [(x, root) for x, root in roots if x != root]
    yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of the distinct `edges` (a, b) is tied to one other, and no node stands on both sides."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.agg(F.max((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of `links` (a, b; integers) is tied to, as (id, component).

    Tasks first reduce up to _LINKS_PER_TASK links each to forests. If that took
    several tasks, every node's neighbours are then tied to the smallest one
    among them, above and below it in turn, until all trees are stars. A node
    with many links is met by aggregation and a join, never gathered. The
    smallest id of a component has no row.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").checkpoint()
    tasks = max(1, -(-edges.count() // _LINKS_PER_TASK))
    edges = edges.coalesce(tasks).mapInArrow(_forest, "a long, b long")
    edges = (edges.distinct() if tasks > 1 else edges).checkpoint()
    while tasks > 1 and not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(lowest, "a")
        edges = edges.select("a", F.col("low").alias("b")).unionByName(
            edges.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def confirm_pairs(
    texts: DataFrame, pairs: DataFrame, features: Callable[[pa.Array], list], similar: Callable[[Any, Any], bool],
) -> DataFrame:
    """Those of `pairs` (a, b) whose texts (id, text) are similar by their `features`.

    Pairs are dealt by their first id, in parts of about _MEMBERS_PER_TASK
    partners: an item with many partners is copied to as many parts as it
    needs, and a task holds one such item and one batch at a time.
    """

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, hubs = None, []
        for batch in slices(batches):
            found = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("hub", "part", "member", "id")), features(batch.column("text")))
            for hub, part, member, own_id, own in rows:
                if (hub, part) != at:
                    at, hubs = (hub, part), []
                if not member:
                    hubs.append(own)
                elif any(similar(other, own) for other in hubs):
                    found.append((hub, own_id))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / _MEMBERS_PER_TASK).alias("parts"))
    pairs = pairs.join(counts, "a").select(F.col("a").alias("hub"), F.pmod(F.xxhash64("b"), "parts").alias("part"), "b").checkpoint()
    hubs = pairs.select("hub", "part", F.lit(0).alias("member"), F.col("hub").alias("id")).distinct()
    needed = hubs.unionByName(pairs.select("hub", "part", F.lit(1).alias("member"), F.col("b").alias("id")))
    return (
        texts.join(needed, "id").select("hub", "part", "member", "id", "text")
        .repartition("hub", "part").sortWithinPartitions("hub", "part", "member").mapInArrow(confirmed, "a long, b long")
    )


def group_similar(
    items: DataFrame, alike: Callable[[str, str], Column], texts: Callable[[DataFrame], DataFrame],
    features: Callable[[pa.Array], list], similar: Callable[[Any, Any], bool], finer: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Connected components of similar items, as (id, component) for items with a link.

    `items` has id, keys (its buckets) and what `alike` compares. `alike(x, y)`
    is a cheap necessary condition on two item structs. `texts` gives the texts
    (id, text) of the ids that share a bucket, or of more; it is called once.
    True links are those whose texts are `similar` by their `features`.

    Every bucket's items are first compared with the bucket's smallest id,
    which ties a group of any size together by as many pairs as it has items.
    Then only pairs that share a bucket but no group are compared. Items of
    crowded buckets must also share one of the finer keys that `finer` gives for
    their texts: rows (id, finer, size, lead), of which two similar items share one
    that is a `lead` key of the smaller one.
    """
    traits = [c for c in items.columns if c != "keys"]
    # a pair that shares several buckets counts in the lowest of them alone
    first_shared = F.array_min(F.array_intersect("a_keys", "b_keys"))
    buckets = items.select("id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last").drop("last")
    members = buckets.join(shared, "key").checkpoint()
    trait = lambda name: items.select(F.col("id").alias(name), F.struct(*traits).alias(f"{name}_item"))
    spokes = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    spokes = spokes.join(trait("a"), "a").join(trait("b"), "b").where(alike("a_item", "b_item")).select("a", "b")
    found = texts(members.select("id").distinct())
    groups = connected_components(confirm_pairs(found, spokes.checkpoint(), features, similar))

    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    rest = placed.join(split.where("low <> high AND n > 2").select("key", "n"), "key").where("id <> hub")
    rest = rest.select("key", "n", "id", "component").join(items.select("id", "keys", F.struct(*traits).alias("item")), "id").checkpoint()

    def side(rows: DataFrame, name: str, *shared: str) -> DataFrame:
        return rows.select(*shared, *[F.col(c).alias(f"{name}_{c}") for c in rows.columns if c not in shared])

    apart = (F.col("a_component") != F.col("b_component")) & alike("a_item", "b_item")
    few = rest if finer is None else rest.where(F.col("n") <= _CROWD)
    few = few.drop("n")
    others = side(few, "a", "key").join(side(few, "b", "key"), "key").where((F.col("a_id") < F.col("b_id")) & apart & (F.col("key") == first_shared))
    others = others.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    tied = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    if finer is not None:
        crowd = rest.where(F.col("n") > _CROWD).select("id", "component", "item").dropDuplicates(["id"])
        crowd = crowd.join(finer(found.join(crowd.select("id"), "id")), "id").checkpoint()
        # each finer key's items meet one of them first, another for each key: that ties most of what a bucket's smallest id left out
        chosen = crowd.groupBy("finer").agg(F.min_by(F.struct("id", "component", "item"), F.xxhash64("finer", "id")).alias("a"))
        chosen = chosen.select("finer", *[F.col(f"a.{c}").alias(f"a_{c}") for c in ("id", "component", "item")])
        spokes = side(crowd.select("finer", "id", "component", "item"), "b", "finer").join(chosen, "finer").where(apart)
        spokes = spokes.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct().checkpoint()
        groups = connected_components(tied.unionByName(confirm_pairs(found, spokes, features, similar)))
        tied = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        crowd = crowd.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        smaller = F.struct("a_size", "a_id") < F.struct("b_size", "b_id")
        met = side(crowd.where("lead"), "a", "finer").join(side(crowd, "b", "finer"), "finer").where(smaller & apart)
        others = others.unionByName(met.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b"))).distinct()
    more = confirm_pairs(found, others.checkpoint(), features, similar)
    return connected_components(tied.unionByName(more))
