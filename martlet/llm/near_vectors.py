"""Near-duplicate embeddings: range search over a robust-pruned flat graph.

Vectors are dealt to overlapping regions around centres, so that two similar
vectors mostly share the region of each. Inside a region a graph is built on
overlapping clusters: every vector is tied to close ones that are not closer to
each other, and the clusters' adjacency lists are united. Each vector is then
searched for, greedily from the medoids and from its own place, and the search
spreads for as long as it finds vectors in range. A sample of vectors is compared
with all others; if too few links were found, regions overlap more and the
search is repeated.

A group of copies may hold much of the table, and all its pairs would be links.
Vectors within half the greatest angle of one hub are linked by the triangle
inequality, so such a ball is counted and never compared inside. Only vectors
around it are compared with its members, in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.grouping import connected_components
from martlet.llm.text import mix
from martlet.llm.vectors import finite_vectors, is_finite_vector

SIMILAR = 0.9
#: Sampled vectors that place the centres, those that hubs are looked for among, and how many of them make a ball.
SAMPLE, HUB_SAMPLE, BALL_SAMPLES = 65_536, 8_192, 16
#: Vectors at home in a region, members in a part of a ball, and vectors in a cluster of a region.
REGION, BALL_PART, CLUSTER = 1_024, 4_096, 512
#: Nearest vectors that the pruning chooses from, how many it keeps, and how much closer another one must be to rule one out.
_CANDIDATES, _DEGREE, _SLACK = 24, 12, 1.2
#: How much farther than the nearest centre another one may be, as a cosine, for a vector to be copied to its region.
_OVERLAP = 0.1
#: Audited vectors, and the least share of their links that must be found.
AUDITED, LEAST_RECALL = 1_024, 0.95
_BLOCK = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that neither tiny nor huge components are lost in the squares
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _unit_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    vectors, at = finite_vectors(column, width)
    some = vectors.any(axis=1)
    return _unit(vectors[some]), at[some]


def _pruned_edges(unit: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
    """Edges [2, n] of a cluster: each member with near ones, none of which is much closer to a nearer one kept."""
    own = unit[members]
    k = min(_CANDIDATES, len(members) - 1)
    for at in range(0, len(members) if k > 0 else 0, _BLOCK):
        rows = np.arange(at, min(at + _BLOCK, len(members)))
        near = own[rows] @ own.T
        near[np.arange(len(rows)), rows] = -2
        found = np.argpartition(-near, k - 1, axis=1)[:, :k]
        cosine = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-cosine, axis=1, kind="stable")
        found, cosine = np.take_along_axis(found, order, axis=1), np.take_along_axis(cosine, order, axis=1)
        between = own[found] @ own[found].transpose(0, 2, 1)
        open_, each = np.ones(found.shape, bool), np.arange(len(rows))
        for _ in range(min(_DEGREE, k)):
            next_, going = open_.argmax(axis=1), open_.any(axis=1)
            yield np.stack([members[rows[going]], members[found[each, next_][going]]])
            open_ &= _SLACK**2 * (1 - between[each, next_]) > 1 - cosine
            open_[each, next_] = False


@dataclass
class FlatGraph:
    """Neighbours of each vector, end to end, where each one's begin, and the medoids of the clusters."""

    neighbours: np.ndarray
    first: np.ndarray
    medoids: np.ndarray

    @staticmethod
    def build(unit: np.ndarray) -> FlatGraph:
        n = len(unit)
        n_clusters = -(-n // CLUSTER)
        centres = unit[np.linspace(0, n - 1, n_clusters).astype(int)]
        nearest = np.argsort(-(unit @ centres.T), axis=1, kind="stable")[:, :2]
        edges, medoids = [np.zeros((2, 0), np.int64)], []
        for c in range(n_clusters):
            members = np.flatnonzero((nearest == c).any(axis=1))
            if len(members):
                edges.extend(_pruned_edges(unit, members))
                medoids.append(members[(unit[members] @ unit[members].mean(axis=0)).argmax()])
        a, b = np.concatenate(edges, axis=1)
        # the union of all lists, passable both ways
        pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
        return FlatGraph(pairs % n, np.searchsorted(pairs // n, np.arange(n + 1)), np.unique(medoids))

    def in_range(self, unit: np.ndarray, sought: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in `sought` and a vector found with a cosine of `least` or more to that one, itself included."""
        n, each = len(unit), np.arange(len(sought))
        seen, best = np.zeros((len(sought), n), bool), np.full(len(sought), -2.0)
        entry = self.medoids[(unit[sought] @ unit[self.medoids].T).argmax(axis=1)]
        query, node = np.concatenate([each, each]), np.concatenate([sought, entry])
        hits = []
        while len(query):
            fresh = np.unique((query * n + node)[~seen[query, node]])
            query, node = fresh // n, fresh % n
            seen[query, node] = True
            cosine = np.einsum("ij,ij->i", unit[sought[query]], unit[node])
            hit = cosine >= least
            hits.append((query[hit], node[hit]))
            # go on from all vectors in range, and from the nearest one where it is nearer than any before
            before = best.copy()
            others = np.where(hit, -2, cosine)
            np.maximum.at(best, query, others)
            onward = hit | ((others == best[query]) & (others > before[query]))
            query, node = query[onward], node[onward]
            degree = self.first[node + 1] - self.first[node]
            step = np.arange(degree.sum()) - np.repeat(np.cumsum(degree) - degree, degree)
            query, node = np.repeat(query, degree), self.neighbours[np.repeat(self.first[node], degree) + step]
        return tuple(np.concatenate(h) for h in zip(*hits))


def _region_links(ids: np.ndarray, home: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that is at home in the region, and for each vector the lowest one tied to it here."""
    distinct, at, copies = np.unique(unit, axis=0, return_inverse=True, return_counts=True)
    at = at.ravel()
    graph = FlatGraph.build(distinct)
    sought = np.unique(at[home])
    links, tied = np.zeros(len(distinct), np.int64), np.arange(len(distinct))
    pairs = []
    for first in range(0, len(sought), _BLOCK):
        block = sought[first : first + _BLOCK]
        query, node = graph.in_range(distinct, block, SIMILAR)
        np.add.at(links, block[query], copies[node])
        other = block[query] != node
        pairs.append((block[query[other]], node[other]))
    a, b = (np.concatenate(p) for p in zip(*pairs)) if pairs else (tied[:0], tied[:0])
    while True:
        lower = tied.copy()
        np.minimum.at(lower, a, tied[b])
        np.minimum.at(lower, b, tied[a])
        lower = lower[lower]
        if (lower == tied).all():
            break
        tied = lower
    lowest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(lowest, tied[at], ids)
    return links[at[home]] - 1, lowest[tied[at]]


@dataclass
class Regions:
    """Where vectors are dealt: centres of regions, hubs of balls, and the number of parts of each ball."""

    width: int
    centres: np.ndarray
    hubs: np.ndarray
    parts: np.ndarray
    audited: np.ndarray

    @staticmethod
    def fit(vectors: DataFrame) -> Regions:
        """Regions for `vectors`, from a sample of at most SAMPLE of them."""
        n = vectors.count()
        rate = min(1.0, 0.9 * SAMPLE / max(n, 1))
        drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int(rate * (1 << 40))
        column = vectors.where(drawn & is_finite_vector("embedding")).select("embedding").limit(SAMPLE).toArrow().column(0).combine_chunks()
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        width = int(np.bincount(column.value_lengths().to_numpy()).argmax()) if len(column) else 0
        sample = _unit_vectors(column, width)[0] if width else np.zeros((0, 0))
        sample = sample[np.random.default_rng(0).permutation(len(sample))]

        few = sample[:HUB_SAMPLE]
        close = np.concatenate([few[i : i + _BLOCK] @ few.T >= np.cos(_HALF) for i in range(0, len(few), _BLOCK)]) if len(few) else np.zeros((0, 0), bool)
        held, hubs, sizes = close.sum(axis=1), [], []
        while len(few) and held.max() >= BALL_SAMPLES:
            hub = int(held.argmax())
            members = np.flatnonzero(close[hub])
            hubs.append(hub)
            sizes.append(len(members) / len(few))
            held -= close[:, members].sum(axis=1)
            close[:, members] = False
            held[members] = 0
        parts = np.array([-(-int(n * s) // BALL_PART) for s in sizes], np.int64)
        hubs = few[hubs] if hubs else sample[:0]

        rest = sample[(sample @ hubs.T < np.cos(_HALF)).all(axis=1)] if len(hubs) else sample
        wanted = -(-int(n * len(rest) / max(len(sample), 1)) // REGION)
        centres = rest[: max(1, min(wanted, len(rest) // 8))]
        for _ in range(5 if len(centres) > 1 else 0):
            nearest = np.concatenate([(rest[i : i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(rest), 4096)])
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, rest)
            used = np.abs(sums).max(axis=1) > 0
            centres = np.where(used[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300), centres)
        return Regions(width, centres, hubs, parts, rest[:AUDITED])


_MOST = np.arccos(SIMILAR)
#: Slightly under half the angle, so that rounding makes no pair a link that is none.
_HALF = _MOST / 2 - 1e-7


def _deal(vectors: DataFrame, regions: Regions, overlap: float) -> DataFrame:
    """Copies of the vectors for each shard: `home` where the vector is at home, `ball` the ball it lies in."""
    first_part = np.cumsum(regions.parts) - regions.parts

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, at = _unit_vectors(batch.column("embedding"), regions.width)
            ids = batch.column("vec_id").take(pa.array(at)).to_numpy(zero_copy_only=False)
            each, ball = np.arange(len(unit)), np.full(len(unit), -1)
            rows, shards, home = [], [], []
            if len(regions.hubs):
                cosine = unit @ regions.hubs.T
                inside = cosine.max(axis=1) >= np.cos(_HALF)
                ball[inside] = cosine[inside].argmax(axis=1)
                part = (mix(ids.astype(np.int64).view(np.uint64)) % regions.parts[ball].astype(np.uint64)).astype(np.int64)
                rows.append(each[inside])
                shards.append(-1 - first_part[ball[inside]] - part[inside])
                home.append(np.ones(len(rows[-1]), bool))
                # two balls are compared in the parts of the first of them
                around = (cosine >= np.cos(_MOST + _HALF) - 1e-9) & ((ball[:, None] < 0) | (np.arange(len(regions.hubs)) < ball[:, None]))
                for h in np.flatnonzero(around.any(axis=0)):
                    for p in range(regions.parts[h]):
                        rows.append(np.flatnonzero(around[:, h]))
                        shards.append(np.full(len(rows[-1]), -1 - first_part[h] - p))
                        home.append(np.zeros(len(rows[-1]), bool))
            outside = np.flatnonzero(ball < 0)
            if len(outside):
                cosine = unit[outside] @ regions.centres.T
                nearest = cosine.argmax(axis=1)
                row, shard = np.nonzero(cosine >= cosine.max(axis=1, keepdims=True) - overlap)
                rows.append(outside[row])
                shards.append(shard)
                home.append(shard == nearest[row])
            if rows:
                row = np.concatenate(rows)
                kept = batch.take(pa.array(at[row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shards)), pa.array(np.concatenate(home)), pa.array(ball[row].astype(np.int32)),
                     kept.column("vec_id"), kept.column("embedding")], ["shard", "home", "ball", "vec_id", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(dealt, f"shard long, home boolean, ball int, vec_id long, embedding {kind}")


_FOUND = {"vec_id": pa.int64(), "links": pa.int64(), "ball": pa.int64(), "other": pa.int64(), "other_ball": pa.int64()}


def _found(vec_id: np.ndarray, **columns: np.ndarray) -> pa.Table:
    given = {"vec_id": vec_id, **columns}
    return pa.table([pa.array(given[c], t) if c in given else pa.nulls(len(vec_id), t) for c, t in _FOUND.items()], list(_FOUND))


def _shard_links(regions: Regions, shard: pa.Table) -> pa.Table:
    """The links that one shard decides, as rows of two kinds.

    Rows with `links` count a vector's links, those to others of its ball left
    out; `ball` is set once for each vector in one. Other rows tie a vector to
    another one or to a ball.
    """
    shard = shard.sort_by("vec_id")
    number = shard.column("shard")[0].as_py()
    ids, home, ball = (shard.column(c).to_numpy() for c in ("vec_id", "home", "ball"))
    unit = _unit_vectors(shard.column("embedding").combine_chunks(), regions.width)[0]
    if number >= 0:
        counts, lowest = _region_links(ids, home, unit)
        tied = lowest != ids
        return pa.concat_tables([_found(ids[home], links=counts), _found(ids[tied], other=lowest[tied])])
    here = int(np.searchsorted(np.cumsum(regions.parts), -1 - number, side="right"))
    members, around = np.flatnonzero(home), np.flatnonzero(~home)
    of_member, of_visitor = np.zeros(len(members), np.int64), np.zeros(len(around), np.int64)
    for at in range(0, len(around), _BLOCK):
        near = unit[around[at : at + _BLOCK]] @ unit[members].T >= SIMILAR
        of_member += near.sum(axis=0)
        of_visitor[at : at + _BLOCK] = near.sum(axis=1)
    found = around[of_visitor > 0]
    inside = found[ball[found] >= 0]
    return pa.concat_tables([
        _found(ids[members], links=of_member, ball=ball[members]), _found(ids[found], links=of_visitor[of_visitor > 0]),
        _found(ids[found], other_ball=np.full(len(found), here)), _found(ids[inside], other_ball=ball[inside])])


def _search(vectors: DataFrame, regions: Regions, overlap: float) -> tuple[DataFrame, DataFrame]:
    """What all shards found, and the size and lowest vec_id of each ball."""
    schema = ", ".join(f"{c} long" for c in _FOUND)
    found = _deal(vectors, regions, overlap).groupBy("shard").applyInArrow(lambda shard: _shard_links(regions, shard), schema).checkpoint()
    balls = found.where("ball IS NOT NULL").groupBy("ball").agg(F.count("*").alias("members"), F.min("vec_id").alias("lowest"))
    return found, balls


def recall(vectors: DataFrame, regions: Regions, counts: DataFrame) -> float:
    """The share of the audited vectors' links, counted over all `vectors`, that `counts` (vec_id, n_links) holds."""
    audited = regions.audited

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, own = np.zeros(len(audited), np.int64), [np.zeros((2, 0), np.int64)]
        for batch in batches:
            unit, at = _unit_vectors(batch.column("embedding"), regions.width)
            cosine = unit @ audited.T
            links += (cosine >= SIMILAR).sum(axis=0)
            row, place = np.nonzero(cosine >= 1 - 1e-12)
            own.append(np.stack([batch.column("vec_id").to_numpy()[at[row]], place]))
        vec_id, place = np.concatenate(own, axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.arange(len(audited)), place])), pa.array(np.concatenate([links, 0 * place])),
             pa.concat_arrays([pa.nulls(len(audited), pa.int64()), pa.array(vec_id)])], ["place", "links", "vec_id"])

    # at most AUDITED rows
    exact = vectors.select("vec_id", "embedding").mapInArrow(compared, "place long, links long, vec_id long").groupBy("place").agg(
        (F.sum("links") - 1).alias("links"), F.min("vec_id").alias("vec_id"))
    sums = exact.join(counts, "vec_id").agg(F.sum("links"), F.sum(F.least("links", "n_links"))).first()
    return sums[1] / sums[0] if sums[0] else 1.0


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Groups of `vectors` (vec_id, an integer, and embedding) tied by a cosine of SIMILAR or more.

    Returns vec_id, n_links (other vectors tied to it directly), component_id
    (the lowest vec_id reachable over links) and kept (true for that vector). No
    tie is false; the audited share of those found is LEAST_RECALL or more.
    Vectors that are null, zero, of another length than most or hold a null or
    non-finite component are tied to none. Rows that repeat a vec_id share a
    component and their links; a row without vec_id has neither and is kept.

    The regions' sample and their numbers are bounded; they suit tables of up to
    about 10^8 vectors, beyond which regions grow with the table.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    named = vectors.where("vec_id IS NOT NULL")
    regions, overlap = Regions.fit(named), _OVERLAP
    while True:
        found, balls = _search(named, regions, overlap)
        counts = found.where("links IS NOT NULL").groupBy("vec_id").agg(F.sum("links").alias("links"), F.max("ball").alias("ball"))
        # a ball has many samples, so there are few of them
        counts = counts.join(F.broadcast(balls), "ball", "left").select(
            "vec_id", "ball", (F.col("links") + F.coalesce(F.col("members") - 1, F.lit(0))).alias("n_links")).checkpoint()
        if overlap > 2 or not len(regions.audited) or recall(named, regions, counts) >= LEAST_RECALL:
            break
        overlap *= 2
    ties = found.where("links IS NULL").join(F.broadcast(balls.select(F.col("ball").alias("other_ball"), "lowest")), "other_ball", "left")
    groups = connected_components(ties.select(F.col("vec_id").alias("a"), F.coalesce("other", "lowest").alias("b")))
    balls = balls.join(groups, F.col("lowest") == F.col("id"), "left").select("ball", F.coalesce("component", "lowest").alias("of_ball"))
    placed = counts.join(F.broadcast(balls), "ball", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    placed = placed.select("vec_id", "n_links", F.coalesce("of_ball", "component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
