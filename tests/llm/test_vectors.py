"""Vector codes against plain integers, on small vectors made up here."""

import hashlib
import math

import numpy as np

from martlet.llm import near_vectors, queries
from martlet.llm.vector_codes import encode_vectors, exact_matmul, fit_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def test_exact_products_of_large_integers():
    random = np.random.default_rng(0)
    for bits in (3, 20, 27, 30):
        x, y = random.integers(-(2**bits), 2**bits, (3, 5, 7)), random.integers(-(2**bits), 2**bits, (3, 7, 4))
        assert (exact_matmul(x, y) == (x.astype(object) @ y.astype(object))).all()


def brute_force_codes(rows, parts=8, entries=16, rounds=6):
    kept = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    nearest = lambda x, book: min(range(len(book)), key=lambda k: (far(x, book[k]), k))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book), []).append(v[p])
            books[p] = [tuple(sum(c) // len(groups[k]) for c in zip(*groups[k])) if k in groups else e for k, e in enumerate(book)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    error = {i: sum(far(v[p], books[p][codes[i][p]]) for p in range(parts)) for i, v in cut.items()}
    return codes, error, hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()


def test_codes_match_plain_integers(spark, tmp_path):
    random = np.random.default_rng(1)
    rows = [(i, random.normal(0, 1, 16).tolist(), i % 3) for i in range(200)]
    rows += [(200 + i, rows[5][1], None) for i in range(40)]
    rows += [(300, None, 1), (301, [math.nan] * 16, 1), (302, [None] * 16, None), (303, [math.inf] + [0.0] * 15, 2), (304, [0.0] * 16, 7)]
    codes, error, digest = brute_force_codes(rows)
    frame = spark.createDataFrame([(*r, "clash") for r in rows[::-1]], SCHEMA).repartition(5)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    label_error = {}
    for i, _, label in rows:
        label_error[label] = label_error.get(label, 0) + error.get(i, 0)
    found = {r.vec_id: r for r in queries.vector_codes(spark, str(tmp_path)).collect()}
    labels = {i: label for i, _, label in rows}
    assert found.keys() == codes.keys()
    for i, r in found.items():
        assert r.code == "".join(f"{c:02x}" for c in codes[i]) and r.error == error[i]
        assert r.label_error == label_error[labels[i]] and r.codebooks_sha256 == digest


def test_codes_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 8, None, None), (2, [0.25] * 8, 1, None), (None, [0.5] * 8, 1, None), (3, [], 1, None)], SCHEMA)
    books = fit_codebooks(few)
    assert books.shape == (8, 3, 1)
    assert {(r.vec_id, r.error) for r in encode_vectors(few, books).collect()} == {(1, 0), (2, 0), (None, 0)}
    none = few.where("false")
    assert encode_vectors(none, fit_codebooks(none)).count() == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    # small regions and balls, so that a small table has many of each
    monkeypatch.setattr(near_vectors, "REGION", 100)
    monkeypatch.setattr(near_vectors, "BALL_PART", 60)
    random = np.random.default_rng(3)
    vectors = random.normal(0, 1, (700, 24))
    near = lambda v, n, spread: v + random.normal(0, spread * np.linalg.norm(v) / np.sqrt(len(v)), (n, len(v)))
    vectors = np.concatenate([
        vectors, near(vectors[0], 150, 0.2), near(vectors[1], 90, 0.38), near(vectors[2], 7, 0.25), near(vectors[3], 1, 0.3),
        # a second crowd that overlaps the first one, copies, and the same direction in other lengths
        near(vectors[0] + 0.45 * np.linalg.norm(vectors[0]) * vectors[4] / np.linalg.norm(vectors[4]), 80, 0.2),
        np.repeat(vectors[5:6], 40, axis=0), vectors[6:9] * 1e-30, vectors[6:9] * 1e25, np.zeros((1, 24))])
    ids = random.permutation(3 * len(vectors))[: len(vectors)] - 500
    rows = [(int(i), v.tolist(), None, "clash") for i, v in zip(ids, vectors)]
    odd = [(9001, None, 1, ""), (9002, [math.nan] * 24, 1, ""), (9003, [None] * 24, 1, ""), (9004, [], 1, ""), (9005, [1.0], 1, ""), (None, rows[0][1], 1, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA.replace("float", "double")).repartition(5)

    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = ids.copy()
    while True:
        lower = np.minimum(group, np.where(linked, group, 2**62).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    links = np.array([found[i].n_links for i in ids])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.97 * linked.sum()
    assert np.mean([found[i].component_id == g for i, g in zip(ids.tolist(), group)]) >= 0.99
    assert all(r.kept == (r.component_id in (None, i)) for i, r in found.items())
    assert all(found[o[0]].n_links == 0 and found[o[0]].kept for o in odd)
    assert near_vectors.near_vectors(table.where("false")).count() == 0
