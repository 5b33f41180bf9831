"""Vector clusters, SimHash groups and lexical search against brute-force versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash

from estatekit.llm import centroids, search, simhash
from estatekit.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Columns whose names the operators use for their own.
SCHEMA = "doc_id long, text string, node long, link long, component string, length int, score string, sketch string"


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 4)))
    texts: list[str | None] = [None, "", " \n", "One", "one", "two words", "?!", "é ü 中文 Words x9", "a\x00b c\x1fd"]
    for n in (30, 80, 300):
        base = [word() for _ in range(n)]
        texts += [" ".join(base), "  ".join(base).upper(), "\n".join(base)]
        for _ in range(12):  # near copies
            base[rng.randrange(n)] = word()
            texts.append(" ".join(base))
    texts.append(" ".join(word() for _ in range(700_000)))  # longer than one slice
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k + 5, t, 1, 2, "c", 3, "s", None) for k, t in enumerate(TEXTS)], SCHEMA)


def fingerprint(text: str | None) -> int:
    w = WORD.findall(folded(text))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64)) if h else 0


def by_chains(prints: list[int], ids: list[int]) -> list[int]:
    group = list(ids)
    while True:
        new = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if new == group:
            return group
        group = new


def test_fingerprints_and_groups(documents):
    prints = [fingerprint(t) for t in TEXTS]
    groups = by_chains(prints, [k + 5 for k in range(len(TEXTS))])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.similar_fingerprints(documents).collect()}
    assert got == {k + 5: (f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, groups))}


@pytest.mark.parametrize("group", [1 << 14, 24])
def test_all_near_fingerprints_are_linked(spark, monkeypatch, group):
    """Chains and clusters at every distance; small groups also where they are compared in blocks."""
    monkeypatch.setattr(simhash, "GROUP", group)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), d)) for p in prints[:30] for d in (1, 2, 3, 4)]
    prints += [prints[0] ^ (1 << b) for b in range(40)] + [prints[1] & ~0xFFF | b for b in range(64)]
    prints = sorted(set(prints))
    names = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = simhash.links(spark.createDataFrame([(n,) for n in names], "node long"))
    assert all((r.node % 2 ** 64 ^ r.link % 2 ** 64).bit_count() <= 3 for r in found.collect())
    got = {r.node: r.component for r in connected(found).collect()}
    assert [got.get(n, n) for n in names] == by_chains(prints, names)


def test_long_chains_and_hot_nodes_are_connected(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 3000)]
    got = dict(connected(spark.createDataFrame(chain + star, "node long, link long").repartition(16)).collect())
    assert got == {**{i: 100 for i in range(100, 401)}, **{i: 1000 for i in range(1000, 3000)}}


def clusters(rows: list[tuple[int, list]], k: int, rounds: int, size: int) -> dict[int, tuple]:
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows
               if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centers = [vectors[i] for i in first]
    for step in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers)) for i, v in vectors.items()}
        for n in range(len(centers) if step < rounds else 0):
            own = [vectors[i] for i in near if near[i][1] == n]
            centers[n] = [sum(x) // len(own) for x in zip(*own)] if own else centers[n]
    inertia = collections.Counter()
    for distance, n in near.values():
        inertia[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return {i: (n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in near.items()}


@pytest.mark.parametrize("spread", [0.02, 2.0])
def test_vector_clusters(spark, monkeypatch, spread):
    monkeypatch.setattr(centroids, "BLOCK", 16)
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(5, 6))
    rows = [(i, [float(np.float32(x)) for x in middle[i % 5] + spread * rng.normal(size=6)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(150)]  # copies
    rows += [(600, None), (601, []), (602, [1.0] * 5), (603, [1.0] * 7), (604, [None] + [1.0] * 5),
             (605, [math.nan] + [1.0] * 5), (606, [math.inf] * 6), (607, [-90000.5] * 6)]
    table = spark.createDataFrame([(i, v, "x", 9) for i, v in rows], "vec_id long, vector array<float>, cluster string, place int")
    got = {r.vec_id: tuple(r)[1:] for r in centroids.cluster_vectors(table.repartition(5), k=4, rounds=5, size=6).collect()}
    assert got == clusters(rows, 4, 5, 6)


def test_boxes_never_drop_the_nearest_centroid():
    rng = np.random.default_rng(8)
    dropped = 0
    for _ in range(200):
        points = rng.integers(-50, 50, (7, 3)) // rng.integers(1, 12)
        centers = rng.integers(-50, 50, (6, 3))
        left = centroids.candidates(points.min(axis=0), points.max(axis=0), centers)
        assert set(centroids.nearest(points, centers)[0]) <= set(left)
        dropped += len(centers) - len(left)
    assert dropped > 200


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.lexsort(centroids.hilbert_keys(cells, 3).T[::-1])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def ranking(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(i, collections.Counter(TERM.findall(folded(t)))) for i, t in rows]
    held = [(i, c, c.total()) for i, c in held if c]
    n, length = len(held), sum(size for *_, size in held)
    out = []
    for item, text in queries:
        scores = collections.Counter()
        for term in TERM.findall(folded(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c, _ in held) + 1)))
            for i, c, size in held:
                norm = 100 - 25 + 25 * size * n // length
                scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * norm))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("together", [1 << 22, 300])
def test_search(spark, monkeypatch, documents, together):
    monkeypatch.setattr(search, "QUERY_BYTES", together)
    queries = [(1, TEXTS[12]), (2, "one ONE words"), (3, None), (4, ""), (5, "nowhere zzzz"), (6, "a b c d e f g a a"),
               (7, TEXTS[40]), (None, "中文 x9"), (8, "!?")]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in queries], "item_id long, text string, place int, query int")
    got = search.search(search.build_index(documents.repartition(3)), table.unionAll(table), k=7).collect()
    by_id = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r))
    want = ranking([(k + 5, t) for k, t in enumerate(TEXTS)], [(i or 0, t) for i, t in queries if t], 7)
    assert by_id(map(tuple, got)) == by_id((i or None, *rest) for i, *rest in want)


def test_empty_tables_and_ids(spark, documents):
    nothing = spark.createDataFrame([], SCHEMA)
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert simhash.similar_fingerprints(nothing).count() == 0
    assert search.search(search.build_index(nothing), queries).count() == 0
    assert search.search(search.build_index(documents), queries.limit(0)).count() == 0
    vectors = spark.createDataFrame([(1, [1.0]), (2, None)], "vec_id long, vector array<float>")
    assert centroids.cluster_vectors(vectors).columns[0] == "vec_id" and centroids.cluster_vectors(vectors).count() == 0

    odd = spark.createDataFrame([(None, "one two"), (7, "one two"), (7, "one two"), (8, "other")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.similar_fingerprints(odd).collect()) == [(0, 7), (7, 7), (7, 7), (8, 8)]
    assert [(r.rank, r.doc_id) for r in search.search(search.build_index(odd), queries).orderBy("rank").collect()] == [(1, 7), (2, 7), (3, None)]
