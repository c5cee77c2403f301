"""Near-duplicates, clusters and source divergence against plain versions on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from loadgate.llm import clustering, divergence, minhash

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, set_key string, part string, value long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None, "x", "y", 0) for i, t, lang, source in rows], DOCUMENTS)


def family(rng, n_words, changes):
    """Copies of one made-up text, each with its number of changed words."""
    text = [f"w{x}" for x in rng.integers(0, 5000, n_words)]
    for n in changes:
        copy = list(text)
        for at in rng.choice(n_words, n, replace=False):
            copy[at] = f"new{rng.integers(0, 10**9)}"
        yield " ".join(copy)


def plain_components(sets, similar):
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sets, 2):
        if similar(sets[a], sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in sets}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()


@pytest.mark.parametrize("block", [256, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = np.random.default_rng(5)
    texts = [*family(rng, 120, [0, 0, 1, 3, 5, 6, 7, 8, 9, 12, 20] + [rng.integers(0, 9) for _ in range(30)]),
             *family(rng, 30, [0, 1, 1, 2, 2, 3]), *family(rng, 6, [0, 1, 1]), *family(rng, 3000, [0, 50, 150, 160, 200]),
             None, "", " \n", "one", "ONE", "two words", "Two\tWords", "ÄB c", "äb c", "a b a b a b", "a b a"]
    rows = [(int(i) + 10, t, "en", "s") for i, t in zip(rng.permutation(len(texts)), texts)]
    sets = {i: shingles(t) for i, t, *_ in rows}
    want = plain_components(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b))
    got = minhash.near_duplicate_groups(documents(spark, rows)).select("doc_id", "n_shingles", "first.id").collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), want[i]) for i, s in sets.items())
    assert len(set(want.values())) < len(rows) - 30


def test_near_duplicates_of_odd_rows(spark):
    rows = [(7, "a b c", None, None), (7, "a b c", None, None), (None, "A b C", None, None), (7, None, None, None), (3, "", None, None),
            (2, "x " * 40_000, None, None)]
    got = minhash.near_duplicate_groups(documents(spark, rows)).select("doc_id", "n_shingles", "first.id").collect()
    assert Counter(map(tuple, got)) == Counter([(7, 2, 7), (7, 2, 7), (None, 2, 7), (7, 0, 7), (3, 0, 3), (2, 1, 2)])
    assert minhash.near_duplicate_groups(documents(spark, [])).count() == 0


def differing_bits(a, b, sample=minhash.finer_sample):
    return np.bitwise_count((minhash.odd_sketch(sample(a)) ^ minhash.odd_sketch(sample(b))).view(np.uint64)).sum()


def test_sketches_pass_sets_at_the_threshold():
    rng = np.random.default_rng(2)
    for size in (9, 90, 900, 9000):
        for _ in range(60):
            union = np.unique(rng.integers(0, 2**63, size * 10 // 9, np.uint64))
            drawn = rng.permutation(union)
            a, b = np.sort(drawn[len(union) // 10:]), np.sort(np.delete(drawn, slice(len(union) // 10, len(union) // 5)))
            assert differing_bits(a, b) <= minhash.most_differing_bits(max(len(a), len(b)))
            assert differing_bits(a, b, sample=lambda x: x) <= len(np.setxor1d(a, b))
        other = np.unique(rng.integers(0, 2**63, size, np.uint64))
        assert size < 50 or differing_bits(a, other) > minhash.most_differing_bits(size)


def plain_clusters(rows, clusters, rounds):
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    vectors = np.array([v for _, v in rows])
    centroids = vectors[:clusters].copy()
    for step in range(rounds + 1):
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        label = distance.argmin(axis=1)
        for k in range(len(centroids)) if step < rounds else ():
            if (label == k).any():
                centroids[k] = vectors[label == k].sum(axis=0) // (label == k).sum()
    return Counter((i, int(k), int(d)) for (i, _), k, d in zip(rows, label, distance.min(axis=1)))


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(i % 5, 0.7, 6).tolist()) for i in range(400)]
    vectors += [(1000 + i, [1.0, 0.5, 0.0, -0.5, -1.0, 2.0]) for i in range(50)] + [(None, [0.0] * 6)]
    odd = [(2001, None), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [float("nan")] * 6), (2005, [float("inf")] * 6), (2006, [])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster int, distance int")
    whole = clustering.integer_vectors(table, dimensions=6)
    assigned, centroids = clustering.clustered(whole, clusters=8, rounds=4)
    integers = [(i, np.floor(np.array(v) * 1024).astype(np.int64)) for i, v in vectors]
    assert Counter(map(tuple, assigned.collect())) == plain_clusters(integers, 8, 4) and len(centroids) == 8
    few, centroids = clustering.clustered(whole.filter("vec_id in (1, 2) or vec_id = 1001 or vec_id = 1002"), clusters=8)
    assert few.count() == 4 and len(centroids) == 4
    none, centroids = clustering.clustered(whole.filter("false"))
    assert none.count() == 0 and len(centroids) == 0


def test_pivot_bounds_never_exceed_distances():
    rng = np.random.default_rng(4)
    pivots = rng.integers(-3000, 3000, (5, 16))
    bounds = clustering.PivotBounds(np.vstack([pivots, pivots[:1]]))
    vectors = np.vstack([rng.integers(-3000, 3000, (500, 16)), pivots, pivots + 1])
    cached = bounds.distances(vectors)
    for point in np.vstack([pivots, pivots + 2, vectors[:20]]):
        exact = clustering.squared_distances(vectors, point)
        assert (bounds.below(cached, point) <= exact).all()
    assert (bounds.below(cached, pivots[1]) > 0.9 * clustering.squared_distances(vectors, pivots[1])).mean() > 0.9


def plain_divergence(rows, least, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (count[t] + 2) // total for t in kept]

        shares_of = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(shares_of[s], shares_of[o])), o.encode()) for o in sources if o != s]
            apart = [(-((p - q) ** 2 // (p + q)), t.encode()) for p, q, t in zip(shares_of[s], whole, kept) if sources[s][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(apart)[:top])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("block_sources, block_terms", [(32, 1024), (2, 7)])
def test_divergence_equals_plain_sums(spark, monkeypatch, block_sources, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block_sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    rng = np.random.default_rng(6)
    words = [f"{a}{b}" for a in "abcdeÉß" for b in "XyzÄ中"]
    rows = [(i, " ".join(rng.choice(words[i % 4 * 5:], rng.integers(0, 30))) + "1-2_x", ["en", "de", None][i % 3], f"s{i % 7}") for i in range(200)]
    rows += [(900, None, "en", None), (901, "", "en", ""), (902, "3 4 5", "fr", "s1"), (903, "only once", "fr", "s2"), (904, "x", "it", "alone")]
    got = divergence.divergences(documents(spark, rows), least_documents=3, top_terms=4).collect()
    assert Counter(map(tuple, got)) == Counter(plain_divergence(rows, 3, 4))
    assert divergence.divergences(documents(spark, [])).count() == 0


def test_quadtrees_find_all_leaves():
    rng = np.random.default_rng(7)
    for rows_a, rows_b, columns, share in ((1, 1, 1, 0.5), (3, 5, 9, 0.1), (8, 2, 33, 0.02), (4, 4, 16, 0)):
        a, b = rng.random((rows_a, columns)) < share, rng.random((rows_b, columns)) < share
        found = set(zip(*(x.tolist() for x in divergence.nonzero_leaves(a, b))))
        assert found == set(zip(*(x.tolist() for x in np.nonzero(a[:, None] | b[None]))))
