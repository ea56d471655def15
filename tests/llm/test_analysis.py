"""Clusters and source comparison against brute force in plain Python integers, toxicity by held-out accuracy."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vetting.llm import clusters, divergence, toxicity


def clustered(rows, k, rounds=3):
    """k-means as the operator promises it, every vector measured against every centroid."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v), (_, n) in zip(kept, assign()):
            members[n].append(v)
        for n, vs in members.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    found = assign()
    inertia = Counter()
    for distance, n in found:
        inertia[n] += distance
    return Counter((i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                   for (i, _), (d, n) in zip(kept, found))


def test_clusters_match_brute_force(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    found = clusters.cluster_vectors(vectors, clusters=16)
    assert Counter(map(tuple, found.collect())) == clustered([(r.vec_id, r.embedding) for r in vectors.collect()], 16)


def test_clusters_of_odd_vectors(spark):
    """Made up: incomplete and repeated vectors, ties, ids beyond 2**53 and columns named like the operator's own."""
    rng = np.random.default_rng(5)
    grid = [[float(x) for x in rng.integers(0, 2, 64) / 64] for _ in range(60)]
    rows = [(i + 2**60, v) for i, v in enumerate(grid)] + [(1, grid[0]), (1, grid[0]), (2, [math.nan] * 64), (3, [math.inf] + [0.0] * 63),
            (4, [None] + [0.0] * 63), (5, [0.5] * 63), (6, []), (7, None), (8, [-0.001] * 64)]
    vectors = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<float>, cluster int, place string").repartition(5)
    expected = clustered(vectors.select("vec_id", "embedding").collect(), 16)
    assert Counter(map(tuple, clusters.cluster_vectors(vectors).collect())) == expected
    assert clusters.cluster_vectors(vectors.where("false")).count() == 0
    few = clusters.cluster_vectors(vectors.where("vec_id in (1, 8)")).collect()
    assert {r.distance for r in few} == {0}
    unnamed = spark.createDataFrame([(None, [1e30] * 64), (None, [0.0] * 64)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in clusters.cluster_vectors(unnamed).collect()] == [None, None]


def compared(docs, least=3, top=200):
    """The comparison of sources in unbounded integers."""
    word, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), str.maketrans({c: c + 32 for c in range(65, 91)})
    texts, uses, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), Counter()
    for row in docs:
        text, lang, source = (row[c] or "" for c in ("text", "lang", "source"))
        words = word.findall(text.translate(lower))
        sources[lang].add(source)
        texts[lang].update(set(words))
        uses[lang, source].update(words)
    for lang, names in sources.items():
        kept = [t for t, n in texts[lang].items() if n >= least]

        def shares(count):
            total = sum(count(t) for t in kept) + len(kept)
            return [1 + 10**9 * (count(t) + 1) // total for t in kept]

        own = {s: shares(uses[lang, s].__getitem__) for s in names}
        whole = shares(lambda t: sum(uses[lang, s][t] for s in names))
        for s in names:
            pairs = sorted((-sum((p - q) ** 2 // q for p, q in zip(own[s], own[o])), o.encode()) for o in names - {s})
            marks = sorted((-((p - q) ** 2 // q), t.encode()) for t, p, q in zip(kept, own[s], whole) if uses[lang, s][t] and p > q)
            for part, items in (("pair", pairs), ("term", marks[:top])):
                out.update((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1))
    return out


def test_sources_compare_as_in_brute_force(documents):
    assert Counter(map(tuple, divergence.source_divergence(documents).collect())) == compared(documents.collect())


def test_sources_of_odd_documents(odd_documents, no_documents):
    assert Counter(map(tuple, divergence.source_divergence(odd_documents, least_documents=1).collect())) == compared(odd_documents.collect(), least=1)
    assert Counter(map(tuple, divergence.source_divergence(odd_documents).collect())) == compared(odd_documents.collect())
    assert divergence.source_divergence(no_documents).count() == 0


@pytest.mark.parametrize("words", [["a"], ["b", "a", "abcdefgh", "abcdefghi", "abcdefgh", "abcdefghabcdefgh", "abcdefghabcdefgi", "a", "é" * 30, "é" * 29]])
def test_sorted_pointers_group_equal_terms(words):
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends = divergence._terms(data, np.array([0, len(data)]))
    order, new = divergence.sort_pointers(data, starts, ends)
    found = [bytes(data[starts[i] : ends[i]]).decode() for i in order]
    assert found == sorted(words, key=str.encode)
    assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]


def test_toxicity_holds_on_rows_kept_from_learning(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels)
    judged = scored.join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r.score for r in judged if r.toxic == t] for t in (1, 0))
    better = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert better > 0.94
    assert sum(s >= 0.5 for s in toxic) > 0.85 * len(toxic)
    assert sum(s >= 0.5 for s in clean) < 0.01 * len(clean)


def test_machine_learns_what_two_terms_mean_together():
    """Made-up examples in which each term alone tells nothing: toxic with both or neither."""
    rng = np.random.default_rng(3)
    present = rng.integers(0, 2, (2000, 2)).astype(np.uint8)
    toxic = (present[:, 0] == present[:, 1]).astype(np.int64)
    machine = toxicity.fit_machine(np.array([10, 20], np.int32), present, toxic, passes=60)
    scores = [machine.score(np.array(t, np.int32)) for t in ([10, 20], [], [10], [20])]
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.1


def test_toxicity_of_odd_documents(spark, odd_documents, no_documents):
    """Made-up labels: contradictory, NULL, and for documents that do not exist."""
    labels = spark.createDataFrame([(i, t) for i in range(20) for t in (0, 1, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(odd_documents, labels).collect()
    assert Counter(r.doc_id for r in scored) == Counter(r.doc_id for r in odd_documents.collect())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    assert len({r.score for r in toxicity.score_toxicity(odd_documents, labels.where("toxic = 1")).collect()}) == 1
    assert len(toxicity.score_toxicity(odd_documents, labels.where("false")).collect()) == len(scored)
    assert toxicity.score_toxicity(no_documents, labels).count() == 0
