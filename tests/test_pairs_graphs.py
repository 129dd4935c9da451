"""Artist pairs, communities and tune centrality against brute-force answers.

Repertoires are made up for the test, with one artist who records nearly
every standard and several artists with one standard only.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cadenza.operators import graph, similarity


def make_repertoires(seed=3, n_artists=40, n_slugs=30):
    rnd = random.Random(seed)
    reps = {}
    for a in range(n_artists):
        size = rnd.choice([1, 1, 2, 3, 5, 8, 12])
        reps[f"ar{a:03d}"] = set(rnd.sample(range(n_slugs), size))
    reps["ar999"] = set(range(n_slugs - 1))
    # Two artists with identical repertoires and one isolated artist.
    reps["ar500"] = {1, 2, 3, 4, 5, 6}
    reps["ar501"] = {1, 2, 3, 4, 5, 6}
    reps["ar502"] = {29}
    return {a: {f"s{s:02d}" for s in r} for a, r in reps.items()}


def fact(spark, reps):
    rows = [(s, a, f"{a}-{s}") for a, ss in reps.items() for s in ss]
    rows += [(s, a, f"{a}-{s}-v2") for a, ss in list(reps.items())[:5] for s in ss]
    return spark.createDataFrame(rows, "standard_slug string, artist_id string, track_id string")


def brute_pairs(reps):
    out = {}
    for a, b in itertools.combinations(sorted(reps), 2):
        shared = len(reps[a] & reps[b])
        if shared:
            out[(a, b)] = (shared, shared / len(reps[a] | reps[b]))
    return out


@pytest.mark.parametrize("k", [1, 7, 50, 10_000])
def test_artist_overlap_matches_brute_force(spark, k):
    reps = make_repertoires()
    expected = sorted(brute_pairs(reps).items(), key=lambda kv: (-kv[1][0], kv[0][0], kv[0][1]))[:k]
    got = similarity.artist_overlap(fact(spark, reps), k).orderBy("position").collect()
    assert [(r.position, r.artist_a, r.artist_b, r.shared) for r in got] == [
        (i + 1, a, b, s) for i, ((a, b), (s, _)) in enumerate(expected)
    ]
    for r, (_, (_, j)) in zip(got, expected):
        assert abs(r.jaccard - j) < 1e-12


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_similar_artists_is_exact(spark, threshold):
    reps = make_repertoires(seed=11)
    big = {a: r for a, r in reps.items() if len(r) >= 5}
    expected = {p: j for p, (_, j) in brute_pairs(big).items() if j >= threshold}
    got = {(r.artist_a, r.artist_b): r.est_jaccard for r in similarity.similar_artists(fact(spark, reps), threshold).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[p] - expected[p]) < 1e-12 for p in expected)


def test_unlike_sizes_are_never_compared_in_full(spark, monkeypatch):
    reps = {f"ar{i:02d}": {f"s{i}-{j}" for j in range(5)} for i in range(20)}
    reps["ar99"] = set().union(*reps.values())
    reps["ar50"] = reps["ar00"] | {"s0-5"}
    compared = []
    verify = similarity.verify_pairs
    monkeypatch.setattr(similarity, "verify_pairs", lambda pairs, sets: compared.extend(map(tuple, pairs.collect())) or verify(pairs, sets))
    got = similarity.similar_artists(fact(spark, reps)).collect()
    assert [(r.artist_a, r.artist_b) for r in got] == [("ar00", "ar50")] == compared


def test_artist_components_match_union_find(spark):
    reps = make_repertoires(seed=5)
    parent = {a: a for a in reps}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), (shared, _) in brute_pairs(reps).items():
        if shared >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a in reps:
        comps.setdefault(find(a), []).append(a)
    expected = {a: (min(m), len(m)) for m in comps.values() for a in m}
    got = {r.artist_id: (r.component_id, r.component_size) for r in graph.artist_components(fact(spark, reps)).collect()}
    assert got == expected


@pytest.mark.parametrize("t", [1, 2, 3])
@pytest.mark.parametrize("most_sets", [1, 10, 500])
def test_sharing_links_connect_the_same_artists(spark, t, most_sets):
    reps = make_repertoires(seed=8)
    near = {a: {a} for a in reps}
    for (a, b), (shared, _) in brute_pairs(reps).items():
        if shared >= t and near[a] is not near[b]:
            near[a] |= near[b]
            for x in near[b]:
                near[x] = near[a]
    nodes = spark.createDataFrame([(a,) for a in reps], "id string")
    links = similarity.sharing_links(similarity.repertoires(fact(spark, reps)), t, most_sets)
    got = {r.id: r.label for r in graph.connected_components(nodes, links).collect()}
    assert got == {a: min(near[a]) for a in reps}


def test_artists_with_the_same_standards_are_not_all_linked_to_each_other(spark, monkeypatch):
    reps = {f"ar{i:02d}": {"s1", "s2", f"own{i}"} for i in range(40)}
    n_links = []
    find = graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda nodes, edges: n_links.append(edges.count()) or find(nodes, edges))
    got = graph.artist_components(fact(spark, reps)).collect()
    assert {(r.component_id, r.component_size) for r in got} == {("ar00", 40)} and len(got) == 40
    assert n_links == [39]


def test_pagerank_matches_linear_solve(spark):
    rnd = random.Random(2)
    nodes = [f"t{i}" for i in range(12)]
    edges = {}
    for _ in range(40):
        u, v = rnd.choice(nodes[:10]), rnd.choice(nodes)
        edges[(u, v)] = edges.get((u, v), 0) + rnd.randint(1, 4)
    edges[("t3", "t3")] = 2
    used = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {n: i for i, n in enumerate(used)}
    n = len(used)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    exact /= exact.sum()
    df = spark.createDataFrame([(u, v, w) for (u, v), w in edges.items()], "from_slug string, to_slug string, n_transitions long")
    got = {r.slug: (r.score, r.position) for r in graph.tune_transition_rank(df).collect()}
    for name, i in idx.items():
        assert abs(got[name][0] - exact[i]) <= 1e-6 * exact[i]
    order = sorted(used, key=lambda s: (-exact[idx[s]], s))
    assert [got[s][1] for s in order] == list(range(1, n + 1))
