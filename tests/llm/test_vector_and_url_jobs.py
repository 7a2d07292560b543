"""Jobs over embeddings and URLs, against plain versions on small made-up rows."""

import numpy as np
import pytest

from starloom.llm import embedding_duplicates, url_rules, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, unit int, score string"


def rows(groups=30, seed=1):
    """Made up for the tests: groups of near-equal vectors, exact copies, and vectors that take no part."""
    r = np.random.default_rng(seed)
    found = []
    for g in range(groups):
        middle = r.normal(size=24)
        for k in range(1 + g % 7):
            found.append(((middle + r.normal(size=24) * 0.12) * (1 + k % 2)).astype(np.float32).tolist())
    found += [found[3]] * 5
    bad = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    vectors = found + bad
    return [(k, v, None if k % 29 == 5 else k % 2, 0, "x") for k, v in enumerate(vectors)]


def usable(vector):
    return bool(vector) and None not in vector and bool(np.isfinite(vector).all())


@pytest.mark.parametrize("block_rows", [4, 8192])
def test_links_match_all_pairs(spark, block_rows):
    data = rows()
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = {k: {j for j, w, other, *_ in data if j != k and usable(v) and usable(w) and len(v) == len(w) and any(v) and any(w)
                 and label is not None and label == other and cosine(v, w) >= 0.98} for k, v, label, *_ in data}
    reached = {k: k for k in links}
    for _ in links:
        reached = {k: min([reached[k], *(reached[j] for j in links[k])]) for k in links}
    assert sum(map(len, links.values())) > 40
    got = embedding_duplicates.embedding_groups(spark.createDataFrame(data, SCHEMA), block_rows=block_rows).collect()
    assert {(g.vec_id, g.n_links, g.component_id, g.kept) for g in got} == {(k, len(links[k]), reached[k], reached[k] == k) for k in links}
    assert embedding_duplicates.embedding_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lattice_points_are_nearest():
    points = np.random.default_rng(3).normal(size=(200, 8))
    cell, neighbour = embedding_duplicates.lattice_cells(points)
    for near in (cell, neighbour):
        assert (near.sum(axis=1) % 4 == 0).all() and ((near % 2 == 0).all(axis=1) | (near % 2 == 1).all(axis=1)).all()
    distance = lambda near: ((points - near / 2) ** 2).sum(axis=1)
    assert (distance(cell) <= distance(neighbour)).all() and distance(cell).max() <= 1 + 1e-9


@pytest.mark.parametrize("tree_rows", [20, 16384])
def test_search_matches_all_scores(spark, tree_rows):
    data = rows(groups=60, seed=2)
    frame = spark.createDataFrame(data, SCHEMA)
    whole = {k: np.floor(np.array(v, dtype=np.float64) * 256) for k, v, *_ in data if usable(v)}
    wanted = set()
    for k in [k for k in whole if k % 5 == 0]:
        scores = sorted((-int(whole[k] @ w), j) for j, w in whole.items() if j != k and len(w) == len(whole[k]))
        wanted |= {(k, n + 1, j, -s) for n, (s, j) in enumerate(scores[:5])}
    got = vector_search.top_matches(frame, frame.where("vec_id % 5 = 0"), tree_rows=tree_rows, query_rows=tree_rows).collect()
    assert {tuple(g) for g in got} == wanted
    assert vector_search.top_matches(frame.limit(0), frame).count() == vector_search.top_matches(frame, frame.limit(0)).count() == 0


def test_trees_of_several_levels_find_the_best():
    r = np.random.default_rng(5)
    vectors = np.floor(r.normal(size=(3000, 6)) * 20)
    vectors[1000:2000] = vectors[0]
    tree = vector_search.MetricTree(np.arange(3000), vectors, (vectors**2).sum(axis=1).max(), page_size=16)
    for k in range(0, 3000, 300):
        scores = vectors @ vectors[k]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != k][:5]
        assert tree.search(vectors[k], k, 5) == [(scores[i], i) for i in order]


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/en/1", "block"), ("a.example.org", "/en", "allow"), ("com", "/x", "allow"), ("com", "/x", "block"), (None, "/", "block")],
        "host string, path string, verdict string")
    wanted = {
        "http://EXAMPLE.org/en/12?q#f": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.example.org/en/1": ("a.example.org", "/en/1", "a.example.org/en", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://org?x=/": ("org", "", None, "allow"),
        "http://b.com/xy": ("b.com", "/xy", "com/x", "block"),
        "ftp://": ("", "", None, "allow"), "example.org/en/1": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://ÄB.Com/" + "x" * 5000: ("Äb.com", "/" + "x" * 5000, "com/x", "block"),
    }
    pages = spark.createDataFrame([(u, "h", "v") for u in wanted] * 2, "url string, host string, judged string")
    got = url_rules.judge_urls(pages, rules)
    assert got.columns == pages.columns
    assert sorted((r.url or "", tuple(r.judged)) for r in got.collect()) == sorted([(u or "", v) for u, v in wanted.items()] * 2)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.judged.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_vectors_of_different_length_are_never_linked(spark):
    data = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0, 0.0], 1), (3, [2.0, 0.0], 1)]
    got = embedding_duplicates.embedding_groups(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()
    assert {(g.vec_id, g.n_links, g.component_id) for g in got} == {(1, 1, 1), (2, 0, 2), (3, 1, 1)}


def test_vectors_too_long_for_scores_take_no_part(spark):
    data = spark.createDataFrame([(1, [1e20, 0.0]), (2, [1.0, 0.0]), (3, [-1e30, 1.0]), (4, [2.0, 1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_search.top_matches(data, data).collect())) == [(2, 1, 4, 131072), (4, 1, 2, 131072)]
