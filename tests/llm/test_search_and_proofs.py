"""Vector links, ranked search and manifest proofs compared with plain Python on rows that the tests make up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import merkle_manifest, term_search, vector_dedup


def linked_vectors(rows, least):
    """Links and smallest reachable id per vector, from all pairs."""
    groups, links, parent = {}, {}, {}
    for i, vector, label in rows:
        links[i], parent[i] = 0, i
        if vector and label is not None and None not in vector and np.isfinite(vector).all() and np.any(vector):
            groups.setdefault((label, len(vector)), []).append((i, np.array(vector) / np.linalg.norm(vector)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for members in groups.values():
        for i, one in members:
            for j, two in members:
                if i != j and one @ two >= least:
                    links[i] += 1
                    low, high = sorted((root(i), root(j)))
                    parent[high] = low
    return {i: (links[i], root(i), root(i) == i) for i in links}


@pytest.mark.parametrize("list_vectors", [1024, 20])
def test_vector_links_equal_all_pairs(spark, list_vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 32)  # so that a list is compared in several blocks
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        base = rng.normal(size=16)
        rows.append(base)
        if i % 20 == 0:
            rows += [base + rng.normal(size=16) * spread for spread in (0, 0.05, 0.1, 0.2, 0.3, 0.4)]
    hot = rng.normal(size=16)
    rows += [hot + rng.normal(size=16) * 0.08 for _ in range(100)]
    table = [(i, [float(x) for x in v], i % 2 if i < 400 else 1) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    table += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, table[0][1], None), (2001, [3 * x for x in table[0][1]], 0)]
    vectors = spark.createDataFrame([(*row, "x") for row in table], "vec_id long, embedding array<double>, label int, home string")
    found = vector_dedup.near_vectors(vectors, list_vectors=list_vectors).collect()
    expected = linked_vectors(table, 0.93)
    assert expected[1006][:2] == (1, 1006) and sum(e[0] for e in expected.values()) > 5000
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == expected
    assert vector_dedup.near_vectors(vectors.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def ranking(docs, items):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            spread = 10 + 90 * sum(c.values()) * n_docs // length
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * spread)) for w in set(terms(text)) if c[w])
            if score and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    return rows


@pytest.mark.parametrize("part_characters", [10**6, 40])
def test_ranked_search_equals_a_plain_ranking(spark, part_characters):
    rng = random.Random(6)
    words = ["river", "Stone", "ÉTÉ", "été", "a", "aa", "7", "x1", "漢字", "market"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", "_", ", ", "\x00"]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(200)] + [(300, None), (301, ""), (302, " _ "), (303, "stone " * 20_000), (None, "market")]
    docs += [(400 + i, docs[5][1]) for i in range(15)]  # equal scores
    items = [(1, "river stone"), (2, "STONE été, 漢字 stone"), (3, None), (4, "unknown"), (5, "aa"), (6, docs[5][1])]
    documents = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, score int, item string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = term_search.search_documents(documents, benchmark, part_characters=part_characters)
    assert sorted(map(tuple, found.collect())) == ranking(docs, items)
    assert term_search.search_documents(documents.limit(0), benchmark).count() == 0
    assert term_search.search_documents(documents, benchmark.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def ways_up(digests):
    """Root of a tree and, per leaf, its siblings before and after it on every level."""
    ways, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(at):
            run, own = digests[place // 3 * 3 : place // 3 * 3 + 3], place % 3
            ways[leaf].append((run[:own], run[own + 1 :]))
            at[leaf] = place // 3
        digests = [digest(*digests[i : i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], ways


def proofs(rows):
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row, text: digest(*map(written, (row[0], *row[2:5], text)))
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        sources.setdefault(row[2], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [ways_up([leaf(r, r[1]) for r in sources[s]]) for s in names]
    root, tops = ways_up([subroot for subroot, _ in trees])
    for name, (subroot, ways), top in zip(names, trees, tops):
        for row, way in zip(sources[name], ways):
            folded = leaf(row, row[1] and row[1].replace("b", ""))
            for before, after in way + top:
                folded = digest(*before, folded, *after)
            siblings = [d for pair in way + top for side in pair for d in side]
            yield row[0], leaf(row, row[1]), subroot, root, digest(*siblings), folded, folded == root


@pytest.mark.parametrize("sizes", [[400, 27, 1, 2, 82, 3, 4], [5], [1], [1, 1]])
def test_proofs_equal_a_plain_tree(spark, sizes):
    names = [None, "", "a", "B", "é", "z", "aa"]
    rows = [(7 * i % 1000 - 5, ["abc", "é\nx", "", None, "b"][i % 5], names[s], "en", i) for s, size in enumerate(sizes) for i in range(size)]
    if len(sizes) > 2:
        rows += [(None, "b", None, None, None), rows[3], rows[3], (8, "long b " * 50_000, "a", None, 1)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, lang string, n_chars long, tree int, level int")
    altered = F.replace("text", F.lit("b"), F.lit(""))
    found = merkle_manifest.verify_documents(docs, altered).collect()
    assert sorted(map(tuple, found), key=str) == sorted(proofs(rows), key=str)
    assert merkle_manifest.verify_documents(docs.limit(0), altered).count() == 0
