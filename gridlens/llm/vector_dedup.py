"""Near-duplicate vectors found with product quantisation.

A bounded sample gives the coarse centroids, each with an inverted list, and per subspace a codebook for what is left of a
vector after its centroid is taken off.  Every vector lies in the list of its nearest centroid, as its codes with their
error.  It asks all lists whose border is near enough for a linked vector to lie behind it, sums up distances to the codes
from small tables, and compares the vectors that may be near enough exactly.

Groups of copies can be huge, so no pairs leave a task.  Equal vectors become one node first.  Lists are cut into blocks;
comparing two blocks gives, per vector, the number of links and the smallest vector that the block connects it with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.common import saved, small
from gridlens.llm.sketch_dedup import merge_roots

#: Vectors per inverted list on average, the most lists, and sampled vectors per list that the index is fitted on.
LIST_VECTORS, MAX_LISTS, SAMPLE_PER_LIST = 1024, 2048, 32
SUBSPACES, CODES = 8, 256
#: Rows on either side of a block of comparisons, and rows compared at once.
BLOCK_ROWS, ROWS_AT_ONCE = 4096, 256
#: How far beyond its nearest list's border a vector asks.  A linked vector lies up to ``reach`` away in some direction;
#: its part across a given border spreads by ``reach / sqrt(dimensions)``, of which this many cover all but a few in 10,000.
SPREADS = 3.5


def _unit(vectors: pd.Series | list, size: int) -> np.ndarray:
    """Vectors as rows of length 1, filled up with zeros to ``size`` components."""
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row from every centre."""
    return np.maximum((rows**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * rows @ centres.T, 0)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(rows[i : i + 4096], centres).argmin(axis=1) for i in range(0, len(rows), 4096)])


def _centres(rows: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """k-means centres, started from evenly spread rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(passes):
        own = _nearest(rows, centres)
        sizes, order = np.bincount(own, minlength=len(centres)), np.argsort(own, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(rows[order], (np.cumsum(sizes) - sizes)[filled])
        centres[filled] = sums / sizes[filled, None]
    return centres


def fit_index(sample: np.ndarray, lists: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Coarse centroids and, per subspace, the codebook of what is left after taking them off."""
    centroids = _centres(sample, lists)
    left = sample - centroids[_nearest(sample, centroids)]
    return centroids, [_centres(part, CODES) for part in np.array_split(left, min(SUBSPACES, sample.shape[1]), axis=1)]


def _subspaces(rows: np.ndarray, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    return np.array_split(rows, len(codebooks), axis=1)


def _asked_lists(rows: np.ndarray, centroids: np.ndarray, reach: float) -> np.ndarray:
    """Per row and list, whether the row's home list or one with a border near enough."""
    distances = _distances(rows, centroids)
    home = distances.argmin(axis=1)
    apart = np.sqrt(_distances(centroids, centroids))[home]
    beyond = (distances - distances.min(axis=1, keepdims=True)) / (2 * np.maximum(apart, 1e-12))
    asked = beyond <= SPREADS * reach / math.sqrt(rows.shape[1])
    asked[np.arange(len(rows)), home] = True
    return asked


def _encoded(index, size: int, reach: float):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centroids, codebooks = index.value
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                rows = _unit(part["vector"], size)
                home = _nearest(rows, centroids)
                left = rows - centroids[home]
                codes = [_nearest(own, book) for own, book in zip(_subspaces(left, codebooks), codebooks)]
                error = np.linalg.norm(left - np.concatenate([book[c] for book, c in zip(codebooks, codes)], axis=1), axis=1)
                asked = [np.flatnonzero(a) for a in _asked_lists(rows, centroids, reach)]
                yield part.assign(home=home, codes=[c.tobytes() for c in np.stack(codes, axis=1).astype(np.uint8)], error=error, asks=asked)

    return encode


def _compared(index, size: int, least: float, reach: float):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        centroids, codebooks = index.value
        asking, held = block[block["asking"]], block[~block["asking"]]
        if asking.empty or held.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        ask, own = _unit(asking["vector"], size), _unit(held["vector"], size)
        codes = np.frombuffer(b"".join(held["codes"]), np.uint8).reshape(len(held), -1)
        ids, own_ids = asking["id"].to_numpy(), held["id"].to_numpy()
        weights, own_weights = asking["n"].to_numpy(), held["n"].to_numpy()
        bound = (reach + held["error"].to_numpy() + 1e-9) ** 2
        # A pair that finds each other in two lists counts where the larger id asks.
        both = _asked_lists(own, centroids, reach)[:, asking["home"].to_numpy()].T
        linked = np.zeros((len(ask), len(own)), bool)
        for start in range(0, len(ask), ROWS_AT_ONCE):
            rows = slice(start, start + ROWS_AT_ONCE)
            left = _subspaces(ask[rows] - centroids[held["home"].iloc[0]], codebooks)
            far = sum(_distances(part, book)[:, codes[:, i]] for i, (part, book) in enumerate(zip(left, codebooks)))
            near = (far <= bound) & (~both[rows] | (ids[rows, None] > own_ids))
            some, others = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            exact = ask[rows][some] @ own[others].T >= least
            linked[start + some[:, None], others] = exact & near[some[:, None], others]
        some, others = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        linked = linked[some[:, None], others]
        root, own_root = ids[some], own_ids[others]
        while len(some):
            top = np.iinfo(np.int64).max
            lower = np.minimum(root, np.where(linked, own_root, top).min(axis=1))
            own_lower = np.minimum(own_root, np.where(linked, lower[:, None], top).min(axis=0))
            if (lower == root).all() and (own_lower == own_root).all():
                break
            root, own_root = lower, own_lower
        links = [linked @ own_weights[others], weights[some] @ linked]
        return pd.DataFrame({"id": np.append(ids[some], own_ids[others]), "links": np.concatenate(links), "root": np.append(root, own_root)})

    return compare


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, least: float = 0.93, list_vectors: int = LIST_VECTORS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Vectors of one ``label`` whose cosine is at least ``least`` are linked; ``n_links`` counts the others that a vector is
    linked with, ``component_id`` is the smallest ``vec_id`` reachable over links and ``kept`` marks the row that carries it.
    Rows without a label or ``vec_id``, and vectors that are null, empty, zero or hold a null or non-finite component,
    are linked with nothing.  Vectors of different length are never linked.  Rows that share an id count as one vector
    with the links of all.

    Links are exact; a link at ``least`` itself is missed with a chance of a few in 10,000 because its list isn't asked,
    a closer one far more rarely.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding")
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _usable(vector)
    group = F.xxhash64("label", F.size(vector))
    rows = vectors.select(
        F.col("vec_id").alias("id"), vector.alias("vector"), group.alias("group"),
        F.when(usable, F.xxhash64(F.lit(1), "label", vector)).alias("key_a"), F.when(usable, F.xxhash64(F.lit(2), "label", vector)).alias("key_b"),
    )
    keys = ["group", "key_a", "key_b"]
    nodes = rows.where("key_a is not null").groupBy(*keys).agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector"))
    nodes = saved(nodes, "distinct-vectors")
    count, size = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    result = rows.select("id", *keys)
    if not count:
        return result.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    lists = min(math.ceil(count / list_vectors), MAX_LISTS)
    wanted = max(lists * SAMPLE_PER_LIST, 16 * CODES)
    share = min(1.25 * wanted / count, 1.0)  # a few more than wanted by hash, the rest is cut off
    sample = nodes.where(F.pmod("key_a", F.lit(1 << 30)) < int(share * (1 << 30)) + 1).orderBy("key_b").limit(wanted).select("vector")
    index = spark.sparkContext.broadcast(fit_index(_unit([r[0] for r in sample.collect()], size), lists))

    reach = math.sqrt(2 - 2 * least)
    schema = T.StructType(nodes.select("id", "n", "group", "vector").schema.fields + T.StructType.fromDDL("home int, codes binary, error double, asks array<int>").fields)
    coded = saved(nodes.select("id", "n", "group", "vector").mapInPandas(_encoded(index, size, reach), schema), "coded-vectors")
    asking = coded.withColumn("list", F.explode("asks")).drop("asks", "codes", "error")
    blocks = lambda rows, list_, name: rows.groupBy("group", F.col(list_).alias("list")).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    grid = small(saved(blocks(coded, "home", "held_blocks").join(blocks(asking, "list", "ask_blocks"), ["group", "list"]), "list-blocks"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["group", "list", "id", "n", "home", "vector"]
    ask = asking.join(grid, ["group", "list"]).select(*columns, F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("double").alias("error"), F.lit(True).alias("asking"), own("ask_blocks").alias("i"), each("held_blocks").alias("j"))
    held = coded.withColumn("list", F.col("home")).join(grid, ["group", "list"]).select(*columns, "codes", "error", F.lit(False).alias("asking"), each("ask_blocks").alias("i"), own("held_blocks").alias("j"))
    found = ask.union(held).groupBy("group", "list", "i", "j").applyInPandas(_compared(index, size, least, reach), "id long, links long, root long")
    found = saved(found, "vector-links")

    none = found.select("id", "root").limit(0)
    roots = merge_roots(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct(), none)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = (
        nodes.drop("vector").join(small(saved(links, "link-counts")), "id", "left").join(small(roots), "id", "left")
        .select(*keys, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component"))
    )
    return result.join(grouped, keys, "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
