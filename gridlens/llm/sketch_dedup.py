"""Near-duplicate groups from SetSketch registers.

A document is the set of its distinct word shingles.  Its sketch holds, for each of many hash functions, the smallest hash
of the set on an exponential scale, truncated to a whole register value.  Sketches of similar sets share many registers:
bands of registers bring candidates together, the likelihood of the register comparison estimates their similarity, and the
full sets confirm each link.

Groups of copies can be huge, so a group never emits its pairs.  Equal sets become one node first.  Documents that buckets
connect form a cluster, whose members are compared with its centre: the one that shares most buckets with others, which is
the text that edited copies lie around.  Members that do not belong to the centre are then compared with the whole cluster,
block by block, with matrix products over the full sets, so that no link inside a cluster is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import rows_with_id, saved, small
from gridlens.llm.words import shingles

BANDS, BAND_WIDTH = 22, 5
REGISTERS = BANDS * BAND_WIDTH
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Rows on either side of one block of comparisons, and shingles taken at once.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 8192
#: Candidates up to which their sketches may be broadcast (250 bytes each).
SKETCH_ROWS = 100_000
_rng = np.random.default_rng(20)
_FLIPS = _rng.integers(0, 2**63, REGISTERS, np.uint64)[:, None]
_FACTORS = _rng.integers(0, 2**63, REGISTERS, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def registers(items: np.ndarray, chunk: int = 4096) -> np.ndarray:
    """SetSketch registers of a set of hashes; the registers of a union are the elementwise maximum."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(items), chunk):
        least = np.minimum(least, ((items[at : at + chunk] ^ _FLIPS) * _FACTORS).min(axis=1))
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-12)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def estimate_similarity(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sketches (one row each) with the highest joint likelihood, on a grid."""
    above, below = (first > second).sum(axis=1)[:, None], (first < second).sum(axis=1)[:, None]
    u = (n_first / (n_first + n_second))[:, None]
    grid = np.linspace(0, 1, 65)[None, :] * np.minimum(u / (1 - u), (1 - u) / u) * (1 - 1e-9)
    chance = lambda x: np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)
    p_above, p_below = chance(u - (1 - u) * grid), chance(1 - u - u * grid)
    equal = first.shape[1] - above - below
    likelihood = above * np.log(p_above) + below * np.log(p_below) + equal * np.log(np.clip(1 - p_above - p_below, 1e-12, 1))
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], 1)[:, 0]


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            items = shingles(text)
            key = [int(np.bitwise_xor.reduce(items)), int(np.add.reduce(items))] if len(items) else [0, 0]
            rows.append((*np.array(key, np.uint64).astype(np.int64), len(items), registers(items).tobytes() if len(items) else b""))
        yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["set_a", "set_b", "n_shingles", "sketch"], index=batch.index)], axis=1)


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["doc_id"], "items": [shingles(text).astype(np.int64) for text in batch["text"]]})


def _likely(threshold: float):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                one, two = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
                near = estimate_similarity(one, two, batch["n_a"].to_numpy(float), batch["n_b"].to_numpy(float))
                batch = batch[near >= threshold]
            yield batch[["a", "b"]]

    return keep


def _membership(items: list[np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the known hashes in a list of sets."""
    flat = np.concatenate(items)
    rows = np.repeat(np.arange(len(items)), [len(i) for i in items])
    at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
    found = known[at] == flat
    return rows[found], at[found]


def shared_counts(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of the first list with every set of the second."""
    known = np.intersect1d(np.unique(np.concatenate(first)), np.unique(np.concatenate(second)), assume_unique=True)
    counts = np.zeros((len(first), len(second)), np.float32)
    sides = [_membership(items, known) for items in (first, second)] if len(known) else []
    for start in range(0, len(known), BLOCK_SHINGLES):
        parts = []
        for items, (rows, columns) in zip((first, second), sides):
            here = (columns >= start) & (columns < start + BLOCK_SHINGLES)
            part = np.zeros((len(items), min(BLOCK_SHINGLES, len(known) - start)), np.float32)
            part[rows[here], columns[here] - start] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts


def _block_links(percent: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asking, asked = block[block["asks"]], block[~block["asks"]]
        if asking.empty or asked.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        shared = shared_counts(asking["items"].tolist(), asked["items"].tolist())
        sizes = [side["items"].str.len().to_numpy() for side in (asking, asked)]
        linked = 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)
        linked &= asking["root"].to_numpy()[:, None] != asked["root"].to_numpy()[None, :]
        one, two = np.nonzero(linked)
        found = pd.DataFrame({"a": asking["id"].to_numpy()[one], "b": asked["id"].to_numpy()[two], "root": asked["root"].to_numpy()[two]})
        return found.drop_duplicates(["a", "root"])[["a", "b"]]  # one link into each component is enough

    return compare


def _flattened(parents: DataFrame) -> DataFrame:
    """``id, root`` with every root followed up to one that hangs below no other; each pass halves the way."""
    while True:
        above = small(parents).select(F.col("id").alias("root"), F.col("root").alias("above"))
        higher = parents.join(above, "root", "left")
        if higher.where("above is not null").isEmpty():
            return parents
        parents = saved(higher.select("id", F.coalesce("above", "root").alias("root")), "hung-roots")


def merge_roots(links: DataFrame, roots: DataFrame) -> DataFrame:
    """``id, root`` for the nodes that are not their component's smallest, after adding the links ``a, b``.

    Links between different roots hang the larger root below the smallest one it meets, until none is left.  No root in
    ``roots`` may have a root of its own, and none in the result has: members without a new link move with their root.
    """
    while True:
        known = small(roots)
        root = lambda end: F.coalesce(F.col(f"root_{end}"), F.col(end))
        side = lambda end: known.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}"))
        ends = links.join(side("a"), "a", "left").join(side("b"), "b", "left").select(root("a").alias("a"), root("b").alias("b"))
        hung = ends.where("a != b").groupBy(F.greatest("a", "b").alias("id")).agg(F.min(F.least("a", "b")).alias("root"))
        hung = saved(hung, "hung-roots")
        if hung.isEmpty():
            return roots
        hung = _flattened(hung)
        above = small(hung).select(F.col("id").alias("root"), F.col("root").alias("above"))
        moved = roots.join(above, "root", "left").select("id", F.coalesce("above", "root").alias("root"))
        roots = saved(moved.union(hung), "roots")


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full sets reach the similarity; sizes and the sketches' likelihood sort out the rest first."""
    side = lambda c: nodes.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    sized = sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    similarity = percent / 100
    margin = 6 * (similarity * (1 - similarity) / REGISTERS) ** 0.5 + 0.02
    likely = small(saved(sized.mapInPandas(_likely(similarity - margin), "a long, b long"), "likely-pairs"))
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")).join(likely, "a")
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")).join(likely.select("b"), "b", "left_semi")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    both = left.join(right, "b")
    return both.where(100 * shared >= percent * (F.size("items_a") + F.size("items_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents whose shingle sets have at least ``percent`` % of their union in common are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks the row that carries it.  Null and empty texts are linked
    with nothing; documents without ``doc_id`` belong to no group and are kept.
    """
    docs = docs.select("doc_id", "text")
    schema = docs.select("doc_id").schema.add("set_a", "long").add("set_b", "long").add("n_shingles", "long").add("sketch", "binary")
    sketches = saved(docs.mapInPandas(_sketch, schema), "sketches")
    keys = ["set_a", "set_b", "n_shingles"]
    nodes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*keys).agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"))
    nodes = saved(nodes, "shingle-nodes")

    width = 2 * BAND_WIDTH
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(BANDS)])
    bands = nodes.select("id", F.explode(bands).alias("band"))
    shared = small(saved(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands"))
    members = saved(bands.join(shared, "band"), "band-members")
    company = small(saved(members.groupBy("id").agg(F.sum("n").alias("company")), "candidates"))
    sets = rows_with_id(docs, company.select(F.col("id").alias("doc_id")))
    sets = saved(sets.mapInPandas(_shingle_sets, "id long, items array<long>"), "shingle-sets")
    sketched = small(saved(nodes.join(company.select("id"), "id", "left_semi"), "candidate-sketches"), SKETCH_ROWS)

    none = company.select("id", F.col("id").alias("root")).limit(0)
    stars = members.groupBy("band").agg(F.min("id").alias("b"))
    stars = saved(members.join(stars, "band").select(F.col("id").alias("a"), "b").where("a != b").distinct(), "bucket-stars")
    with_root = lambda roots: company.join(small(roots), "id", "left").select("id", "company", F.coalesce("root", "id").alias("root"))
    clusters = with_root(merge_roots(stars, none)).withColumnRenamed("root", "cluster")
    centres = clusters.groupBy("cluster").agg(F.max(F.struct("company", "id"))["id"].alias("centre"), F.count("*").alias("size"))
    clusters = small(saved(clusters.join(small(saved(centres, "centres")), "cluster").drop("company"), "clusters"))
    pairs = clusters.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    roots = merge_roots(saved(_confirmed(pairs, sketched, sets, percent), "links"), none)

    placed = clusters.where("size > 2").join(with_root(roots).drop("company"), "id")
    centre_roots = placed.where("id = centre").select("cluster", F.col("root").alias("centre_root"))
    placed = saved(placed.join(centre_roots, "cluster").withColumn("rest", F.col("root") != F.col("centre_root")), "placed")
    rests = placed.where("rest").groupBy("cluster").agg(F.count("*").alias("n_rest"))
    placed = placed.join(small(saved(rests, "rests")), "cluster")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_ROWS).cast("int")
    block = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    asking = placed.where("rest").select("id", "root", "cluster", F.lit(True).alias("asks"), block("n_rest").alias("i"), each("size").alias("j"))
    asked = placed.select("id", "root", "cluster", F.lit(False).alias("asks"), each("n_rest").alias("i"), block("size").alias("j"))
    compared = sets.join(small(saved(asking.union(asked), "blocks")), "id").groupBy("cluster", "i", "j")
    roots = merge_roots(saved(compared.applyInPandas(_block_links(percent), "a long, b long"), "block-links"), roots)
    grouped = nodes.join(small(roots), "id", "left").select(*keys, F.coalesce("root", "id").alias("component"))
    return (
        sketches.drop("sketch").join(grouped, keys, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def deduplicated(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents that stay when one of each near-duplicate group is kept; rows that repeat a ``doc_id`` go as well.

    Only the ids that go are sent to the texts.
    """
    gone = near_duplicates(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    gone = small(saved(gone, "near-copies"))
    kept = docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
    # Only a table that repeats ids has to shuffle its texts.
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))
