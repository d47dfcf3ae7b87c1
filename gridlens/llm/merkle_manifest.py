"""Merkle manifest of a document table: one root digest vouches for every row, and a short proof ties a row to it.

Every document is a leaf, and each source has a tree of its own, whose root is a leaf of the tree over all sources.
Up to ``RUN`` consecutive nodes share a parent, whose digest is that of their digests as text.  The built levels are stored
as node rows linked to their parents, so a recursive query can climb from any leaf to the root, collect the sibling digests
it meets and fold a possibly altered leaf into a digest that equals the root only if the document is unchanged.

Leaves under one node share the way above it.  The query therefore climbs ``NEAR_LEVELS`` levels for every leaf and the rest
once for every node reached there, so what it moves stays well below the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import saved, small
from gridlens.session import fresh_work_path

#: Consecutive nodes below one parent.
RUN = 3
#: Levels climbed per leaf.
NEAR_LEVELS = 4
#: Rows of about a kilobyte that may be broadcast.
PATH_ROWS = 20_000
#: The tree over the sources' roots; the sources' own trees are numbered from 0.
TOP = -1

#: Climb from leaves: fold their digests with their siblings' and collect these, left ones first.
CLIMB_SQL = """
WITH RECURSIVE climb(leaf_row, tree, level, pos, place, steps, folded, siblings) AS (
    SELECT leaf_row, tree, level, pos, place, 0, folded, X'' FROM {starts}
    UNION ALL
    SELECT c.leaf_row, n.up_tree, n.up_level, n.up_pos, n.up_place, c.steps + 1,
        unhex(sha2(lower(hex(concat(left(n.children, 32 * c.place), c.folded, substring(n.children, 32 * c.place + 33)))), 256)),
        concat(c.siblings, left(n.children, 32 * c.place), substring(n.children, 32 * c.place + 33))
    FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.level = n.level AND c.pos = n.pos
    WHERE c.steps < {levels}
)
SELECT * FROM climb WHERE steps = {levels} OR tree IS NULL
"""

#: Climb from inner nodes to the root: the siblings left and right of the way, level by level.
PATH_SQL = """
WITH RECURSIVE climb(from_tree, from_level, from_pos, from_place, tree, level, pos, place, path) AS (
    SELECT tree, level, pos, place, tree, level, pos, place, cast(array() AS array<struct<before: binary, after: binary>>) FROM {starts}
    UNION ALL
    SELECT c.from_tree, c.from_level, c.from_pos, c.from_place, n.up_tree, n.up_level, n.up_pos, n.up_place,
        concat(c.path, array(named_struct(
            'before', left(n.children, 32 * c.place), 'after', substring(n.children, 32 * c.place + 33))))
    FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.level = n.level AND c.pos = n.pos
)
SELECT from_tree, from_level, from_pos, from_place, path FROM climb WHERE tree IS NULL
"""


@contextmanager
def _whole_recursion(spark: SparkSession) -> Iterator[None]:
    """Lift Spark's bound on the rows of a recursive query while one runs."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def leaf_digest(text: Column) -> Column:
    """Digest of a document with the given text; each field is written with its length, so no two rows read alike."""
    fields = [F.col("doc_id").cast("string"), F.col("source"), F.col("lang"), F.col("n_chars").cast("string"), text]
    written = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*written), 256))


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``pos`` (from 0 within the group, in the given order) and ``n`` (rows of the group) to a saved table.

    Rows are sorted over many tasks by range; places are shifted by what the group has in earlier ranges.
    """
    keys = [F.col(c).asc_nulls_first() for c in group + order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = saved(ranged.withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    ranged = ranged.withColumn("_range", F.shiftright("_at", 33))
    whole = Window.partitionBy(*group)
    ranges = ranged.groupBy(*group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn("n", F.sum("_n").over(whole))
    placed = ranged.join(small(saved(ranges, "row-ranges")), [*group, "_range"])
    return placed.withColumn("pos", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_range", "_first", "_n", "_before")


def _build_levels(leaves: DataFrame, path: str) -> DataFrame:
    """Write the inner nodes above saved leaves ``tree, pos, n, digest``, one folder per level, and read them back.

    Columns: ``tree, level, pos, n`` (nodes of the tree on this level), ``digest`` and ``children``, the digests below.
    """
    spark = leaves.sparkSession
    rows, level = leaves, 0
    schema = "tree long, pos long, n long, digest binary, children binary, level int"
    while (rows.agg(F.max("n")).first()[0] or 0) > 1:
        level += 1
        run = F.sort_array(F.collect_list(F.struct("pos", "digest")))
        parents = (
            rows.where("n > 1").groupBy("tree", F.floor(F.col("pos") / RUN).alias("up"), F.ceil(F.col("n") / RUN).alias("n"))
            .agg(F.aggregate(run, F.lit(b""), lambda all_, node: F.concat(all_, node["digest"])).alias("children"))
            .select("tree", F.col("up").alias("pos"), "n", F.unhex(F.sha2(F.lower(F.hex("children")), 256)).alias("digest"), "children")
        )
        parents.write.parquet(f"{path}/level={level}")
        rows = spark.read.schema(schema).parquet(path).where(F.col("level") == level)
    return spark.read.schema(schema).parquet(path) if level else spark.createDataFrame([], schema)


def _links(tree: Column, level: Column, pos: Column, n: Column) -> list[Column]:
    """Where a node's parent is and the node's place below it; null for a root."""
    inner = lambda value: F.when(n > 1, value)
    return [
        inner(tree.cast("long")).alias("up_tree"), inner(level.cast("int") + 1).alias("up_level"),
        inner(F.floor(pos / RUN)).alias("up_pos"), inner((pos % RUN).cast("int")).alias("up_place"),
    ]


def build_manifest(leaves: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Leaves, inner nodes and sources of the manifest, each linked to its parent.

    ``leaves`` is a saved table with ``source, doc_id, digest``; what else it holds is carried along.  Leaves of a source
    ascend by ``doc_id`` (null first, equal ids by digest), sources by their UTF-8 bytes (null first).
    """
    spark = leaves.sparkSession
    sources = _numbered(saved(leaves.select("source").distinct(), "sources"), [], ["source"])
    sources = saved(sources.select(F.col("source").alias("_source"), F.col("pos").alias("tree"), F.col("n").alias("n_sources")), "source-trees")
    placed = leaves.join(small(sources), leaves["source"].eqNullSafe(sources["_source"])).drop("_source", "n_sources")
    placed = saved(_numbered(saved(placed, "leaves"), ["tree"], ["doc_id", "digest"]), "placed-leaves")
    inner = _build_levels(placed.select("tree", "pos", "n", "digest"), fresh_work_path(spark, "source-levels"))

    roots = inner.where("n = 1").select("tree", "level", "digest").union(placed.where("n = 1").select("tree", F.lit(0), "digest"))
    sources = saved(roots.join(small(sources), "tree").withColumnRenamed("digest", "subroot"), "source-roots")
    tops = sources.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), F.col("n_sources").alias("n"), F.col("subroot").alias("digest"))
    top = _build_levels(tops, fresh_work_path(spark, "top-levels"))

    # The root of a source's tree continues in the tree over the sources.
    own, above = _links(*map(F.col, ("tree", "level", "pos", "n"))), _links(F.lit(TOP), F.lit(0), F.col("tree"), F.col("n_sources"))
    ends = small(sources.select("tree", "n_sources"))
    names = ["up_tree", "up_level", "up_pos", "up_place"]
    linked = lambda rows: rows.join(ends, "tree").select(
        *[c for c in rows.columns], *[F.when(F.col("n") > 1, a).otherwise(b).alias(name) for name, a, b in zip(names, own, above)]
    )
    columns = ["tree", "level", "pos", "digest", "children", *names]
    nodes = saved(linked(inner).select(*columns).union(top.select("*", *own).select(*columns)), "manifest-nodes")
    return linked(placed.withColumn("level", F.lit(0))), nodes, sources


def verify_documents(docs: DataFrame, received: Column) -> DataFrame:
    """One row per row of ``docs``: whether its text, as received, still leads to the manifest's root.

    The manifest is built over ``doc_id, source, lang, n_chars`` and ``text``; ``received`` is the text to verify, an
    expression over the same columns.  Columns: ``doc_id, leaf, subroot, root``, ``proof_sha256`` (digest of all sibling
    digests from the leaf to the root), ``folded_root`` and ``verified``; digests are lowercase hex.  Nulls and empty texts
    have digests of their own; repeated rows are leaves of their own.
    """
    spark = docs.sparkSession
    leaves = docs.select("doc_id", "source", leaf_digest(F.col("text")).alias("digest"), leaf_digest(received).alias("received"))
    leaves, nodes, sources = build_manifest(saved(leaves, "leaf-digests"))
    leaves = saved(leaves.withColumn("leaf_row", F.monotonically_increasing_id()), "linked-leaves")
    up = lambda rows: rows.select("leaf_row", F.col("up_tree").alias("tree"), F.col("up_level").alias("level"), F.col("up_pos").alias("pos"), F.col("up_place").alias("place"), F.col("received").alias("folded"))
    slots = ["tree", "level", "pos", "place"]
    with _whole_recursion(spark):
        near = saved(spark.sql(CLIMB_SQL, starts=up(leaves), nodes=nodes, levels=NEAR_LEVELS), "near-climb")
        reached = saved(near.select(*slots).where("tree is not null").distinct(), "reached-nodes")
        paths = saved(spark.sql(PATH_SQL, starts=reached, nodes=nodes), "node-paths")
    paths = small(paths, PATH_ROWS)
    rest = F.coalesce("path", F.array().cast(paths.schema["path"].dataType))
    step = lambda digest, way: F.unhex(F.sha2(F.lower(F.hex(F.concat(way["before"], digest, way["after"]))), 256))
    met = F.aggregate(rest, F.col("siblings"), lambda all_, way: F.concat(all_, way["before"], way["after"]))
    climbed = near.join(paths, [near[c] == paths[f"from_{c}"] for c in slots], "left").select(
        "leaf_row", F.aggregate(rest, F.col("folded"), step).alias("folded_root"), F.sha2(F.lower(F.hex(met)), 256).alias("proof_sha256")
    )
    top = nodes.where((F.col("tree") == TOP) & F.col("up_tree").isNull()).select("digest")
    root = (top.first() or sources.select("subroot").first() or [None])[0]
    text = lambda column: F.lower(F.hex(column))
    return (
        leaves.join(small(sources.select("tree", "subroot")), "tree").join(climbed, "leaf_row")
        .select(
            "doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), text(F.lit(root).cast("binary")).alias("root"),
            "proof_sha256", text("folded_root").alias("folded_root"), F.col("folded_root").eqNullSafe(F.lit(root).cast("binary")).alias("verified"),
        )
    )
