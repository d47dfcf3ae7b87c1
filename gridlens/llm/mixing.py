"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equal token counts.  Sainte-Laguë gives the next block to the source with the highest
quotient ``target / (2 k + 1)``, ``k`` being the blocks it has already.  Awarding every quotient down to half a block
gives a source ``round(target / block)`` blocks, so quotas need no loop over blocks; cutting the order of awards at
equal steps gives every shard its own whole quotas.  Within a source, documents lie end to end in a seeded order and the
quota takes blocks from the start of that stream, going round again when a source is taken more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.common import WHITE_SPACE, WORD, saved, seeded_order, small, with_running_start

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_TOKENS = 128
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, weight, target``.

    Sources sorted by code point, null last, take the weights in turn.  Their targets share the total size by weight; a
    target stops at ``max_repeats`` times its source's size, and the excess goes to the others by weight until none is
    above.  Each pass of that loop is one small aggregate over the sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = saved(sources.withColumn("weight", weight), "source-weights")
    cap = max_repeats * F.col("source_size")
    rate = -1.0
    while True:
        full = cap <= F.col("weight") * rate
        taken, total, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        following = (total - taken) / open_weight if open_weight else rate
        if following <= rate:
            break
        rate = following
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * max(rate, 0.0)))


def _words_before(target: Column, shard: Column, shards: int, block_tokens: int) -> Column:
    """Words of a source that the shards before the given one take: the blocks awarded up to that share of the mix."""
    return F.floor(target * shard / (block_tokens * shards) + 0.5) * block_tokens


def shard_quotas(targets: DataFrame, shards: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of each source per shard: ``source, shard, blocks``; over the shards they add up to the source's quota."""
    upto = lambda shard: _words_before(F.col("target"), shard, shards, block_tokens)
    rows = targets.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    return rows.select("source", "shard", ((upto(F.col("shard") + 1) - upto(F.col("shard"))) / block_tokens).cast("long").alias("blocks"))


def _source_number(source: Column) -> Column:
    return F.xxhash64(F.coalesce(F.concat(F.lit("="), source), F.lit("")))


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(doc_id: Column, seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.struct(*seeded_order(doc_id, seed), doc_id.alias("id"))


def _placed_documents(docs: DataFrame, weights: tuple[float, ...], max_repeats: int, block_tokens: int, seed: int) -> DataFrame:
    """Documents with their ``start`` in the source's stream, the ``rounds`` it is taken whole and the ``rest`` of its quota."""
    sizes = docs.select("doc_id", "source", _words(F.col("text")).alias("size"))
    sizes = saved(sizes, "document-sizes")
    targets = source_targets(sizes, weights, max_repeats).withColumn(
        "quota",
        F.least(F.floor(F.col("target") / block_tokens + 0.5) * block_tokens, max_repeats * F.col("source_size")),
    )
    targets = small(saved(targets.withColumn("source_no", _source_number(F.col("source"))), "targets"))
    rows = sizes.withColumn("source_no", _source_number(F.col("source")))
    rows = with_running_start(rows, "source_no", F.col("size"), seed)
    rows = rows.join(targets.drop("source", "weight"), "source_no")
    rounds = F.floor(F.col("quota") / F.nullif("source_size", F.lit(0)))
    return rows.withColumn("rounds", rounds).withColumn("rest", F.col("quota") - F.col("rounds") * F.col("source_size"))


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
    shards: int = 16,
    seed: int = 17,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, size, source_size, target, taken, parts``.

    ``size`` counts words, ``taken`` the words the mix takes from the document with repeats, and ``parts`` lists the words
    that each shard takes; over a source they add up to :func:`shard_quotas`.  A source that is taken more than once goes
    round its documents, so its later rounds fill the later shards.  A quota ends inside a document at most once per source.
    Null and empty texts have size 0 and are not taken; a null source is a source of its own.
    """
    rows = _placed_documents(docs, weights, max_repeats, block_tokens, seed)
    partly = F.greatest(F.lit(0), F.least(F.col("start") + F.col("size"), F.col("rest")) - F.col("start"))
    taken = F.coalesce(F.col("rounds") * F.col("size") + partly, F.lit(0)).cast("long")
    bound = lambda shard: _words_before(F.col("target"), shard, shards, block_tokens)
    # The shard that is awarded the block at a place; rounding may put it one off, so both neighbours are looked at too.
    block = lambda place: F.floor(place / block_tokens) + 0.5
    near = lambda place: F.ceil(block(place) * block_tokens * shards / F.nullif("target", F.lit(0.0))) - 1
    inside = lambda shard: F.least(F.greatest(shard, F.lit(0)), F.lit(shards - 1)).cast("int")

    def pieces(round_: Column) -> Column:
        first = F.col("start") + round_ * F.col("source_size")
        end = first + F.when(round_ < F.col("rounds"), F.col("size")).otherwise(partly)
        held = lambda shard: F.greatest(F.least(end, bound(shard + 1)) - F.greatest(first, bound(shard)), F.lit(0)).cast("long")
        places = F.sequence(inside(near(first) - 1), inside(near(end) + 1))
        return F.transform(places, lambda shard: F.struct(shard.alias("shard"), held(shard).alias("words")))

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.coalesce("rounds", F.lit(0)).cast("int")), pieces))
    parts = F.when(taken > 0, F.filter(every, lambda part: part["words"] > 0))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), parts.alias("parts"))


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 17,
) -> DataFrame:
    """The mix as documents: every row of ``docs`` as often as its text is taken, all columns kept.

    A document cut by the end of a quota stays whole if at least half of it is taken.  Otherwise the next documents that
    fit take its share, until less than half a block is open.  What is open halves at least with each pass.

    Documents are taken in a seeded order, so how often one is taken follows from its place between a few bounds of its
    source.  Only these bounds, some rows per source, are sent to the documents; texts are neither joined by id nor moved.
    """
    placed = _placed_documents(docs, weights, max_repeats, block_tokens, seed).where("size > 0").withColumn("place", _place(F.col("doc_id"), seed))
    columns = ["doc_id", "source_no", "size", "place", "start", "rounds", "rest"]
    rows = saved(placed.select(*columns), "placed-documents")
    whole = rows.groupBy("source_no").agg(F.first("rounds").alias("rounds"))
    inside = F.least(F.col("size"), F.col("rest") - F.col("start"))
    nowhere = F.lit(None).cast(rows.schema["place"].dataType)
    after, largest, bounds = nowhere, F.lit(None).cast("long"), None
    while True:
        # Taken once more: the documents of this pass up to the one that the quota cuts, this one if half of it fits.
        taken = rows.where((inside > 0) & (2 * inside >= F.col("size")))
        found = taken.groupBy("source_no").agg(F.first(after).alias("after"), F.max("place").alias("upto"), F.first(largest).alias("largest"))
        bounds = found if bounds is None else bounds.union(found)
        cut = rows.where((inside > 0) & (2 * inside < F.col("size")) & (2 * inside >= block_tokens))
        cut = saved(cut.groupBy("source_no").agg(F.min(F.struct("place", inside.alias("open"))).alias("cut")).select("source_no", "cut.*"), "open-quotas")
        if cut.isEmpty():
            break
        cut = small(cut.select("source_no", F.col("place").alias("after"), F.col("open").alias("largest")))
        later = rows.drop("start", "after", "largest").join(cut, "source_no").where("place > after and size <= largest").withColumn("rest", F.col("largest"))
        later = saved(later, "later-documents")
        rows = saved(with_running_start(later, "source_no", F.col("size"), seed), "filling-documents")
        after, largest = F.col("after"), F.col("largest")
    bounds = bounds.groupBy("source_no").agg(F.collect_list(F.struct("after", "upto", "largest")).alias("bounds"))
    rules = small(saved(whole.join(bounds, "source_no", "left"), "source-bounds"))

    place, size = _place(docs["doc_id"], seed), _words(docs["text"])
    within = lambda b: (place <= b["upto"]) & (b["after"].isNull() | ((place > b["after"]) & (size <= b["largest"])))
    more = F.coalesce(F.exists(rules["bounds"], within), F.lit(False)).cast("int")
    some = F.coalesce(F.btrim(docs["text"], F.lit(WHITE_SPACE)) != "", F.lit(False))
    copies = F.when(some, (rules["rounds"] + more).cast("int")).otherwise(0)
    joined = docs.join(rules, _source_number(docs["source"]) == rules["source_no"])
    taken = joined.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.explode(F.array_repeat(F.lit(0), copies)))
    return taken.select(*[F.col("document").getField(c).alias(c) for c in docs.columns])
