"""Ranked search for many items at once by scanning the documents with an Aho-Corasick automaton.

All terms of all items form one automaton, which goes to every task.  A term is stored with a space on either side, and a
scanned text has single spaces between its terms, so only whole terms are found.  One scan counts how many documents hold
each term; a second one scores every document as it passes and keeps the best ones per item.  No index of the documents is
built or kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.benchmark_index import folded_words
from gridlens.llm.common import saved

BEST = 10
#: Characters of item texts searched at once; more are searched in several passes.
PART_CHARACTERS = 12_000_000
#: Scores of documents times items held at once.
SCORES_AT_ONCE = 4_000_000


def build_scanner(items: list[set[bytes]]) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
    """Automaton over the terms of some items, the items that hold each term one after the other, and where a term's begin."""
    holders: dict[bytes, list[int]] = defaultdict(list)
    for number, terms in enumerate(items):
        for term in terms:
            holders[term].append(number)
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(holders):
        automaton.add_word(f" {term.decode()} ", number)
    automaton.make_automaton()
    return automaton, np.array([i for held in holders.values() for i in held], np.int64), np.cumsum([0, *map(len, holders.values())])


def count_terms(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of terms in a text, and which of the automaton's terms occur how often."""
    words = folded_words(text)
    if not words or not len(automaton):
        return len(words), *np.zeros((2, 0), np.int64)
    scanned = b" %b " % b" ".join(words)
    found = np.fromiter((number for _, number in automaton.iter(scanned.decode())), np.int64)
    return len(words), *np.unique(found, return_counts=True)


def _text_counts(scanner):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = scanner.value[0]
        held, documents, length = np.zeros(len(automaton), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                n, terms, _ = count_terms(text, automaton)
                held[terms] += 1
                documents += n > 0
                length += n
        yield pd.DataFrame({"term": np.append(np.arange(len(held)), -1), "held": np.append(held, documents), "length": np.append(0 * held, length)})

    return count


def _best_documents(scanner, n_items: int, weights: np.ndarray, documents: int, length: int, best: int):
    def strongest(found: list[np.ndarray]) -> np.ndarray:
        """The best rows ``item, -score, doc_id`` per item, in order."""
        rows = np.concatenate(found, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], rows[0])
        return rows[:, np.arange(rows.shape[1]) - first < best]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, items, starts = scanner.value
        at_once = max(SCORES_AT_ONCE // max(n_items, 1), 1)
        kept = np.zeros((3, 0), np.int64)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.iloc[start : start + at_once]
                scores = np.zeros((len(part), n_items), np.int64)
                for row, text in zip(scores, part["text"]):
                    n, terms, counts = count_terms(text, automaton)
                    if len(terms):
                        spread = 10 + 90 * n * documents // length
                        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread))
                        sizes = starts[terms + 1] - starts[terms]
                        # One entry per term and item that holds it.
                        entries = np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                        np.add.at(row, items[entries], np.repeat(gains, sizes))
                document, item = np.nonzero(scores)
                kept = strongest([kept, np.stack([item, -scores[document, item], part["doc_id"].to_numpy()[document]])])
        yield pd.DataFrame({"item": kept[0], "score": -kept[1], "doc_id": kept[2]})

    return score


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of every item with a score above 0, ties by ``doc_id``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  A term's weight falls with the
    share of documents that hold it; how much repeats of it add falls with the document's length.  Rows that share an
    ``item_id`` are one item.  Null and empty texts hold no terms; documents without ``doc_id`` count in the weights but
    are not ranked; repeated documents are ranked each.  Items are searched in parts of bounded size.
    """
    spark = docs.sparkSession
    items = saved(items.select("item_id", "text"), "search-items")
    parts = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_characters) + 1
    ranked = []
    for part in range(parts):
        terms: dict[object, set[bytes]] = defaultdict(set)
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            terms[item].update(folded_words(text))
        scanner = spark.sparkContext.broadcast(build_scanner(list(terms.values())))
        counts = docs.select("text").mapInPandas(_text_counts(scanner), "term long, held long, length long")
        held = {r["term"]: r for r in counts.groupBy("term").agg(F.sum("held").alias("held"), F.sum("length").alias("length")).collect()}
        documents, length = (held[-1]["held"], held[-1]["length"]) if held else (0, 0)
        shares = np.array([2 * held[t]["held"] + 1 if held else 1 for t in range(len(scanner.value[0]))])
        weights = np.floor(1000 * np.log((2 * documents + 2) / shares)).astype(np.int64)
        scored = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
            _best_documents(scanner, len(terms), weights, documents, length, best), "item long, score long, doc_id long"
        )
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        scored = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame(list(enumerate(terms)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked.append(saved(scored.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    out = ranked[0]
    for rows in ranked[1:]:
        out = out.union(rows)
    return out
