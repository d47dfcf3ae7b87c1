"""Benchmark decontamination with an FM-index per training shard.

Documents are cut into shards of whole documents.  Each shard's words are written as numbers and indexed: suffix order,
Burrows-Wheeler transform, and a wavelet matrix that counts a number before any row.  Benchmark windows are then looked up
all at once by backward search, their occurrences are located from sampled suffix positions, and overlapping occurrences
merge into removal spans.

Words that no benchmark item holds cannot be part of an occurrence.  They become breaks between runs of known words, and
runs shorter than the shortest window are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import saved

WINDOW = 13
SHARD_WORDS = 1_000_000
#: A document counts as contaminated if benchmark passages make up at least one of so many of its words.
NOTABLE = 20
#: Words of benchmark text searched at once; a larger benchmark is searched in several passes.
PHRASE_WORDS = 2_000_000
#: Bytes that end a word: ASCII other than letters and digits.  Capital letters become small.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def folded_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class WordIndex:
    """FM-index of a sequence of numbers; zeros are breaks that no search crosses."""

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        order = self._suffix_order(symbols)
        last = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.bits = max(int(symbols.max()).bit_length(), 1)
        # Wavelet matrix: per bit, how many ones come before each row, and rows with a one sorted behind the others.
        self.ones, rows = [], last
        for bit in range(self.bits - 1, -1, -1):
            high = (rows >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(high, dtype=np.int32)]).astype(np.int32))
            rows = np.concatenate([rows[high == 0], rows[high == 1]])
        self.last = last
        self.sampled = (order % self.SAMPLE == 0) | (last == 0)
        self.places = order[self.sampled]
        self.sampled_before = np.cumsum(self.sampled) - 1

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the compared length; each break sorts by its place, so a comparison ends there."""
        smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        rank = smaller[symbols]
        breaks = np.flatnonzero(symbols == 0)
        rank[breaks] = np.arange(len(breaks))
        order, step = np.argsort(rank), 1
        tied = np.arange(len(order))
        while True:
            # Only suffixes still equal to a neighbour are sorted again, by what follows the part compared so far.
            group = rank[order[tied]]
            same = group[1:] == group[:-1]
            tied = tied[np.append(same, False) | np.insert(same, 0, False)]
            if len(tied) == 0:
                return order
            items = order[tied]
            key = rank[items] * len(order) + rank[items + step]
            by_key = np.argsort(key)
            items, key = items[by_key], key[by_key]
            order[tied] = items
            # A rank is the row at which its group starts.
            new_group = np.insert(key[1:] != key[:-1], 0, True)
            rank[items] = tied[np.flatnonzero(new_group)[np.cumsum(new_group) - 1]]
            step *= 2

    def count_before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the given row."""
        low, row = np.zeros_like(row), row.copy()
        for level, ones in enumerate(self.ones):
            high = (symbol >> (self.bits - 1 - level)) & 1 == 1
            zeros = len(self.last) - ones[-1]
            low = np.where(high, zeros + ones[low], low - ones[low])
            row = np.where(high, zeros + ones[row], row - ones[row])
        return row - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase (one per line, all of one length)."""
        first, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        end[(phrases >= len(self.smaller) - 1).any(axis=1)] = 0  # holds a number that this sequence lacks
        for symbol in phrases.T[::-1]:
            alive = np.flatnonzero(first < end)
            symbol = symbol[alive]
            first[alive] = self.smaller[symbol] + self.count_before(symbol, first[alive])
            end[alive] = self.smaller[symbol] + self.count_before(symbol, end[alive])
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the sequence of the given rows: step back through the transform to a sampled row."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_rows := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[open_rows]]
            rows[open_rows] = self.smaller[symbol] + self.count_before(symbol, rows[open_rows])
            steps[open_rows] += 1
        return self.places[self.sampled_before[rows]] + steps


def number_phrases(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> tuple[dict, dict]:
    """Numbers of the benchmark's words, and per window length the windows as numbers with the items that hold each."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in folded_words(text)]
        for at in range(max(len(words) - window, 0) + 1 if words else 0):
            owners.setdefault(tuple(words[at : at + window]), set()).update([] if item is None else [item])
    by_length = {}
    for length in sorted({len(p) for p in owners}):
        chosen = [p for p in owners if len(p) == length]
        by_length[length] = (np.array(chosen, np.int64), [sorted(owners[p]) for p in chosen])
    return numbers, by_length


def _runs(symbols: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of known words of at least the given length, each closed by one break, and their places."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols > 0, [0]])))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= shortest
    change = np.zeros(len(symbols) + 2, np.int64)
    change[starts[long_enough]] += 1
    change[ends[long_enough] + 1] -= 1
    places = np.flatnonzero(np.cumsum(change)[:-1])
    return np.append(symbols, 0)[places], places


def find_phrases(texts: list[str | None], phrases: tuple[dict, dict]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """Per text: its word count, merged word spans (end exclusive) covered by phrases, and the items found."""
    numbers, by_length = phrases
    number = numbers.get
    parts, sizes = [], []
    for text in texts:
        words = folded_words(text)
        sizes.append(len(words))
        parts.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        parts.append(np.zeros(1, np.int64))
    starts = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) + 1)])
    symbols = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    covered = np.zeros(len(symbols) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    sequence, places = _runs(symbols, min(by_length, default=1))
    index = WordIndex(sequence) if len(sequence) else None
    for length, (lines, owners) in by_length.items() if index else ():
        first, end = index.search(lines)
        counts = end - first
        rows = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = places[index.locate(rows)]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + length, -1)
        found = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, np.repeat(np.arange(len(lines)), counts)]), axis=1)
        for text, line in found.T:
            items[text].update(owners[line])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]])))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for start, end in edges.reshape(-1, 2):
        text = np.searchsorted(starts, start, "right") - 1
        spans[text].append((int(start - starts[text]), int(end - starts[text])))
    return [(sizes[i], spans[i], sorted(items[i])) for i in range(len(texts))]


def _merge(old: list[tuple[int, int]], new: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted([*map(tuple, old), *new]):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _shards(texts: pd.Series, shard_words: int) -> np.ndarray:
    """Shard of every text; one is closed when its texts may hold the wanted number of words, of about six characters."""
    sizes = np.array([len(t) if isinstance(t, str) else 0 for t in texts], np.int64)
    return np.cumsum(sizes) // (6 * shard_words)


def _search(phrases, shard_words: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shard = _shards(batch["text"], shard_words)
            for number in np.unique(shard):
                rows = batch[shard == number].copy()
                found = find_phrases([t if isinstance(t, str) else None for t in rows["text"]], phrases.value)
                rows["n_words"] = [f[0] for f in found]
                rows["spans"] = [
                    [{"start": a, "end": b} for a, b in _merge([(s["start"], s["end"]) for s in old], f[1])]
                    for old, f in zip(rows["spans"], found)
                ]
                rows["items"] = [sorted({*old, *f[2]}) for old, f in zip(rows["items"], found)]
                yield rows

    return search


def _phrase_parts(benchmark: DataFrame, window: int, phrase_words: int) -> list:
    """The benchmark's windows in broadcasts of bounded size."""
    items = saved(benchmark.select(F.col("item_id").cast("string").alias("item"), "text"), "benchmark-items")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(size // (6 * phrase_words)) + 1
    chosen = lambda part: items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(number_phrases([tuple(r) for r in chosen(part)], window)) for part in range(parts)]


def benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS, phrase_words: int = PHRASE_WORDS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_hit, spans, items``.

    ``spans`` are merged word spans that occurrences of benchmark windows cover, ``n_hit`` the words in them, ``items`` the
    ids of the benchmark items found, as text; an item without an id counts for the spans only.  An item shorter than the
    window is one window.  Null and empty texts on
    either side match nothing.  The benchmark is searched in parts of bounded size, so it need not fit in one task.
    """
    spans = "array<struct<start:int,end:int>>"
    rows = docs.select("doc_id", "text", F.lit(0).alias("n_words"), F.array().cast(spans).alias("spans"), F.array().cast("array<string>").alias("items"))
    for phrases in _phrase_parts(benchmark, window, phrase_words):
        rows = rows.mapInPandas(_search(phrases, shard_words), rows.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rows.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), "spans", "items")


def contaminated():
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (NOTABLE * F.col("n_hit") >= F.col("n_words"))


def _word_places(text: str) -> tuple[bytes, np.ndarray]:
    """A text's bytes and where each of its words begins and ends."""
    raw = text.encode("utf-8", "replace")
    letters = np.frombuffer(raw.translate(_FOLD), np.uint8) != 0x20
    return raw, np.flatnonzero(np.diff(np.concatenate([[0], letters, [0]]))).reshape(-1, 2)


def cut_phrases(texts: list[str | None], phrases: list[tuple[dict, dict]]) -> list[str | None]:
    """The texts without the phrases, and null for those that the phrases make up to a notable part.

    Words around a cut become neighbours, so texts with a cut are searched again until nothing is found.
    """
    texts, todo, first = list(texts), list(range(len(texts))), True
    while todo:
        found = [find_phrases([texts[i] for i in todo], part) for part in phrases]
        again = []
        for i, *hits in zip(todo, *found):
            spans = _merge([], [span for _, own, _ in hits for span in own])
            if not spans:
                continue
            if first and NOTABLE * sum(b - a for a, b in spans) >= hits[0][0]:
                texts[i] = None
                continue
            raw, places = _word_places(texts[i])
            edges = [0, *(int(edge) for a, b in spans for edge in (places[a, 0], places[b - 1, 1])), len(raw)]
            texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "replace")
            again.append(i)
        todo, first = again, False
    return texts


def _cutter(parts: list):
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = [part.value for part in parts]
        for batch in batches:
            texts, cut = [t if isinstance(t, str) else None for t in batch], []
            shards = _shards(batch, SHARD_WORDS)
            for number in np.unique(shards):
                cut += cut_phrases([texts[i] for i in np.flatnonzero(shards == number)], phrases)
            yield pd.DataFrame({"kept": [old is None or new is not None for old, new in zip(texts, cut)], "text": cut})

    return cut


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without benchmark passages; those that consist of them for a twentieth or more go as a whole.

    All columns stay; ``n_chars`` follows the new text if there is such a column.  Only the texts pass through Python, and
    nothing is joined, so rows without an id or with a repeated one are judged each by their own text.
    """
    find = F.pandas_udf(_cutter(_phrase_parts(benchmark, window, PHRASE_WORDS)), "kept boolean, text string").asNondeterministic()
    # One struct column keeps every other column apart from the result, whatever its name.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), find(docs["text"]).alias("cut")).where("cut.kept")
    changed = ~F.col("cut.text").eqNullSafe(F.col("document.text"))
    new = {"text": F.col("cut.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("cut.text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("document.n_chars"))
    return rows.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])
