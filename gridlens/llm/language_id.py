"""Language identification with interpolated Kneser-Ney character models.

Character 4-grams are counted per language over all training texts.  The lower orders count in how many different
characters' company a shorter gram occurs, as Kneser-Ney smoothing asks.  The finished model holds, per order, a sorted
array of gram hashes and the interpolated log-probability of each gram in every language.  A text goes to the language
with the lowest cross-entropy per character; the confidence and the limit for rejecting a text are calibrated
on all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import saved

ORDER = 4
DISCOUNT = 0.75
#: Grams that the languages of one model may have together; beyond it, texts are scored by several models in turn.
MAX_GRAMS = 3_000_000
CHUNK_CHARS = 1_000_000
#: Sharpnesses to choose from when scores are calibrated.
SHARPNESSES = 2.0 ** np.arange(-2, 9)
#: Entropy limits are exact to one part in so many of a nat.
ENTROPY_STEPS = 10_000
UNKNOWN = "und"
_SPACE = 32


class Level(NamedTuple):
    """Grams of one length: sorted hashes with log-probabilities, and contexts with the weight left to shorter grams."""

    grams: np.ndarray
    log_probs: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


_letter_table: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter, worked out once per task."""
    if not _letter_table:
        _letter_table.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letter_table[0]


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, anything but letters as single spaces, and where each text ends.

    Every text starts with spaces for the context of its first letters, so no gram reaches into the text before.
    """
    pieces, ends, total = [], [], 0
    for text in texts:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        codes = np.where(_letters()[codes], codes, _SPACE)
        codes = codes[(codes != _SPACE) | (np.append(_SPACE, codes[:-1]) != _SPACE)]
        pieces.append(np.concatenate([np.full(ORDER - 1, _SPACE), codes]))
        total += len(pieces[-1])
        ends.append(total)
    return (np.concatenate(pieces) if pieces else np.zeros(0, np.int64)), np.array(ends, np.int64)


def _hashes(codes: np.ndarray, length: int, ends: np.ndarray | None = None) -> np.ndarray:
    """Hash of the gram that ends at each of the places ``ends``; by default at every place from ``length - 1`` on."""
    out = np.full(len(codes) - length + 1 if ends is None else len(ends), length, np.uint64)
    for i in range(length):
        out ^= (codes[i : i + len(out)] if ends is None else codes[ends - (length - 1 - i)]).view(np.uint64)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _chunks(texts: list[str], limit: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``limit`` characters."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            texts = rows["text"].tolist()
            for start, end in _chunks(texts, CHUNK_CHARS):
                codes, ends = _characters(texts[start:end])
                places = np.ones(len(codes), bool)
                places[np.concatenate([[0], ends[:-1]])[:, None] + np.arange(ORDER - 1)] = False
                places = np.flatnonzero(places) - ORDER + 1
                hashes = _hashes(codes, ORDER)[places]
                distinct, counts = np.unique(hashes, return_counts=True)
                if not len(distinct):
                    continue
                example = np.zeros(len(distinct), np.int64)
                example[_find(distinct, _first_places(distinct), hashes)[0]] = places
                grams = codes[example[:, None] + np.arange(ORDER)].astype("<u4").tobytes().decode("utf-32-le")
                yield pd.DataFrame({"lang": lang, "gram": [grams[i : i + ORDER] for i in range(0, len(grams), ORDER)], "n": counts})


def gram_counts(training: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all training texts with a language."""
    rows = training.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInPandas(_count_grams, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return saved(counts, "gram-counts")


def language_groups(counts: DataFrame, max_grams: int = MAX_GRAMS) -> list[list[str]]:
    """Languages in order, cut into groups of at most ``max_grams`` grams; a language above that is a group of its own."""
    groups: list[list[str]] = []
    size = 0
    for lang, n in sorted(map(tuple, counts.groupBy("lang").count().collect())):
        if not groups or size + n > max_grams:
            groups.append([])
            size = 0
        groups[-1].append(lang)
        size += n
    return groups


def train(counts: DataFrame, languages: list[str]) -> list[Level]:
    """Model levels from single characters up to 4-grams; a language's scores do not depend on the others in the model."""
    table = counts.where(F.col("lang").isin(languages)).orderBy("lang", "gram").toPandas()
    table["lang"] = np.searchsorted(languages, table["lang"])
    by_order = {ORDER: table}
    for length in range(ORDER - 1, 0, -1):
        longer = by_order[length + 1]
        shorter = pd.DataFrame({"lang": longer["lang"], "gram": longer["gram"].str[1:], "n": 1})
        by_order[length] = shorter.groupby(["lang", "gram"], as_index=False).sum()
    levels: list[Level] = []
    for length in range(1, ORDER + 1):
        rows = by_order[length]
        codes = np.frombuffer("".join(rows["gram"]).encode("utf-32-le"), np.uint32).astype(np.int64)
        grams, at = np.unique(_hashes(codes, length)[::length], return_inverse=True)
        counts = np.zeros((len(grams), len(languages)))
        counts[at, rows["lang"]] = rows["n"]
        codes = codes.reshape(-1, length)
        prefixes = _hashes(codes[:, : length - 1].ravel(), length - 1)[:: length - 1] if length > 1 else np.zeros(len(codes), np.uint64)
        contexts, context_of_row = np.unique(prefixes, return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, (context_of_row, rows["lang"]), rows["n"])
        np.add.at(kinds, (context_of_row, rows["lang"]), 1)
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        context = np.zeros(len(grams), np.int64)
        context[at] = context_of_row
        if length == 1:
            shorter_probs = np.full_like(counts, 1 / 0x10000)
        else:
            suffix = np.zeros(len(grams), np.uint64)
            suffix[at] = _hashes(codes[:, 1:].ravel(), length - 1)[:: length - 1]
            shorter_probs = np.exp(levels[-1].log_probs[np.searchsorted(levels[-1].grams, suffix)])
        probs = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[context], 1) + rest[context] * shorter_probs
        levels.append(Level(grams, np.log(probs).astype(np.float32), contexts, np.log(rest).astype(np.float32)))
    return levels


def _first_places(hashes: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Where the hashes with each leading bit pattern start in a sorted array, and the shift that leaves those bits."""
    bits = max(len(hashes).bit_length() + 1, 8)
    shift = np.uint64(64 - bits)
    return np.minimum(np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << shift), len(hashes) - 1), shift


def _find(hashes: np.ndarray, places: tuple[np.ndarray, np.uint64], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted hashes in a sorted array, and which of them it holds."""
    first, shift = places
    at = first[wanted >> shift]
    found = hashes[at]
    behind = np.flatnonzero((found < wanted) & (at < len(hashes) - 1))
    while len(behind):
        at[behind] += 1
        found[behind] = hashes[at[behind]]
        behind = behind[(found[behind] < wanted[behind]) & (at[behind] < len(hashes) - 1)]
    return at, found == wanted


def cross_entropies(texts: list[str], levels: list[Level], places: list) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character of each text (rows) in each language (columns), and the letters of each text."""
    codes, ends = _characters(texts)
    n_languages = levels[0].log_probs.shape[1]
    starts = np.concatenate([[0], ends[:-1]])
    unscored = np.zeros(len(codes), bool)
    unscored[starts[:, None] + np.arange(ORDER - 1)] = True
    longest = levels[-1]
    at, known = _find(longest.grams, places[-1][0], _hashes(codes, ORDER))
    scores = np.concatenate([np.zeros((ORDER - 1, n_languages), np.float32), longest.log_probs.take(at, axis=0)])
    unknown = np.concatenate([np.ones(ORDER - 1, bool), ~known])
    scores[unknown | unscored] = 0
    open_places = np.flatnonzero(unknown & ~unscored)
    for length in range(ORDER, 1, -1):
        at, known = _find(levels[length - 1].contexts, places[length - 1][1], _hashes(codes, length - 1, open_places))
        scores[open_places[known]] += levels[length - 1].log_rest[at[known]]
        shorter = levels[length - 2]
        at, known = _find(shorter.grams, places[length - 2][0], _hashes(codes, length - 1, open_places))
        scores[open_places[known]] += shorter.log_probs[at[known]]
        open_places = open_places[~known]
    scores[open_places] += levels[0].log_rest[0] - np.log(0x10000)
    letters = np.add.reduceat((codes != _SPACE).astype(np.int64), starts)
    return -np.add.reduceat(scores, starts, axis=0, dtype=np.float64) / np.maximum(ends - starts - ORDER + 1, 1)[:, None], letters


def _entropies(model, last: bool):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = [Level(*level) for level in model.value]
        places = [(_first_places(level.grams), _first_places(level.contexts)) for level in levels]
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, end in _chunks(texts, CHUNK_CHARS):
                entropies, letters = cross_entropies(texts[start:end], levels, places)
                rows = batch.iloc[start:end]
                if "entropies" in rows:
                    entropies = [np.concatenate(both) for both in zip(rows["entropies"], entropies)]
                rows = rows.drop(columns="text") if last else rows
                yield rows.assign(entropies=list(entropies), letters=letters)

    return score


def _scored(rows: DataFrame, models: list) -> DataFrame:
    """``rows`` with ``entropies`` in all languages and ``letters`` in place of ``text``.

    Each model has a pass of its own, saved before the next, so that a task holds one model at a time.
    """
    added = [F.array().cast("array<double>").alias("entropies"), F.lit(0).cast("long").alias("letters")]
    others = [c for c in rows.columns if c != "text"]
    for model in models[:-1]:
        rows = saved(rows.mapInPandas(_entropies(model, False), rows.select(*others, "text", *added).schema), "language-scores")
    return rows.mapInPandas(_entropies(models[-1], True), rows.select(*others, *added).schema)


def identify(docs: DataFrame, training: DataFrame, max_grams: int = MAX_GRAMS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, lang_pred, score, cross_entropy, accepted``.

    ``lang_pred`` is the language with the lowest cross-entropy, or ``und`` for a text without letters (or null) and where
    nothing was learned; ``score`` is its calibrated probability.  ``accepted`` is false where the cross-entropy lies
    above what texts of that language reach, as for noise and languages not learned.
    """
    counts = gram_counts(training)
    groups = language_groups(counts, max_grams)
    languages = [lang for group in groups for lang in group]
    if not languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    models = [docs.sparkSession.sparkContext.broadcast([tuple(level) for level in train(counts, group)]) for group in groups]
    known = training.where(F.col("lang").isin(languages) & F.col("text").isNotNull()).select("lang", "text")
    sharpness, limits = _calibrate(_scored(known, models), languages)
    scored = _scored(docs.select("doc_id", "text"), models)
    least = F.array_min("entropies")
    best = F.array_position("entropies", least).cast("int")
    others = F.aggregate("entropies", F.lit(0.0), lambda total, e: total + F.exp((F.array_min("entropies") - e) * sharpness))
    has_letters = F.col("letters") > 0
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), best)
    return scored.select(
        "doc_id",
        F.when(has_letters, pick(languages)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(has_letters, 1 / others).otherwise(0.0).alias("score"),
        F.when(has_letters, least).alias("cross_entropy"),
        (has_letters & (least <= pick(limits))).alias("accepted"),
    )


def _fits(languages: list[str]):
    """Per batch of scored texts: how badly each sharpness fits, and how many texts of a language have which own entropy."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            entropies, truth = np.stack(batch["entropies"].to_numpy()), np.searchsorted(languages, batch["lang"])
            own = entropies[np.arange(len(truth)), truth]
            misfits = [np.log(np.exp((own[:, None] - entropies) * c).sum(axis=1)).sum() for c in SHARPNESSES]
            yield pd.DataFrame({"kind": "misfit", "lang": "", "place": np.arange(len(misfits)), "amount": misfits})
            counts = pd.DataFrame({"lang": batch["lang"], "place": np.ceil(own * ENTROPY_STEPS).astype(np.int64)}).value_counts().reset_index(name="amount")
            yield counts.assign(kind="entropy", amount=counts["amount"].astype(float))[["kind", "lang", "place", "amount"]]

    return fit


def _calibrate(scored: DataFrame, languages: list[str]) -> tuple[float, list[float]]:
    """Sharpness under which the languages' probabilities fit all texts best, and each language's entropy limit.

    Only sums and counts per step of entropy reach the driver, however many texts there are.
    """
    found = scored.select("lang", "entropies").mapInPandas(_fits(languages), "kind string, lang string, place long, amount double")
    totals = found.groupBy("kind", "lang", "place").agg(F.sum("amount").alias("amount")).toPandas().sort_values("place")
    misfits = totals[totals["kind"] == "misfit"]["amount"].to_numpy()
    limits = []
    for lang in languages:
        steps = totals[(totals["kind"] == "entropy") & (totals["lang"] == lang)]
        reached = steps["amount"].cumsum().to_numpy()
        limits.append(float(steps["place"].iloc[np.searchsorted(reached, 0.999 * reached[-1])] / ENTROPY_STEPS * 1.1) if len(steps) else float("inf"))
    return float(SHARPNESSES[int(np.argmin(misfits))]), limits


def in_fold(parts: int, part: int) -> Column:
    """Whether the checksum of ``doc_id``, written as text, leaves this remainder."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part
