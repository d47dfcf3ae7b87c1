"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon is learned from labelled texts: words and word stems that many toxic texts hold, after many different words, and
that other texts hardly hold.  Every text is then described by lexicon densities, lexicon words near the second person, capitals,
punctuation and obfuscated spellings.  Boosted trees score these features, and isotonic regression on labelled texts that
the trees did not see turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import saved, smallest_hashes

#: Labelled texts of either class used for training.
TRAINING_TEXTS = 6000
LEXICON_WORDS = 400
#: Words that address the reader, in the languages at hand.
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi vous votre vos du dich dir dein deine ihr euch usted ustedes tus vosotros".split())
NEAR = 4
#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oleastasi")
#: Letters of a word's beginning that stand for all its forms.
STEM = 4
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*._-]+[^\W\d_]+)+")
FEATURES = 11


def _stem(word: str) -> str:
    return word[:STEM] + "-"


def _learned_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of both kinds that hold each word or stem, and for toxic texts also each with the word before it."""
    for batch in batches:
        held = {0: Counter(), 1: Counter()}
        followed: set[tuple[str, str]] = set()
        for text, label in zip(batch["text"], batch["toxic"]):
            words = _WORD.findall((text or "").lower())
            held[label].update({*words, *map(_stem, words)})
            if label:
                followed.update(zip(words, ["", *words]))
                followed.update(zip(map(_stem, words), ["", *words]))
        rows = [(w, None, held[1][w], held[0][w]) for w in held[0] | held[1]] + [(w, before, 0, 0) for w, before in followed]
        yield pd.DataFrame(rows, columns=["word", "before", "toxic", "other"])


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_WORDS) -> list[str]:
    """Up to ``size`` words and stems (with a hyphen) typical of toxic texts.

    They are at least 20 times as common in toxic texts.  Copies of one toxic text would lift all its words, so a word must
    also follow five different words.
    """
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    rows = labelled.select("text", "toxic").mapInPandas(_learned_words, "word string, before string, toxic long, other long")
    rows = rows.groupBy("word", "before").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    words = rows.groupBy("word").agg(F.count("before").alias("spread"), F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rate = (F.col("toxic") / max(totals.get(1, 0), 1)) / ((F.col("other") + 1) / max(totals.get(0, 0), 1))
    words = words.where("spread >= 5").where(rate >= 20)
    return [r["word"] for r in words.orderBy(F.desc("toxic"), "word").limit(size).collect()]


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Dense features of one text; all zero for a null or empty one."""
    text = text or ""
    words = _WORD.findall(text.lower())
    if not words:
        return [0.0] * FEATURES
    hits = [i for i, word in enumerate(words) if word in lexicon or word[:STEM] + "-" in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]) for i in hits)
    disguised = _DISGUISED.findall(text)
    unmasked = sum(re.sub(r"[*._-]", "", w.lower().translate(DISGUISES)) in lexicon for w in disguised)
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    per = 100 / len(words)
    return [
        len(hits) * per, float(np.log1p(len(hits))), float(len({words[i] for i in hits})), near * per, float(np.log1p(near)),
        capitals / len(text), text.count("!") * per, text.count("?") * per,
        len(disguised) * per, unmasked * per, float(np.log1p(unmasked)),
    ]


def _featurize(lexicon: frozenset[str]):
    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(features=[text_features(t, lexicon) for t in batch["text"]])

    return featurize


def _with_features(rows: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    schema = rows.drop("text").withColumn("features", F.array().cast("array<double>")).schema
    return rows.mapInPandas(_featurize(lexicon), schema).withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS, threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) of documents to learn from; up to ``training_texts`` different texts of
    each class, chosen by a hash, are used.  They are chosen on ids and hashes alone, and only their texts are moved.
    Null and empty texts are scored like a text without any sign of toxicity.  Without labels of both classes every score is 0.
    """
    order = F.xxhash64(F.coalesce("text", F.lit("")))
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marked = saved(docs.select("doc_id", order.alias("order")).join(labels, "doc_id"), "labelled-hashes")
    parts = [marked.where(F.col("toxic") == label) for label in (0, 1)]
    chosen = [part.join(smallest_hashes(part, training_texts), "order", "left_semi").groupBy("order", "toxic").agg(F.min("doc_id").alias("_id")) for part in parts]
    chosen = F.broadcast(saved(chosen[0].union(chosen[1]).select("_id", "toxic").distinct(), "training-ids"))
    training = docs.join(chosen, docs["doc_id"] == chosen["_id"]).select(F.coalesce(docs["text"], F.lit("")).alias("text"), chosen["toxic"])
    # Equal texts fall on the same side of the split between trees and calibration.
    training = saved(training.withColumn("held", F.pmod(order, F.lit(3)) == 0), "toxicity-training")
    trees_rows = training.where(~F.col("held"))
    lexicon = frozenset(learn_lexicon(trees_rows))
    scored = docs.select("doc_id", "text")
    if min(trees_rows.agg(F.expr("count_if(toxic = 1)"), F.expr("count_if(toxic = 0)")).first()) == 0:
        return scored.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    features = saved(_with_features(training, lexicon), "toxicity-features")
    trees = GBTClassifier(labelCol="toxic", maxIter=16, maxDepth=4, stepSize=0.2, seed=5)
    trees = trees.fit(features.where(~F.col("held")))
    chance = vector_to_array("probability")[1]
    held = trees.transform(features.where("held")).select(chance.alias("raw"), F.col("toxic").cast("double").alias("toxic"))
    out = trees.transform(_with_features(scored, lexicon)).select("doc_id", chance.alias("raw"))
    if held.where("toxic = 1").isEmpty():
        out = out.withColumn("score", F.col("raw"))
    else:
        # Isotonic steps are flat; a hundredth of the raw score keeps the trees' order inside a step.
        steps = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="step").fit(held)
        out = steps.transform(out).withColumn("score", 0.99 * F.col("step") + 0.01 * F.col("raw"))
    return out.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
