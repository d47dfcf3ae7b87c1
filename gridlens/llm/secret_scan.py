"""Secret scan: fixed patterns plus compression novelty.

Fixed patterns find assignments of credentials, access keys and long hexadecimal strings.  Beside them, every mixed string
in the reach of a sensitive word is a candidate.  Its novelty is the number of bytes that it adds to the compressed text
around it, with a dictionary of common identifiers loaded first: names, placeholders and repeated values cost little,
random strings cost nearly their whole length and are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import saved

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
#: Whole matches are taken first and short ones dropped after, so a short match still uses up its text.
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"(?ai:secret|token|passw|passphrase|credential|private|bearer|auth|signature|api.?key|access.?key)")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
IDENTIFIER = re.compile(r"[A-Za-z_]{4,}")
REACH, AROUND = 80, 200
DICTIONARY_WORDS = 4000
NOVELTY = 0.7


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns as kind, start and end in code points."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Mixed strings within reach after a sensitive word, outside the given spans; one pass over the text."""
    words = [m.end() for m in SENSITIVE.finditer(text)]
    taken = sorted((start, end) for _, start, end in taken)
    upto = list(accumulate((end for _, end in taken), max))
    found = []
    for m in CANDIDATE.finditer(text) if words else ():
        word = bisect_right(words, m.start()) - 1
        # Of the spans that begin before the string ends, the one that reaches furthest.
        span = bisect_left(taken, (m.end(),)) - 1
        if word >= 0 and m.start() <= words[word] + REACH and (span < 0 or upto[span] <= m.start()):
            found.append(m.span())
    return found


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans, strings = [], []
        for text in batch["text"]:
            text = text or ""
            found = pattern_spans(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            around = lambda a, b: text[max(a - AROUND, 0) : a] + "\n" + text[b : b + AROUND]
            strings.append([{"start": a, "end": b, "context": around(a, b), "string": text[a:b]} for a, b in candidates(text, found)])
        yield batch[["doc_id"]].assign(spans=spans, strings=strings)


def _identifiers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter()
        for context in batch["context"]:
            counts.update(set(IDENTIFIER.findall(context)))
        yield pd.DataFrame(list(counts.items()), columns=["word", "n"])


def novelty(string: str, context: str, compressor: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that the string adds to its context, per byte of the string."""
    before, added = context.encode("utf-8", "replace"), string.encode()
    return (len(compressor.compress(before + added)) - len(compressor.compress(before))) / len(added)


def _report(dictionary: bytes, least: float):
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=6, dict_data=loaded)
        for batch in batches:
            spans = []
            for fixed, strings in zip(batch["spans"], batch["strings"]):
                new = [("novel", s["start"], s["end"]) for s in strings if novelty(s["string"], s["context"], compressor) >= least]
                every = [(s["kind"], s["start"], s["end"]) for s in fixed] + new
                every.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in every])
            yield batch[["doc_id"]].assign(spans=spans)

    return report


def find_secrets(docs: DataFrame, least_novelty: float = NOVELTY, dictionary_words: int = DICTIONARY_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, spans`` with kind, start and end (code points, end exclusive), in order.

    The dictionary holds the ``dictionary_words`` words that stand most often around candidates, over all documents.  Null
    and empty texts have no spans.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    strings = "array<struct<start:int,end:int,context:string,string:string>>"
    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id", F.array().cast(span).alias("spans"), F.array().cast(strings).alias("strings")).schema
    found = saved(rows.mapInPandas(_scan, schema), "secret-candidates")
    contexts = found.select(F.explode("strings.context").alias("context")).distinct()
    words = contexts.mapInPandas(_identifiers, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = [r["word"] for r in words.where("n > 1").orderBy(F.desc("n"), "word").limit(dictionary_words).collect()]
    # The compressor reaches the end of the dictionary most cheaply, so the commonest words come last.
    dictionary = " ".join(reversed(common)).encode()
    return found.mapInPandas(_report(dictionary, least_novelty), found.select("doc_id", "spans").schema)
