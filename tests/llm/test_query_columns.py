"""Columns that the text queries derive from their operators, compared with plain Python.

All texts and credentials here are made up for the tests.
"""

import hashlib
import re
import zlib

import pytest

from gridlens.llm import benchmark_index, queries

WORDS = "river stone cloud market engine paper window garden silver winter summer bridge letter number forest island".split()
PASSAGE = " ".join(WORDS)
SHORT = "Only four words here"
TEXTS = {
    1: 'api-key: ABCDEF password = "hunter22xyz" TOKEN:abcdef apikey=x9 ' + "0123456789abcdef" * 2,
    2: "é漢 AKIA" + "Q7" * 8 + " AKIASHORT secret='AKIA" + "Z3" * 9 + "' # | <b> 100% & $5 *",
    3: f"intro {PASSAGE.upper()} outro",
    4: "word " * 400 + PASSAGE + ". " + SHORT,
    5: f"{SHORT}! and so on, {PASSAGE}",
    6: "", 7: None, 8: " ".join(reversed(WORDS)),
}
ITEMS = {10: PASSAGE, 9: SHORT, 2: " ".join(WORDS[2:15]), 3: "...", 4: None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, text, "en", "s", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_digests(spark, folder):
    patterns = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        "access": r"()(AKIA[A-Z0-9]+)", "hex": r"()([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    found = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    assert found.keys() == TEXTS.keys()
    for doc_id, text in TEXTS.items():
        spans = [(m.start(), place, kind, m.end()) for place, (kind, pattern) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "") if len(m[2]) >= least[kind]]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        row = found[doc_id]
        assert row.base_sha256 == digest(",".join(listed))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[2] == kind for s in spans) for kind in patterns]
        assert [s for s in row.spans.split(",") if s and not s.startswith("novel")] == listed
    assert found[1].n_assign == 2 and found[1].n_hex == 1 and found[2].n_access == 2


def test_benchmark_digests_and_contamination(spark, folder):
    items = {str(item): benchmark_index.folded_words(text) for item, text in ITEMS.items()}
    found = {r.doc_id: r for r in queries.benchmark_hits(spark, folder).collect()}
    assert found.keys() == TEXTS.keys()
    for doc_id, text in TEXTS.items():
        words, hit, inside = benchmark_index.folded_words(text), set(), set()
        for item, own in items.items():
            size = min(len(own), 13)
            for k in range(len(own) - size + 1 if own else 0):
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == own[k : k + size]:
                        hit.update(range(i, i + size))
                        inside.add(item)
        expected = (len(words), len(hit), len(inside), digest(",".join(sorted(inside))), bool(hit) and 20 * len(hit) >= len(words))
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == expected
    assert found[3].contaminated and not found[4].contaminated and found[4].n_hit == 20 and found[5].n_items == 3


def test_symbols_and_quality_verdict(spark, folder):
    for row in queries.quality_rules(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_held_out_folds_follow_the_checksum_of_the_id(spark, folder):
    found = {r.doc_id: r for r in queries.languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in TEXTS}
    assert found[6].lang_pred == found[7].lang_pred == "und" and found[8].lang_pred == "en"
