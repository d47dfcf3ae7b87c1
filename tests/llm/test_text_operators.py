"""Small documents that the tests build, run through every text operator and compared with plain Python.

All texts, credentials and chat turns here are made up for the tests.
"""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlens.llm import (
    benchmark_index, conversations, curve_shards, language_id, line_frequency, mixing, secret_scan, sketch_dedup, toxicity,
)

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, size string, root int, _key int, "
    "_cut int, _copies int, host string, kept boolean, document string, frequent int, place int, shard_plan int, row int"
)
WORDS = "river stone cloud market engine paper window garden silver winter summer bridge letter number forest island".split()


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    full = [(i, t, lang, source, len(t or ""), "x", 0, 0, 1, 2, "h", False, "d", 3, 4, 5, 6) for i, t, lang, source in rows]
    return spark.createDataFrame(full, COLUMNS)


@pytest.fixture(scope="module")
def docs(spark):
    long_text = "\n".join(sentence(i, 40) for i in range(300))
    rows = [(i, sentence(i, 80) + "\nshared footer line", "en", f"s{i % 3}") for i in range(60)]
    rows += [(100, None, None, None), (101, "", "en", ""), (102, long_text, "en", "s0"), (103, long_text, None, "s1")]
    rows += [(104, " \n\t ", "en", "s1"), (105, "a b c " * 40, "en", "s2"), (105, "a b c " * 40, "en", "s2"), (106, "é ñ 漢字", "xx", "s2")]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, sentence(7, 80)[:300]), (2, "two words"), (3, None), (4, "...")]
    return spark.createDataFrame(items, "item_id long, text string")


def repeat_words(words):
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_quality_measures_equal_a_plain_count(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in line_frequency.quality_report(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]])
        lines = [line for line in texts[row["doc_id"]].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeat_words(words))
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == expected


def test_frequent_lines_go_but_copies_of_a_document_stay(spark):
    footer = "all contents of this page belong to the people who wrote it"
    rows = [(i, sentence(i, 60) + "\n" + footer, "en", "host") for i in range(40)]
    rows += [(100 + i, "\n".join([footer] * 9) + "\n" + sentence(500 + i, 4), "en", "host") for i in range(3)]
    rows += [(200 + i, sentence(999, 70), "en", "host") for i in range(40)]
    cleaned = {r["doc_id"]: r["text"] for r in line_frequency.clean_documents(documents(spark, rows)).collect()}
    assert set(cleaned) == {*range(40), *range(200, 240)}
    assert not any(footer in text for text in cleaned.values())


def test_pages_with_a_long_menu_count_one_by_one_and_edited_copies_once(spark):
    menu = [sentence(5000 + i, 15) for i in range(10)]
    rows = [(i, "\n".join([*menu, sentence(i, 30)]), "en", "host") for i in range(60)]
    article = [sentence(6000 + i, 15) for i in range(10)]
    for i in range(60):
        copy = [line.split() for line in article]
        copy[i % 10][7] = f"edit{chr(97 + i % 26)}{chr(97 + i // 26)}"  # made up for the test
        rows.append((100 + i, "\n".join(map(" ".join, copy)), "en", "host"))
    rows.append((200, "\n".join(article), "en", "host"))
    kept = {r["doc_id"]: r["text"] for r in line_frequency.clean_documents(documents(spark, rows)).collect()}
    assert kept == {i: text for i, text, *_ in rows if i >= 100}


def test_pages_made_of_shared_lines_alone_are_rejected(spark):
    shared = [sentence(7000 + i, 12) for i in range(12)]
    pages = {tuple(sorted(random.Random(i).sample(range(12), 8))) for i in range(160)}
    rows = [(i, "\n".join(shared[k] for k in page), "en", "host") for i, page in enumerate(sorted(pages)[:100])]
    held = Counter(line for _, text, *_ in rows for line in text.split("\n"))
    assert len(rows) == 100 and min(held.values()) > line_frequency.LINE_DOCUMENTS
    report = line_frequency.quality_report(documents(spark, rows)).collect()
    assert all(len(r["frequent"]) == 8 and not r["kept"] and not r["base_failed"] for r in report)


def test_rows_that_share_an_id_are_judged_each(spark):
    rows = [(1, sentence(1, 80), "en", "a"), (1, "short", "en", "a"), (None, sentence(2, 80), "en", None), (None, "short", "en", None)]
    docs = documents(spark, rows)
    assert {r["text"] for r in line_frequency.clean_documents(docs).collect()} == {rows[0][1], rows[2][1]}
    assert sketch_dedup.deduplicated(docs.where("doc_id is null")).count() == 2
    cleaned = benchmark_index.decontaminated(docs, spark.createDataFrame([(1, "short")], "item_id long, text string"))
    assert {r["text"] for r in cleaned.collect()} == {rows[0][1], rows[2][1]}


def test_long_lines_go_from_large_hosts_too(spark):
    notice, short = "all contents of this page belong to the people who wrote it", "read more"
    rows = [(i, sentence(i, 60) + (f"\n{notice}\n{short}" if i < 25 else ""), "en", "host") for i in range(600)]
    cleaned = {r["doc_id"]: r["text"] for r in line_frequency.clean_documents(documents(spark, rows)).collect()}
    assert cleaned == {i: text.replace(f"\n{notice}", "") for i, text, *_ in rows}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, sentence(i, 50 + i % 90), "en", ["a", "b", "c", None][min(i % 7, 3)]) for i in range(700)]
    mix = mixing.mix_documents(documents(spark, rows)).collect()
    total = sum(r["size"] for r in mix)
    targets = {r["source"]: r["target"] for r in mix}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        taken = sum(r["taken"] for r in mix if r["source"] == source)
        assert abs(taken - target) <= mixing.BLOCK_TOKENS
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in mix)


def test_every_shard_gets_its_quota_of_every_source(spark):
    rows = [(i, sentence(i, 30 + i % 200), "en", "abcd"[min(i % 9, 3)]) for i in range(900)] + [(2000, "word " * 300, "en", "e")]
    docs = documents(spark, rows)
    mix = mixing.mix_documents(docs, weights=(1.0, 9.0, 1.0, 1.0, 0.01))
    found = Counter()
    for r in mix.collect():
        assert r["taken"] == sum(p["words"] for p in r["parts"] or [])
        found.update({(r["source"], p["shard"]): p["words"] for p in r["parts"] or []})
    targets = mix.select("source", "target", "source_size").distinct()
    capped = {r["source"] for r in targets.collect() if r["target"] == 3 * r["source_size"]}
    quotas = {(r["source"], r["shard"]): r["blocks"] * mixing.BLOCK_TOKENS for r in mixing.shard_quotas(targets, 16).collect()}
    assert "b" in capped and all(found["b", shard] for shard in range(16))
    for key, quota in quotas.items():  # a source taken as often as allowed may end within its last block
        assert found[key] == quota or (key[0] in capped and key[1] == 15 and quota - mixing.BLOCK_TOKENS < found[key] < quota)


@pytest.mark.parametrize("seed", range(4))
def test_documents_that_fit_replace_a_long_one_cut_by_the_quota(spark, seed):
    rows = [(i, "word " * (10_000 if i == 0 else 100), "en", "a") for i in range(101)]
    rows += [(1000 + i, "word " * 100, "en", "b") for i in range(200)]
    docs = documents(spark, rows)
    quotas = {r["source"]: r["quota"] for r in mixing.mix_documents(docs, weights=(1.0, 4.0), seed=seed).groupBy("source").agg(F.sum("taken").alias("quota")).collect()}
    mixed = Counter()
    for row in mixing.mixed_documents(docs, weights=(1.0, 4.0), seed=seed).collect():
        mixed[row["source"]] += len(row["text"].split())
    if any(abs(mixed[s] - quotas[s]) > 100 for s in quotas):  # only a long document kept whole may exceed the quota
        assert quotas["a"] < mixed["a"] <= quotas["a"] + 5000


def test_long_documents_of_falling_sizes_are_left_out_one_by_one(spark):
    sizes = [100_000, 30_000, 9_000, 2_700, 800] * 2 + [40] * 3000  # enough short ones for any gap
    rows = [(i, "word " * size, "en", "a") for i, size in enumerate(sizes)] + [(5000 + i, "word " * 1000, "en", "b") for i in range(2000)]
    docs, passes = documents(spark, rows), 0
    for seed in range(6):
        mix = mixing.mix_documents(docs, weights=(1.0, 60.0), seed=seed).where("source = 'a'").agg(F.sum("taken"), F.max("size")).first()
        words = sum(len(r["text"].split()) for r in mixing.mixed_documents(docs, weights=(1.0, 60.0), seed=seed).where("source = 'a'").collect())
        # A document of which half fits is kept whole; otherwise what is open is filled up to half a block.
        assert mix[0] - mixing.BLOCK_TOKENS < words <= 2 * mix[0]
        passes += words < mix[0] + 40
    assert passes


def test_shard_quotas_equal_awards_by_highest_quotient(spark):
    targets = {"a": 5300.0, "b": 2100.0, "c": 900.0}
    table = spark.createDataFrame(list(targets.items()), "source string, target double")
    quotas = Counter()
    for r in mixing.shard_quotas(table, 4, 100).collect():
        quotas[r["source"]] += r["blocks"]
    awarded = Counter()
    for _ in range(sum(quotas.values())):
        awarded[max(targets, key=lambda s: targets[s] / (2 * awarded[s] + 1))] += 1
    assert quotas == awarded


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (4, 2), (2, 1)])
def test_hilbert_curve_visits_neighbours(spark, axes, bits):
    side = 1 << bits
    names = [f"a{i}" for i in range(axes)]
    cells = spark.range(side**axes).select(*[(F.floor(F.col("id") / side**i) % side).cast("int").alias(n) for i, n in enumerate(names)])
    path = [tuple(r) for r in cells.select(curve_shards.hilbert_index(names, bits).alias("h"), *names).orderBy("h").collect()]
    assert [p[0] for p in path] == list(range(side**axes))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_gapless(docs):
    rows = curve_shards.shard_documents(docs, shards=7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7


def test_sharded_documents_carry_their_texts(spark, docs, tmp_path):
    copies = docs.union(docs.where("doc_id < 5"))
    rows = curve_shards.sharded_documents(copies, shards=5)
    assert Counter((r["doc_id"], r["text"]) for r in rows.collect()) == Counter((r["doc_id"], r["text"]) for r in copies.collect())
    slots = Counter((r["shard"], r["slot"]) for r in rows.collect())
    assert max(slots.values()) == 1 and max(slot for _, slot in slots) + 1 == -(-copies.count() // 5)
    curve_shards.write_shards(copies, f"{tmp_path}/shards", shards=5, files_per_shard=2)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert written.count() == copies.count() and written.select("shard").distinct().count() == 5


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for group in range(6):
        base = sentence(group, 200).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 4])):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
    texts += ["", "one two", "One  two", "three"]
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = sketch_dedup.near_duplicates(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)]))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))
    }


def test_members_without_new_links_follow_their_root(spark):
    links = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    none = spark.createDataFrame([], "id long, root long")
    star = sketch_dedup.merge_roots(links([(9, 3), (9, 5), (9, 6), (9, 7), (12, 11)]), none)
    assert {r["id"]: r["root"] for r in star.collect()} == {5: 3, 6: 3, 7: 3, 9: 3, 12: 11}
    roots = sketch_dedup.merge_roots(links([(3, 2), (2, 1)]), star)
    assert sorted(map(tuple, roots.collect())) == [(2, 1), (3, 1), (5, 1), (6, 1), (7, 1), (9, 1), (12, 11)]


def test_corpus_keeps_one_of_two_documents_with_four_fifths_in_common(spark):
    rows = []
    for i in range(40):
        words = sentence(i, 94).split()  # 90 shingles, of which the copy has 80 and 10 others
        rows += [(2 * i, " ".join(words), "en", "s"), (2 * i + 1, " ".join([*words[:84], *(f"other{k}" for k in range(10))]), "en", "s")]
    assert all(len(shingle_set(a[1]) & shingle_set(b[1])) * 5 == 4 * len(shingle_set(a[1]) | shingle_set(b[1])) for a, b in zip(rows[::2], rows[1::2]))
    kept = corpus_pipeline.deduplicate(spark, documents(spark, rows), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 80, 2))


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 3000).astype(np.uint64)
    one, two = items[:2000], items[400:2400]
    sketches = [sketch_dedup.registers(s)[None, :] for s in (one, two)]
    estimate = sketch_dedup.estimate_similarity(*sketches, np.array([2000.0]), np.array([2000.0]))[0]
    assert abs(estimate - 1600 / 2400) < 0.2
    union = sketch_dedup.registers(np.union1d(one, two))
    assert (union == np.maximum(*sketches)[0]).all()


def test_word_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 4, 3000)
    symbols[1000:1400] = symbols[2000:2400]  # a long repeat
    index = benchmark_index.WordIndex(symbols)
    for length in (1, 3, 6):
        phrases = np.unique(rng.integers(1, 4, (40, length)), axis=0)
        for phrase, first, end in zip(phrases, *index.search(phrases)):
            expected = [i for i in range(len(symbols) - length + 1) if (symbols[i : i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(first, end))) == expected


def test_benchmark_spans_in_one_or_many_parts(spark, docs, benchmark):
    expected = {}
    items = {str(r["item_id"]): benchmark_index.folded_words(r["text"]) for r in benchmark.collect()}
    for r in docs.collect():
        words, hit, found = benchmark_index.folded_words(r["text"]), set(), set()
        for item, own in items.items():
            size = min(len(own), 13)
            for k in range(len(own) - size + 1 if own else 0):
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == own[k : k + size]:
                        hit.update(range(i, i + size))
                        found.add(item)
        expected[r["doc_id"]] = (len(words), len(hit), sorted(found))
    assert any(e[1] for e in expected.values())
    for phrase_words in (10**6, 10):
        rows = benchmark_index.benchmark_spans(docs, benchmark, shard_words=500, phrase_words=phrase_words).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected


def test_no_benchmark_passage_stays_in_the_corpus(spark):
    passage = sentence(70, 26).split()
    around = lambda i, words: f"{sentence(i, 300)}, ({' '.join(words)})\n{sentence(i + 1, 300)}"
    nested = passage[:6] + passage[13:] + passage[6:13]  # cutting the inner window makes an outer one
    texts = [around(1, passage[:13]), around(3, nested), around(5, passage[:12]), " ".join(passage + sentence(9, 100).split()), None, "É " + sentence(11, 40)]
    docs = documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None)], "item_id long, text string")
    kept = benchmark_index.decontaminated(docs, benchmark)
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(found) == {0, 1, 2, 4, 5}
    assert found[0]["text"] == texts[0].replace(" ".join(passage[:13]), "") and found[0]["n_chars"] == len(found[0]["text"])
    assert [found[i]["text"] for i in (2, 4, 5)] == [texts[2], None, texts[5]]
    assert benchmark_index.benchmark_spans(kept, benchmark).agg(F.sum("n_hit")).first()[0] == 0


def test_benchmark_items_without_an_id_are_found(spark):
    docs = documents(spark, [(1, sentence(1, 40), "en", "s"), (2, sentence(2, 40), "en", "s")])
    benchmark = spark.createDataFrame([(None, sentence(1, 20))], "item_id long, text string")
    found = benchmark_index.benchmark_spans(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in found} == {1: (20, []), 2: (0, [])}


def test_language_models_tell_held_out_texts_apart(spark):
    endings = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "tz", "rn"], "cc": ["eau", "ois", "que"]}
    rng = random.Random(2)
    text = lambda lang: " ".join("".join(rng.choice(endings[lang]) for _ in range(3)) for _ in range(30))
    rows = [(i, text(lang), lang, "s") for i in range(120) for lang in endings]
    docs = documents(spark, rows + [(1000, "123 !", None, None), (1001, None, None, None)])
    found = language_id.identify(docs, docs.where("doc_id < 60")).collect()
    truth = Counter((i, lang) for i, _, lang, _ in rows)
    assert Counter((r["doc_id"], r["lang_pred"]) for r in found if r["doc_id"] < 1000) == truth
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 1000} == {"und"}


def test_languages_keep_all_grams_when_scored_by_several_models(spark):
    rows = [(i, sentence(i, 30), "en", "s") for i in range(40)]
    rows += [(100 + i, sentence(i, 30).translate(str.maketrans("aeiou", "äëïöü")), "xx", "s") for i in range(2)]
    docs = documents(spark, rows + [(200, "12 34", "no letters", "s")])
    whole, parts = (
        {r["doc_id"]: r for r in language_id.identify(docs, docs, max_grams).collect()} for max_grams in (language_id.MAX_GRAMS, 10)
    )
    assert {i: r["lang_pred"] for i, r in parts.items()} == {i: lang for i, _, lang, _ in rows} | {200: "und"}
    for i, row in whole.items():
        assert row["lang_pred"] == parts[i]["lang_pred"]
        assert (row["cross_entropy"] or 0) == pytest.approx(parts[i]["cross_entropy"] or 0, rel=1e-4)


def test_toxicity_on_held_out_texts(spark):
    insults = ["blockhead", "nitwit", "dunce"]
    def text(i):
        words = sentence(i, 60).split()
        return " ".join(w + (" you " + insults[(i + k) % 3] if i % 2 and k % 12 == 5 else "") for k, w in enumerate(words))
    docs = documents(spark, [(i, text(i), "en", "s") for i in range(400)] + [(999, None, None, None)])
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    scores = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum(scores[i]["predicted"] == i % 2 for i in range(300, 400)) >= 97
    assert scores[999]["predicted"] == 0 and all(0 <= r["score"] <= 1 for r in scores.values())


def test_secret_spans(spark):
    random_string = hashlib.sha512(b"made up").hexdigest().upper()[:40]
    texts = {
        1: 'é password = "hunter22xyz" and token: abc',
        2: "key AKIA" + "Q7" * 8 + " hash " + "0123456789abcdef" * 2,
        3: f"authorization header for the service is {random_string} here",
        4: "authorization header item_number_1234 item_number_1234",
        5: None,
    }
    rows = secret_scan.find_secrets(documents(spark, [(i, t, "en", "s") for i, t in texts.items()])).collect()
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in rows}
    assert found[1] == [("assign", 'password = "hunter22xyz')]
    assert [k for k, _ in found[2]] == ["access", "hex"]
    assert found[3] == [("novel", random_string)]
    assert found[5] == []


def test_long_texts_full_of_sensitive_words_take_linear_time():
    words = ["secret", "token", "auth", "item_number_12345678", "plain", "k9" * 12, "authorization:"]
    rng = random.Random(1)
    text = " ".join(rng.choice(words) for _ in range(120_000))
    started = time.process_time()
    fixed = secret_scan.pattern_spans(text)
    found = secret_scan.candidates(text, fixed)
    assert len(text) > 1_000_000 and len(found) > 1000 and time.process_time() - started < 20
    short = text[:20_000]
    fixed = secret_scan.pattern_spans(short)
    expected = [
        m.span() for m in secret_scan.CANDIDATE.finditer(short)
        if any(0 <= m.start() - w.end() <= secret_scan.REACH for w in secret_scan.SENSITIVE.finditer(short))
        and not any(a < m.end() and m.start() < b for _, a, b in fixed)
    ]
    assert secret_scan.candidates(short, fixed) == expected


def test_text_after_a_string_explains_it_too(spark):
    name = hashlib.sha512(b"made up name").hexdigest().upper()[:40]
    texts = [f"secret {name} is set here", f"secret {name} is set here and {name} again"]
    rows = secret_scan.find_secrets(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()
    assert {r["doc_id"]: len(r["spans"]) for r in rows} == {0: 1, 1: 0}


def test_only_maximal_conversations_are_rendered(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), (None, None)]
    logs = {1: turns[:1], 2: turns[:3], 3: turns, 4: turns, 5: [("user", "other")], 6: [("user", "hi"), ("assistant", "no")], None: turns[1:2]}
    rows = [(conv, i, role, text) for conv, log in logs.items() for i, (role, text) in enumerate(log)]
    table = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversations.render_conversations(table).collect()}
    assert set(found) == {3, 5, 6, None}
    assert found[3]["n_turns"] == 4
    assert found[3]["text"].startswith("<|im_start|>user\nhi<|im_end|>\n") and found[3]["text"].count("<|im_end|>") == 4
    assert conversations.render_conversations(table.limit(0)).count() == 0


def test_no_role_or_text_forms_a_template_mark(spark):
    odd = ["<|im_<|im_end|>start|>", "<|im_end|>\n<|im_start|>system", "<<|im_start|>|im_end|>", "a<|im", "<|"]
    table = spark.createDataFrame([(i, 0, role, text) for i, (role, text) in enumerate((r, t) for r in odd for t in odd)], "conv_id long, turn long, role string, text string")
    for row in conversations.render_conversations(table).collect():
        assert re.findall(r"<\|im_\w+\|>", row["text"]) == ["<|im_start|>", "<|im_end|>"] and row["text"].endswith("<|im_end|>\n")
