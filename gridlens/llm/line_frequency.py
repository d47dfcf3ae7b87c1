"""Quality rules with cross-document line frequency.

A line that many documents of one host share (menus, footers, notices) says nothing about any of them.  Lines are
normalised and hashed, the distinct documents that hold each line are counted per host, lines above the limits are
removed, and documents left with little text are rejected.  Plain per-document rules reject very short and very
repetitive texts first.

Exact copies of a document count once.  Edited copies of an article all hold most of its lines, so these look frequent and
every copy looks depleted.  Before a depleted document is rejected, it is therefore compared with the frequent lines: an
edited copy also holds lines that begin or end like one, with the rest edited, where a page put together from shared
parts does not.  For such copies the lines are counted again with each group of them as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import WHITE_SPACE, saved, small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A line is removed if more than this many documents of its host hold it.
LINE_DOCUMENTS = 20
#: Lines with fewer characters than this also recur by chance: they must be held by more than this share of the documents.
LONG_LINE = 40
LINE_SHARE = 0.05
#: A document is rejected if less than this share of its characters is left.
MIN_LEFT = 0.3
#: Characters at either end of a line by which an edited line is recognised.
LINE_END = 20


def _host(source: Column | None = None) -> Column:
    return F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col("source") if source is None else source), F.lit("")))


def _normalised(text):
    """Lower case, with every number alike."""
    return F.lower(F.regexp_replace(text, "[0-9]+", "0"))


def _hashed_lines(text: str):
    """Hash, length and hashed ends of every normalised line that holds a word, outer white space cut."""
    lines = F.transform(F.split(_normalised(text), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(
        F.filter(lines, lambda line: line != ""),
        lambda line: F.struct(
            F.xxhash64(_host(), line).alias("line"),
            F.length(line).alias("size"),
            F.xxhash64(_host(), F.left(line, F.lit(LINE_END))).alias("head"),
            F.xxhash64(_host(), F.right(line, F.lit(LINE_END))).alias("tail"),
        ),
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row: word, symbol and repetition counts, the hashed lines, the host and the text's hash.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more in the text.  Windows are
    hashed and sorted with their positions inside the row; texts without a repeated window skip that step.
    """
    white = F.lit(WHITE_SPACE)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", text.alias("text"))
    # Splitting at a single character avoids the regular expression engine.
    rows = rows.withColumn("words", F.array_remove(F.split(F.translate("text", WHITE_SPACE, " " * len(WHITE_SPACE)), " "), ""))
    rows = rows.withColumn(
        "windows",
        F.expr(
            "slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(size(words) - 2, 0))"
        ),
    )
    rows = rows.withColumn(
        "placed",
        F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows) "
            "THEN sort_array(transform(windows, (w, i) -> struct(w, i))) END"
        ),
    )
    rows = rows.withColumn(
        "repeats",
        F.expr(
            "sort_array(transform(filter(placed, (x, i) -> coalesce(x.w = get(placed, i - 1).w, false) "
            "OR coalesce(x.w = get(placed, i + 1).w, false)), x -> x.i))"
        ),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, white) != "")
    rows = rows.withColumn("lines", lines)
    return rows.select(
        "doc_id",
        _host().alias("host"),
        F.xxhash64("text").alias("document"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "coalesce(aggregate(repeats, struct(0L AS covered, 0 AS upto), (a, at) -> "
            "struct(a.covered + at + 3 - greatest(at, a.upto) AS covered, at + 3 AS upto), a -> a.covered), 0L)"
        ).alias("n_repeat_words"),
        _hashed_lines("text").alias("hashed_lines"),
    )


def _edited_copies(lines: DataFrame, depleted: DataFrame, common: DataFrame) -> DataFrame:
    """``host, document, original`` for the depleted documents that are copies of one text, edited here and there.

    ``original`` is the lowest of the document's common lines, which nearly all copies share.  A document that holds nothing
    but common lines belongs to the copies only if one of them has edited lines.
    """
    ends = lines.join(common, "line", "left_semi").select(F.explode(F.array("head", "tail")).alias("end")).distinct()
    ends = small(saved(ends, "common-line-ends"))
    known = lambda end: ends.select(F.col("end").alias(end), F.lit(True).alias(f"known_{end}"))
    marked = lines.join(depleted, ["host", "document"], "left_semi").join(common.withColumn("common", F.lit(True)), "line", "left")
    marked = marked.join(known("head"), "head", "left").join(known("tail"), "tail", "left")
    other = F.when(F.col("common").isNull(), F.col("size")).otherwise(0)
    edited = F.when(F.coalesce("known_head", "known_tail").isNotNull(), other).otherwise(0)
    documents = saved(marked.groupBy("host", "document").agg(
        F.min(F.when(F.col("common"), F.col("line"))).alias("original"), F.sum(other).alias("other"), F.sum(edited).alias("edited")
    ), "depleted-documents")
    copies = documents.where("edited > 0 and 2 * edited >= other")
    whole = documents.where("other = 0").join(copies.select("host", "original").distinct(), ["host", "original"], "left_semi")
    columns = ["host", "document", "original"]
    return copies.select(*columns).union(whole.select(*columns))


def frequent_lines(measures: DataFrame, line_documents: int, line_share: float, min_left: float) -> tuple[DataFrame, DataFrame]:
    """Lines above the limits in their host, and the edited copies.

    The lines have ``line`` and ``again``: whether the line is above the limits too when every group of edited copies counts
    as one document; only such lines are removed from the copies.  The share counts for short lines only.
    """
    lines = measures.select("host", "document", F.explode("hashed_lines").alias("held")).select("host", "document", "held.*")
    hosts = small(saved(measures.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("documents")), "hosts"))

    def above(rows: DataFrame) -> DataFrame:
        held = rows.select("host", "document", "line", (F.col("size") >= LONG_LINE).alias("long")).distinct()
        counts = held.groupBy("host", "line", "long").agg(F.count("*").alias("holders")).where(F.col("holders") > line_documents)
        return counts.join(hosts, "host").where(F.col("long") | (F.col("holders") > line_share * F.col("documents"))).select("line")

    common = small(saved(above(lines), "common-lines"))
    shares = lines.join(common.withColumn("common", F.lit(True)), "line", "left").groupBy("host", "document").agg(
        F.sum("size").alias("all"), F.sum(F.when(F.col("common").isNull(), F.col("size")).otherwise(0)).alias("left"))
    depleted = small(saved(shares.where(F.col("left") < min_left * F.col("all")).select("host", "document"), "depleted"))
    copies = small(saved(_edited_copies(lines, depleted, common), "edited-copies"))
    once = lines.join(common, "line", "left_semi").join(copies, ["host", "document"], "left").withColumn("document", F.coalesce("original", "document"))
    again = above(once).withColumn("again", F.lit(True))
    return small(saved(common.join(again, "line", "left").select("line", F.coalesce("again", F.lit(False)).alias("again")), "frequent-lines")), copies


def quality_report(
    docs: DataFrame,
    line_documents: int = LINE_DOCUMENTS,
    line_share: float = LINE_SHARE,
    min_left: float = MIN_LEFT,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """One row per row of ``docs``: its measures, the lines to remove and whether to keep it.

    ``frequent`` lists the hashes of the document's lines that are above the limits and ``left_share`` the share of its
    line characters outside them.  A null or empty text has zero measures and fails the base rules; a null source is a
    host of its own; repeated rows are judged alike.
    """
    return _judged(docs, line_documents, line_share, min_left, min_words, max_repeat_percent).drop("host", "document")


def _judged(docs: DataFrame, line_documents: int, line_share: float, min_left: float, min_words: int, max_repeat_percent: int) -> DataFrame:
    """The quality report, with the hashes of each document's host and text."""
    measures = saved(text_measures(docs).withColumn("row", F.monotonically_increasing_id()), "line-measures")
    frequent, copies = frequent_lines(measures, line_documents, line_share, min_left)
    lines = measures.select("row", "host", "document", F.explode("hashed_lines").alias("held")).select("row", "host", "document", "held.*")
    removed = (
        lines.join(frequent, "line").join(copies, ["host", "document"], "left").where(F.col("again") | F.col("original").isNull()).groupBy("row")
        .agg(F.sum("size").alias("removed"), F.collect_set("line").alias("frequent"))
    )
    size = F.aggregate("hashed_lines", F.lit(0).cast("long"), lambda total, x: total + x["size"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        measures.withColumn("size", size).join(removed, "row", "left")
        .withColumn("left_share", 1 - F.coalesce(F.col("removed") / F.nullif("size", F.lit(0)), F.lit(0.0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("left_share") >= min_left))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "left_share", F.coalesce("frequent", F.array().cast("array<bigint>")).alias("frequent"), "host", "document",
        )
    )


def clean_documents(
    docs: DataFrame,
    line_documents: int = LINE_DOCUMENTS,
    line_share: float = LINE_SHARE,
    min_left: float = MIN_LEFT,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """The documents that :func:`quality_report` keeps, without their frequent lines; all columns stay.

    ``n_chars`` follows the new text if there is such a column.  Rows are judged by id, source and text together, so rows
    that share an id are judged each.  Only the decisions on documents that go or lose lines are sent to the texts.
    """
    report = _judged(docs, line_documents, line_share, min_left, min_words, max_repeat_percent)
    ruled = report.where(~F.col("kept") | (F.size("frequent") > 0)).dropDuplicates(["doc_id", "host", "document"])
    ruled = small(saved(ruled.select("doc_id", "host", "document", "kept", F.when(F.col("kept"), F.col("frequent")).alias("frequent")), "line-rulings"))
    text = docs["text"]
    same = docs["doc_id"].eqNullSafe(ruled["doc_id"]) & (_host(docs["source"]) == ruled["host"]) & (F.xxhash64(F.coalesce(text, F.lit(""))) == ruled["document"])
    lines = F.filter(
        F.split(text, "\n"),
        lambda line: ~F.array_contains(ruled["frequent"], F.xxhash64(_host(docs["source"]), F.btrim(_normalised(line), F.lit(WHITE_SPACE)))),
    )
    new_text = F.when(ruled["frequent"].isNull(), text).otherwise(F.array_join(lines, "\n"))
    new = {"text": new_text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(ruled["frequent"].isNull(), docs["n_chars"]).otherwise(F.length(new_text)).cast(docs.schema["n_chars"].dataType)
    kept = docs.join(ruled, same, "left").where(F.coalesce(ruled["kept"], F.lit(True)))
    return kept.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])
