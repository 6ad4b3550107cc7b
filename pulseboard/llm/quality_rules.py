"""Rule-based quality filter in DataFrame functions only, as a short-circuit cascade.

Counts that every row reports are computed once. The remaining rules form a CASE expression that stops at the first
rule that rejects. Their order doesn't change which documents stay, only the work: a sample tells what each rule costs
and how much it rejects, and the rule with the most rejections per second comes first.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.texts import documents, stored, text_or_empty

BLANKS = "[\\x20\\x09-\\x0D]+"
WINDOW = 3
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document to drop. It may use ``text`` and the counts of ``measured``."""

    name: str
    rejects: Column


def rules() -> list[Rule]:
    """Rules that spare ordinary prose of any length and language."""
    words, text = F.col("n_words"), F.col("text")
    return [
        Rule("words of odd length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 25 * words)),
        Rule("symbols", 10 * F.col("n_symbols") > 3 * words),
        Rule("repeated lines", 10 * F.col("n_dup_lines") > 5 * F.size(F.split(text, "\n"))),
        Rule("shouting", 10 * F.regexp_count(text, F.lit("!!")) > 3 * words),
        Rule("stuttering", 10 * F.regexp_count(text, F.lit("(?<![^ ])([^ ]+) \\1(?![^ ])")) > 2 * words),
        Rule("few letters", 2 * F.length(F.regexp_replace(text, "[^\\p{L}]+", "")) < F.col("word_chars")),
    ]


def bound(value: Column, body) -> Column:
    """``body`` of a value that is evaluated once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(h: Column) -> Column:
    """How many words lie in a window of WINDOW words that occurs twice or more, from the words' hashes."""
    count = F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))
    runs = F.slice(h, 1, count)
    for k in range(1, WINDOW):
        runs = F.zip_with(runs, F.slice(h, k + 1, count), lambda a, b: F.xxhash64(a, b))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        repeated = bound(
            placed,
            lambda s: F.filter(
                s, lambda e, k: F.coalesce(F.get(s, k - 1)["x"] == e["x"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["x"] == e["x"], F.lit(False))
            ),
        )
        at = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"))
        return F.aggregate(at, start, step, lambda a: a["n"])

    found = bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(count < 2, 0).otherwise(found)


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the counts of each whole text. A missing text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in windows of three words that occur twice or more, the first included).
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    words = F.filter(F.split("text", BLANKS), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, "\t\n\x0b\f\r ", "")) > 0)
    rows = rows.select("doc_id", "text", F.transform(words, lambda w: F.xxhash64(w)).alias("h"))
    return rows.select(
        "doc_id",
        "text",
        F.size("h").cast("long").alias("n_words"),
        F.length(F.translate("text", "\t\n\x0b\f\r ", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("h")).cast("long").alias("n_repeat_words"),
    )


def in_order(docs: DataFrame, among: list[Rule]) -> list[Rule]:
    """The rules by falling rejections per second, as a sample of SAMPLE_ROWS documents shows them."""
    sample = stored(measured(docs.limit(SAMPLE_ROWS)))

    def run(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, found

    run(F.length("text") < 0)
    idle = run(F.length("text") < 0)[0]
    gains = {}
    for rule in among:
        seconds, rejected = run(rule.rejects)
        gains[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(among, key=lambda r: -gains[r.name])


def judge(docs: DataFrame) -> DataFrame:
    """The counts of ``measured``, ``base_failed`` and ``kept`` for every document.

    ``base_failed`` marks texts of fewer than 50 words or with over half of the words in repeated windows. ``kept`` is
    false for those and for all that a rule rejects.
    """
    verdict = F.when(F.col("base_failed"), False)
    for rule in in_order(docs, rules()):
        verdict = verdict.when(rule.rejects, False)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(docs).withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True)).drop("text")


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge(documents(spark, data_dir))
