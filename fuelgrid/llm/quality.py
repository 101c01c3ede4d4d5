"""Quality rules as a short-circuit cascade, in native Spark expressions.

A document is dropped by the first rule that rejects it, so the order decides the cost, not the
verdict. Each rule's time and its rejections are measured on a sample, and rules that reject most per
second come first. The cascade is one CASE expression, which stops at the first match.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.sources.store import set_checkpoint_dir

#: Rows on which costs and selectivities are measured; only the order of the rules depends on them.
SAMPLE_ROWS = 2_000
#: Timed runs of each rule, after one that compiles it; the fastest counts.
TIMED_RUNS = 2

_SPACE = r"[\x20\x09-\x0D]"
#: Letters of scripts that put no spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


def _let(value: Column, then) -> Column:
    """`then(value)`, with the value worked out once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of three which the text has twice or more; from the words' hashes."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            last = F.size(s) - 1
            again = F.filter(s, lambda x, k: (
                ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | ((k < last) & (F.get(s, k + 1)["h"] == x["h"]))
            ))
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ordered, count))

    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )
    return _let(windows, covered)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds `counts`: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_capitals.

    Words are runs of characters other than ASCII white space. A null text has none of anything.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, _SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"), _repeated_words(h).cast("long").alias("n_repeat_words")
    ))
    of_lines = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    ))
    return docs.withColumn("counts", F.struct(
        of_words.alias("words"), of_lines.alias("lines"),
        (F.char_length(text) - F.regexp_count(text, F.lit(_SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    ))


def order_rules(docs: DataFrame, rules: dict[str, Column]) -> list[str]:
    """The rules' names, those first that reject most rows of a sample per second.

    One task runs each rule, and the time of a rule that does nothing is taken off. Rules within a factor
    of two of each other count as equal and stay in their given order, so noise doesn't change it.
    """
    set_checkpoint_dir(docs.sparkSession)
    rows = docs.count()
    sample = docs.sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=7).repartition(1).checkpoint()

    def measure(rejects: Column) -> tuple[int, float]:
        times = []
        for _ in range(TIMED_RUNS + 1):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            times.append(time.perf_counter() - began)
        return rejected, min(times[1:])

    _, idle = measure(F.lit(False))
    gains = {}
    for name, rejects in rules.items():
        rejected, taken = measure(rejects)
        gains[name] = rejected / max(taken - idle, 0.001)
    order, left = [], list(rules)
    while left:
        best = max(gains[name] for name in left)
        order += [name for name in left if 2 * gains[name] >= best]
        left = [name for name in left if 2 * gains[name] < best]
    return order


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """True where no rule rejects; rules after the first that does are not evaluated."""
    return reduce(lambda chain, name: chain.when(rules[name], False), order, F.when(F.lit(False), False)).otherwise(True)


def prose_rules(text_col: str = "text") -> dict[str, Column]:
    """Rules that reject text that isn't prose; each is evaluated from the text alone.

    A null text is left to the caller's checks of length: no rule here rejects it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.char_length(text)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")) * 10 > words,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) * 10 > size * 3,
        "digits": F.regexp_count(text, F.lit("[0-9]")) * 2 > size,
        "long words": (size > words * 20) & (F.regexp_count(text, F.lit(_UNSPACED)) * 2 < size),
        "repeated lines": _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))) * 10 > F.size(x) * 4),
    }


def repetition_rule(text_col: str = "text") -> dict[str, Column]:
    """Rejects texts of 50 words or more, over half of which lie in repeated windows of three.

    Shorter texts are left to the caller's checks of length.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, _SPACE + "+"), lambda w: w != "")
    repeats = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: 100 * _repeated_words(h) > 50 * F.size(h))
    return {"repeated words": (F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) >= 50) & repeats}


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row: base_failed (too short or repetitive) and kept."""
    docs = docs.select("doc_id", "text")
    rules = prose_rules()
    counted = text_counts(docs)
    flat = counted.select(
        "doc_id", "text", F.col("counts.words.n_words").alias("n_words"), F.col("counts.word_chars").alias("word_chars"),
        F.col("counts.n_symbols").alias("n_symbols"), F.col("counts.lines.n_dup_lines").alias("n_dup_lines"),
        F.col("counts.words.n_repeat_words").alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    verdict = F.when(F.col("base_failed"), False).otherwise(passes(rules, order_rules(docs, rules)))
    return flat.withColumn("kept", verdict).drop("text")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judges the `documents` table of a folder."""
    return judge_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
