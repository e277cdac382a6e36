"""Rule-based text quality with a ledger of rule bits.

Method: every rule is evaluated once per document. The ledger keeps its measurements and one
failure bit per rule. A policy is a mask of the rules that count, so a new policy version, or
the effect of leaving a rule out, is a bitwise operation on the stored ledger, without reading
texts again. Only built-in SQL functions run here.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_SPACE = " \t\n\x0b\f\r"

# In the order of their bits. A rule is true where a document fails it.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "odd_word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words"))
    | (F.col("word_chars") > 20 * F.col("n_words")),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 6 * F.col("n_lines"),
    "mostly_capitals": lambda: 2 * F.col("n_capitals") > F.col("word_chars"),
}
BASE_RULES = ("few_words", "repeated_windows")
# Version 1 has the base rules alone; version 2 adds the rules on symbols, word length, lines and capitals.
POLICIES: dict[int, tuple[str, ...]] = {1: BASE_RULES, 2: tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words in windows of five that stand twice or more in ``_words``.

    Each step is a column of its own, so that it is computed once. Only texts that repeat a window
    at all have their windows sorted.
    """
    same = lambda s, j: F.coalesce(s["h"] == F.get(F.col("_placed"), j)["h"], F.lit(False))
    join = lambda a, b: F.xxhash64(a, b)
    shifted = lambda hashes, by: F.slice(hashes, by + 1, F.size(hashes))
    return (
        # Hashes of single words, then of two, four and five words in a row: far cheaper than hashing
        # five strings at every position.
        rows.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_two", F.zip_with("_one", shifted("_one", 1), join))
        .withColumn("_four", F.zip_with("_two", shifted("_two", 2), join))
        .withColumn(
            "_windows",
            F.slice(
                F.zip_with("_four", shifted("_one", 4), join),
                1,
                F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)),
            ),
        )
        .withColumn(
            "_placed",
            F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .withColumn(
            "_starts",
            F.sort_array(
                F.transform(F.filter("_placed", lambda s, j: same(s, j - 1) | same(s, j + 1)), lambda s: s["i"])
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    F.transform(
                        "_starts",
                        lambda s, j: F.least(
                            F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), j + 1) - s, F.lit(WINDOW))
                        ).cast("long"),
                    ),
                    F.lit(0).cast("long"),
                    lambda total, n: total + n,
                ),
                F.lit(0).cast("long"),
            ),
        )
    )


def computed_once(rows: DataFrame) -> DataFrame:
    """Keeps the optimizer from copying the columns' expressions into filters placed on them.

    A filter on a measurement would otherwise be moved below the steps above, with each step's
    expression written out wherever it is used: inside a lambda that repeats a sort per word.
    """
    whole = F.struct(*rows.columns)
    return rows.select(F.when(F.spark_partition_id() >= 0, whole).alias("_whole")).select("_whole.*")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, the measurements and ``failed``, the rule bits.

    Words are runs of characters other than the six ASCII white spaces. A null text counts as
    empty and fails few_words. Other columns of ``docs`` are ignored.
    """
    return _measured(docs.select("doc_id", "text"), ["doc_id"])


def keep_passing(docs: DataFrame, policy: int) -> DataFrame:
    """The rows of ``docs`` that pass a policy, with all their columns."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text")
    return _measured(whole, ["_row"]).where(passes(policy)).select("_row.*")


def _measured(rows: DataFrame, carried: list[str]) -> DataFrame:
    text = F.col("_text")
    line_has_word = lambda line: F.btrim(line, F.lit(_SPACE)) != ""
    measured = (
        rows.select(*carried, F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_words", F.array_remove(F.split(text, "[ \\t-\\r]+"), ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), line_has_word))
    )
    measured = _with_repeated_windows(measured).select(
        *carried,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
    )
    bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.when(fails(), F.lit(1 << i)).otherwise(0).cast("long") for i, fails in enumerate(RULES.values())),
    )
    return computed_once(measured.withColumn("failed", bits))


def passes(policy: int, failed: str = "failed") -> Column:
    """Whether the rule bits leave a document in under a policy version."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: int) -> DataFrame:
    """For each rule of a policy: (rule, failed, only_this): documents that fail it, and those kept without it.

    Works on counts per bit pattern, of which there are at most 2 to the number of rules.
    """
    rules = POLICIES[policy]
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in rules)))
    return (
        patterns.select("bits", "n", each.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only_this"),
        )
    )
