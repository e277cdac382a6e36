"""Shows how text filters overlap: what each removes depends on which others ran before it.

Every document is judged once by all filters, and the failures are kept as bits. Four filters look at
the text alone. The fifth removes texts that repeat one with a smaller id; it inserts whole texts into
radix tries, each for one range of texts. What any order of filters removes then follows from counts per
combination of bits.

A text that very many documents share never piles up in one task: each batch of rows first inserts its texts
into a trie of its own. All but the smallest id there are known repeats, and only that one moves on.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenwise.llm.tries import TextTrie, separators
from listenwise.session import materialize

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Text that one trie holds, and sampled texts for each range. Beyond the most ranges, ranges are also dealt
# out by a hash of the text, so that the sample stays small for any corpus.
RANGE_BYTES = 32_000_000
SAMPLES_PER_RANGE = 16
MOST_RANGES = 1000

REPEATED = 1 << FILTERS.index("E")


def text_failures(text: bytes, n_chars: int) -> int:
    """Bits of the filters that a text fails by itself: A few words, B few distinct ones, C capitals, D symbols."""
    words = text.split()
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * n_chars,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(bit << i for i, bit in enumerate(failed))


def _ranges(docs: DataFrame) -> tuple[list[bytes], int]:
    """Separators of the text ranges, and into how many tasks each range is dealt."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    tasks = 1 + total // RANGE_BYTES
    ranges = min(tasks, MOST_RANGES)
    if ranges == 1:
        return [], 1
    share = min(1.0, SAMPLES_PER_RANGE * ranges / rows)
    sample = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text")).sample(share, seed=1)
    return separators([bytes(r["text"]) for r in sample.collect()], ranges), -(-tasks // ranges)


def failure_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, n): how many rows of ``docs`` (doc_id, text, source) share an id, source and failure bits.

    A null text counts as empty, a null source as the empty string. Bit E marks a text that also stands
    under a smaller id; repeated rows of one id do not mark each other. Rows without an id are never marked
    and mark no others. An id may come in several rows. Other columns are ignored.
    """
    cuts, deals = _ranges(docs)
    tasks = (len(cuts) + 1) * deals

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trie, texts, groups = TextTrie(), {}, Counter()
            for doc_id, part, text, n_chars in zip(*(batch[c] for c in ("doc_id", "part", "text", "n_chars"))):
                doc_id = None if pd.isna(doc_id) else doc_id
                end = trie.insert(text, doc_id)
                if end not in texts:
                    texts[end] = text, text_failures(text, n_chars)
                groups[doc_id, part, end] += 1
            rows = []
            for (doc_id, part, end), n in groups.items():
                text, failed = texts[end]
                if doc_id is not None and doc_id == end.least:  # another batch may hold a smaller id
                    rows.append((doc_id, part, failed, n, text, bisect(cuts, text) * deals + crc32(text) % deals))
                else:
                    repeat = doc_id is not None
                    rows.append((doc_id, part, failed | repeat * REPEATED, n, None, crc32(str(doc_id).encode()) % tasks))
            yield pd.DataFrame(rows, columns=["doc_id", "part", "failed", "n", "text", "task"])

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, waiting = TextTrie(), []
        for batch in batches:
            undecided = batch["text"].notna()
            yield batch.loc[~undecided, columns]
            rest = batch[undecided]
            waiting.append((rest[columns], [trie.insert(text, i) for i, text in zip(rest["doc_id"], rest["text"])]))
        for rows, ends in waiting:
            repeats = [end.least < doc_id for doc_id, end in zip(rows["doc_id"], ends)]
            yield rows.assign(failed=rows["failed"] | pd.Series(repeats, rows.index, dtype="int64") * REPEATED)

    columns = ["doc_id", "part", "failed", "n"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, failed int, n long"
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        text.cast("binary").alias("text"), F.length(text).alias("n_chars"),
    )
    judged = rows.mapInPandas(judge, f"{schema}, text binary, task int")
    return judged.repartitionById(tasks, "task").mapInPandas(mark, schema)


def _kept(measure: str) -> Column:
    """For every set of filters, given as bits, the sum of ``measure`` over what passes all of them."""
    return F.array(*[
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) == 0, F.col(measure))), F.lit(0))
        for s in range(1 << len(FILTERS))
    ])


def _removed_in_all_orders(bit: int) -> Column:
    """What a filter removes, summed over all orders: each set before it occurs in so many of them."""
    others = [1 << i for i in range(len(FILTERS)) if 1 << i != bit]
    kept = F.col("kept_by")
    return sum(
        (kept[sum(before)] - kept[sum(before) | bit]) * factorial(n) * factorial(len(others) - n)
        for n in range(len(FILTERS))
        for before in combinations(others, n)
    )


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from ``docs``, per source, for every order of the filters and every step.

    Returns part (the source), filter_order, step, and document counts: kept after the step, removed by it,
    redundant (fail its filter but went earlier), unique_fails (fail only its filter), good_lost and
    toxic_lost (removed, and labelled quality 1 or toxic 1 in ``labels``), and shapley (removed by the filter,
    summed over all orders). A document with several rows in ``labels`` counts as good or toxic if one of
    them says so. Without documents there are no rows. ``failure_masks`` says how odd rows count.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    masks = materialize(failure_masks(docs), "masks").join(marks, "doc_id", "left")
    combined = masks.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), *[F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("n")).alias(c) for c in ("good", "toxic")]
    )
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    parts = combined.groupBy("part").agg(
        _kept("documents").alias("kept_by"), _kept("good").alias("good_by"), _kept("toxic").alias("toxic_by")
    ).withColumn("shapley_of", F.create_map(*[x for f, bit in bits.items() for x in (F.lit(f), _removed_in_all_orders(bit))]))
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
    own = F.col("filter_order").substr(F.col("step"), F.lit(1))
    until = [(F.instr("filter_order", f), bit) for f, bit in bits.items()]
    steps = steps.select(
        "*",
        own.alias("own"),
        F.element_at(F.create_map(*[F.lit(x) for item in bits.items() for x in item]), own).alias("bit"),
        sum(F.when(place < F.col("step"), bit).otherwise(0) for place, bit in until).alias("before"),
        sum(F.when(place <= F.col("step"), bit).otherwise(0) for place, bit in until).alias("after"),
    )

    def count(sums: str, filters: Column) -> Column:
        return F.get(sums, filters)

    removed = count("kept_by", F.col("before")) - count("kept_by", F.col("after"))
    others = F.lit((1 << len(FILTERS)) - 1).bitwiseXOR(F.col("bit"))
    return steps.select(
        "part", "filter_order", "step",
        count("kept_by", F.col("after")).alias("kept"),
        removed.alias("removed"),
        (count("kept_by", F.lit(0)) - count("kept_by", F.col("bit")) - removed).alias("redundant"),
        (count("kept_by", others) - count("kept_by", F.lit((1 << len(FILTERS)) - 1))).alias("unique_fails"),
        (count("good_by", F.col("before")) - count("good_by", F.col("after"))).alias("good_lost"),
        (count("toxic_by", F.col("before")) - count("toxic_by", F.col("after"))).alias("toxic_lost"),
        F.element_at("shapley_of", F.col("own")).alias("shapley"),
    )
