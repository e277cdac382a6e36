"""Five-word shingles of whole texts as 64-bit hashes, and their document frequencies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Frequencies are counted per hash bucket: a table of fixed size (2 MB) for any corpus. Rare shingles
# share an even background, common ones stand out from it.
FREQUENCY_BUCKETS = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, dtype="uint64"), "down": np.ones(1, dtype="uint64")}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype="uint64")
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def shingles(text: str | None) -> np.ndarray:
    """Hashes of each run of five lower-cased words, repeats included; a shorter text is one shingle.

    Words are hashed through a running sum over the bytes, so no Python object per word is made.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype="uint8")
    space = np.concatenate(([True], _SPACES[data], [True]))
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    if not len(starts):
        return np.empty(0, dtype="uint64")
    ends = np.flatnonzero(~space[:-1] & space[1:])
    up, down = _power_tables(len(data) + 1)
    running = np.concatenate((np.zeros(1, "uint64"), np.cumsum((data + np.uint64(1)) * up[: len(data)])))
    words = mix((running[ends] - running[starts]) * down[starts])
    size = min(SHINGLE_WORDS, len(words))
    joined = np.zeros(len(words) - size + 1, dtype="uint64")
    for k in range(size):
        joined = joined * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return mix(joined)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Documents per shingle bucket, over all rows of ``docs`` (text), and the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, documents = np.zeros(FREQUENCY_BUCKETS, dtype="int64"), 0
        for batch in batches:
            for text in batch["text"]:
                buckets = shingles(text) & np.uint64(FREQUENCY_BUCKETS - 1)
                totals[np.unique(buckets.astype("int64"))] += 1
                documents += 1
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": np.append(used, -1), "n": np.append(totals[used], documents)})

    counted = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    table = np.zeros(FREQUENCY_BUCKETS, dtype="int64")
    real = rows["bucket"] >= 0
    table[rows["bucket"][real].to_numpy()] = rows["n"][real].to_numpy()
    return table, int(rows["n"][~real].sum())
