"""Packs tokenized documents into training sequences of a fixed length.

Method: bounded-space online best fit. Each task keeps a fixed number of open sequences and
a bitset with one bit for each free space that some open sequence has. A piece goes to the
open sequence with the least free space that still holds it, found by the lowest set bit at
or above its length. When too many are open, the fullest closes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenwise.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
WINDOW_PIECES = 4096
PIECES_PER_TASK = 60_000
END_OF_DOCUMENT = 0


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut documents longer than ``max_tokens``.

    Returns (doc_id, piece, start, length, tokens): ``tokens`` holds the ids as little-endian
    unsigned 32-bit numbers, ending with the end-of-document id 0. A null or empty text is the
    end-of-document id alone. Other columns are ignored; repeated rows stay repeated.
    """
    width = 4 * max_tokens
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(tokenizer_path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (encode(text) if text else b"") + end
                rows += [
                    (doc_id, i // width, i // 4, (min(i + width, len(ids)) - i) // 4, ids[i : i + width])
                    for i in range(0, len(ids), width)
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, tokens binary"
    )


def best_fit(lengths: Iterable[int], capacity: int, open_bins: int) -> tuple[list[int], list[int]]:
    """Bin number and offset of each length, in the order given."""
    bins, offsets = [], []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_bits, n_open, n_bins = 0, 0, 0
    for length in lengths:
        fitting = free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            bin_number = by_free[free].pop()
            if not by_free[free]:
                free_bits ^= 1 << free
        else:
            free, bin_number = capacity, n_bins
            n_bins += 1
            n_open += 1
        bins.append(bin_number)
        offsets.append(capacity - free)
        free -= length
        if free:
            by_free[free].append(bin_number)
            free_bits |= 1 << free
        else:
            n_open -= 1
        if n_open > open_bins:
            fullest = (free_bits & -free_bits).bit_length() - 1
            by_free[fullest].pop()
            if not by_free[fullest]:
                free_bits ^= 1 << fullest
            n_open -= 1
    return bins, offsets


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_SEQUENCES,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Give every piece (doc_id, piece, start, length, ...) a place: adds sequence_id and offset.

    ``pieces`` should be stored, as it is counted first. Each task packs about ``pieces_per_task``
    pieces, spread by hash, so the number of tasks follows the data and only each task's last open
    sequences stay partly empty. Pieces are taken in a fixed pseudo-random order, the longest first
    within each window of 4096: short pieces then fill the gaps that long ones leave, and a task that
    runs again gives the same sequences. Lengths must lie between 1 and ``capacity``. Columns named
    sequence_id or offset are replaced. An empty table gives an empty table.

    A stored column ``salt`` that differs from row to row spreads the pieces of many rows with one
    doc_id, or none, over all tasks; it is not returned.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "salt")
    keys = ["doc_id", "piece", *(c for c in pieces.columns if c == "salt")]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        frame = pd.concat(parts, ignore_index=True)
        window = np.arange(len(frame)) // WINDOW_PIECES
        frame = frame.iloc[np.lexsort((-frame["length"], window))]
        bins, offsets = best_fit(frame["length"].tolist(), capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        yield frame.drop(columns="salt", errors="ignore").assign(sequence_id=np.array(bins, dtype="int64") + first, offset=offsets)

    spread = F.xxhash64(*keys)
    return (
        pieces.repartition(tasks, *keys)
        .sortWithinPartitions(spread, *keys, "start", "length")
        .mapInPandas(place, f"{schema}, sequence_id long, offset long")
    )
