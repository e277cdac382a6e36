"""Scores text quality by how well examples of good and bad text help to compress it.

Method: one zstandard dictionary holds good labelled text, another bad. A text is compressed
in blocks with each; the difference of the two sizes, relative to the text's length, tells
which examples it resembles. A logistic curve fitted on labelled rows turns this
difference into a score from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from listenwise.llm.learning import fit_logistic, labelled_sample, sigmoid

DICTIONARY_BYTES = 512 * 1024
# Pieces of an example in a dictionary: long enough to hold a phrase.
PIECE_BYTES = 128
# Small blocks keep the dictionaries, not the text's own beginning, the main source of matches.
BLOCK_BYTES = 128
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    empty_score: float

    def scorer(self) -> "_Sizes":
        return _Sizes(self.good, self.bad)


class _Sizes:
    """Compares the compressed sizes of texts with the good and the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._compressors = []
        for content in (good, bad):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self._compressors.append(
                zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False)
            )

    def difference(self, text: str) -> float:
        """Bytes saved by the good dictionary, more than by the bad one, per byte of text."""
        data = text.encode("utf-8", "surrogatepass")
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
        return (bad - good) / len(data)


def _dictionary(texts: pd.Series) -> bytes:
    """Pieces of many texts, spread evenly over each whole text, so that no long text fills the dictionary."""
    pieces = max(1, DICTIONARY_BYTES // (PIECE_BYTES * max(1, len(texts))))
    content = []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        step = max(PIECE_BYTES, len(data) / pieces)
        content += [data[int(i * step) :][:PIECE_BYTES] for i in range(min(pieces, -(-len(data) // PIECE_BYTES)))]
    return b"".join(content)[:DICTIONARY_BYTES]


def fit_quality(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label; 1 is good, 0 bad).

    Half of the sample fills the dictionaries, the other half fits the score, as texts that are in
    a dictionary compress too well. Empty texts score the share of good ones among labelled empty texts,
    drawn towards that of all texts by one observation. Without rows of both labels every score is the share of label 1.
    """
    sample = labelled_sample(docs, labels)
    times, empty = sample["times"].to_numpy(dtype=float), np.array([not t for t in sample["text"]], dtype=bool)
    y = sample["label"].to_numpy(dtype=float)
    share = float(np.average(y, weights=times)) if len(y) else 0.5
    empty_score = float(((y * times)[empty].sum() + share) / (times[empty].sum() + 1))
    sample, y = sample[~empty], y[~empty]
    if len(set(y)) < 2:
        return CompressionModel(b"", b"", (0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))), empty_score)
    first = np.arange(len(sample)) % 2 == 0
    good = _dictionary(sample["text"][first & (y == 1)])
    bad = _dictionary(sample["text"][first & (y == 0)])
    sizes = _Sizes(good, bad)
    x = np.array([[sizes.difference(t)] for t in sample["text"][~first]])
    return CompressionModel(good, bad, tuple(fit_logistic(x, y[~first], penalty=1e-5)), empty_score)


def quality_score(text: Column, model: CompressionModel) -> Column:
    """Score from 0 to 1 of each whole text; a null or empty text scores ``model.empty_score``."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sizes, (slope, start) = model.scorer(), model.weights
        return pd.Series(
            [float(sigmoid(slope * sizes.difference(t) + start)) if t else model.empty_score for t in texts],
            dtype="float64",
        )

    return score(text)
