"""Identifies the language of whole texts.

Method: every character trigram has a small vector, found by hash. A text is the average of its
trigrams' vectors, and a linear softmax over it gives a probability per language. Vectors and
softmax are learned together by stochastic gradient descent in numpy. A temperature fitted on
rows that training did not see makes the probabilities honest, so that a fixed limit can reject.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from listenwise.llm.learning import labelled_sample

UNDETERMINED = "und"
BUCKETS = 1 << 15
WIDTH = 16
EPOCHS = 6
SAMPLE_PER_LANGUAGE = 800
# Below this calibrated probability a prediction counts as rejected.
ACCEPT = 0.6

_OTHER = re.compile(r"[\d\W_]+")


def _buckets(text: str) -> np.ndarray:
    """Buckets of all trigrams of the lower-cased letters, with one space between words."""
    codes = np.frombuffer(f" {_OTHER.sub(' ', text.lower())} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype("uint32")
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 15)


def _counts(text: str) -> np.ndarray:
    counts = np.bincount(_buckets(text), minlength=BUCKETS)
    return counts / max(1, counts.sum())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    # One row of scores per bucket: the product of its vector and the softmax weights.
    logits: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` and 0 without a letter or a learned language."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        p = _softmax(_counts(text) @ self.logits / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit_language(docs: DataFrame, labels: DataFrame, seed: int = 7) -> LanguageModel:
    """Learn from a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label): 800 texts a language at most."""
    sample = labelled_sample(docs, labels, per_label=SAMPLE_PER_LANGUAGE)
    sample = sample.loc[np.array([any(map(str.isalpha, t)) for t in sample["text"]], dtype=bool)]
    languages = tuple(sorted(set(sample["label"])))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), "float32"), 1.0)
    rng = np.random.default_rng(seed)
    y = sample["label"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    grams = [np.unique(_buckets(t), return_counts=True) for t in sample["text"]]
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    weights = np.zeros((WIDTH, len(languages)))
    held = np.arange(len(y)) % 10 == 9
    order = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(order):
            buckets, n = grams[i]
            share = n / n.sum()
            mean = share @ vectors[buckets]
            error = _softmax(mean @ weights)
            error[y[i]] -= 1
            step = weights @ error
            weights -= rate * np.outer(mean, error)
            # Scaled by the number of trigrams, as each one's share of an average is tiny.
            vectors[buckets] -= rate * np.minimum(share * len(share), 5.0)[:, None] * step * 0.1
    logits = vectors @ weights
    if not held.any():
        return LanguageModel(languages, logits.astype("float32"), 1.0)
    z = np.array([(n / n.sum()) @ logits[b] for (b, n), h in zip(grams, held) if h])
    loss = {t: -np.log(_softmax(z / t)[np.arange(len(z)), y[held]] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    return LanguageModel(languages, logits.astype("float32"), float(min(loss, key=loss.get)))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score, accepted) for each whole text.

    Null texts and those without a letter are ``und`` with a score of 0, not accepted. Ties go to the first
    language in alphabetical order.
    """

    @pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(t) for t in texts]
        return pd.DataFrame(
            {
                "lang": [f[0] for f in found],
                "score": np.array([f[1] for f in found], dtype="float64"),
                "accepted": np.array([f[1] >= ACCEPT for f in found], dtype=bool),
            }
        )

    return predict(text)
