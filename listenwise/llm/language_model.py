"""Scores texts with a trigram language model smoothed by deleted interpolation.

Maximum-likelihood estimates of word triples and pairs are mixed with the smoothed frequency of the
word. How much each counts depends on how often its context was seen: every range of context frequency
has its own weight, learned by expectation-maximisation on part of the training documents, whose own
counts are taken out for that ("deleted").

All counts cover the whole corpus. Documents are encoded in chunks of about a million tokens; a
chunk sends each distinct n-gram once, and the tasks that add up the counts send the totals back in the
same order. So the shuffles carry compact blocks of sorted keys in place of a row per token, no table
of counts has to fit one machine, and common n-grams weigh no more on a task than rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenwise.llm.learning import in_fold
from listenwise.llm.shingles import mix
from listenwise.session import materialize

CHUNK_TOKENS = 1_000_000
# N-grams that one task adds up at a time.
SLICE_KEYS = 4_000_000
# N-grams are told apart by 54 bits of a hash and 2 for their length: among ten billion distinct ones, a new
# one is taken for a known one less than once in a million.
KEY_BITS = 56
# One training document in 16 is set apart to learn the mixture weights.
DELETED_SHARE = 16

# A space never occurs within a word, so these stand for no word.
_END, _START = b" end", np.uint64(xxhash.xxh3_64_intdigest(b" start"))
_STEPS_PER_OCTAVE = 2
_NEVER = -999


def _pack(numbers: np.ndarray) -> bytes:
    """Compresses numbers byte plane by byte plane."""
    planes = numbers.view("uint8").reshape(-1, numbers.itemsize).T
    return numbers.dtype.str.encode() + zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def _unpack(blob: bytes) -> np.ndarray:
    kind = np.dtype(blob[:3].decode())
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob[3:]), "uint8")
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).reshape(-1).view(kind)


def _pack_counts(counts: np.ndarray) -> bytes:
    return _pack(counts.astype("<u4" if counts.max(initial=0) < 1 << 32 else "<u8"))


class _Chunk:
    """Documents under construction: their tokens as numbers into a vocabulary; 0 is the end of a text."""

    def __init__(self):
        self.vocabulary = {_END: 0}
        self.documents, self.trained, self.tokens, self.size = [], [], [], 0

    def add(self, doc_id: object, trained: bool, text: bytes | None) -> None:
        words, known = (text or b"").lower().split(), self.vocabulary
        numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), "<u4", len(words))
        self.documents.append(doc_id)
        self.trained.append(trained)
        self.tokens += [numbers, np.zeros(1, "<u4")]
        self.size += len(words) + 1

    def row(self, deleted: bool) -> pd.DataFrame:
        lengths = np.array([len(words) + 1 for words in self.tokens[::2]], "int64")
        trained = np.array(self.trained, bool)
        return pd.DataFrame({
            "deleted": [deleted], "doc_ids": [self.documents], "trained": [self.trained], "lengths": [lengths],
            "tokens": [_pack(np.concatenate(self.tokens))], "vocabulary": [zstandard.compress(b"\n".join(self.vocabulary), 1)],
            "n_tokens": [self.size], "train_tokens": [int(lengths[trained].sum())], "train_docs": [int(trained.sum())],
        })


def _encoded(docs: DataFrame, trained, deleted) -> DataFrame:
    """The documents in chunks, one row each; those set apart to learn the weights have chunks of their own."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = {False: _Chunk(), True: _Chunk()}
        for batch in batches:
            for doc_id, is_trained, is_deleted, text in zip(*(batch[c] for c in batch)):
                chunks[is_deleted].add(None if pd.isna(doc_id) else doc_id, is_trained, text)
                if chunks[is_deleted].size >= CHUNK_TOKENS:
                    yield chunks[is_deleted].row(is_deleted)
                    chunks[is_deleted] = _Chunk()
        for is_deleted, chunk in chunks.items():
            if chunk.documents:
                yield chunk.row(is_deleted)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", trained, deleted, F.col("text").cast("binary"))
    return rows.mapInPandas(
        encode,
        f"deleted boolean, doc_ids array<{id_type}>, trained array<boolean>, lengths array<long>, tokens binary, "
        "vocabulary binary, n_tokens long, train_tokens long, train_docs long",
    ).withColumn("chunk", F.monotonically_increasing_id())


@dataclass
class _Grams:
    """The distinct words, pairs and triples of a chunk, each in order, and where those of each token stand.

    A text's first token has no triple: the place there is that of a triple that never counts.
    """

    keys: list[np.ndarray]
    places: list[np.ndarray]
    first: np.ndarray
    document: np.ndarray

    @classmethod
    def of(cls, row: pd.Series) -> "_Grams":
        lengths = np.asarray(row["lengths"], "int64")
        first = np.zeros(int(lengths.sum()), bool)
        first[np.cumsum(lengths) - lengths] = True
        words = zstandard.decompress(row["vocabulary"]).split(b"\n")
        word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "<u8", len(words))[_unpack(row["tokens"])]
        pair = mix(np.where(first, _START, np.roll(word, 1)) * np.uint64(0x9E3779B97F4A7C15) + word)
        triple = mix(np.roll(pair, 1) * np.uint64(0xD1342543DE82EF95) + word)
        keys, places = [], []
        for length, hashes in enumerate((word, pair, triple), 1):
            own = (hashes >> np.uint64(64 - KEY_BITS)) & ~np.uint64(3) | np.uint64(length)
            distinct, place = np.unique(own, return_inverse=True)
            keys.append(distinct)
            places.append(place.astype("int32"))
        return cls(keys, places, first, np.repeat(np.arange(len(lengths)), lengths))

    def counts(self, trained: np.ndarray) -> list[np.ndarray]:
        """How often each n-gram occurs in the training documents of the chunk."""
        used = trained[self.document]
        kept = (used, used, used & ~self.first)
        return [np.bincount(p[k], minlength=len(own)) for own, p, k in zip(self.keys, self.places, kept)]

    def cuts(self, slices: int) -> list[np.ndarray]:
        """Where each slice of the key range starts among the words, the pairs and the triples."""
        edges = np.array([(i << KEY_BITS) // slices for i in range(slices)], "uint64")
        return [np.append(np.searchsorted(own, edges), len(own)) for own in self.keys]

    def gathered(self, blobs: list[bytes]) -> list[np.ndarray]:
        """Totals of the words, pairs and triples from the answers of all slices, in order."""
        cuts, totals = self.cuts(len(blobs)), [np.zeros(len(own), "int64") for own in self.keys]
        for i, blob in enumerate(blobs):
            parts = np.split(_unpack(blob), np.cumsum([c[i + 1] - c[i] for c in cuts])[:-1])
            for own, cut, part in zip(totals, cuts, parts):
                own[cut[i] : cut[i + 1]] = part
        return totals


def _asked(chunks: DataFrame, slices: int) -> DataFrame:
    """(slice, chunk, deleted, keys, counts): a chunk's n-grams, cut into slices of the key range."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                grams = _Grams.of(row)
                counts, cuts = grams.counts(np.asarray(row["trained"], bool)), grams.cuts(slices)

                def part(of: list[np.ndarray], i: int) -> np.ndarray:
                    return np.concatenate([own[cut[i] : cut[i + 1]] for own, cut in zip(of, cuts)])

                yield pd.DataFrame({
                    "slice": range(slices), "chunk": row["chunk"], "deleted": row["deleted"],
                    "keys": [_pack(np.diff(part(grams.keys, i), prepend=np.uint64(0))) for i in range(slices)],
                    "counts": [_pack_counts(part(counts, i)) for i in range(slices)],
                })

    columns = ["chunk", "deleted", "trained", "lengths", "tokens", "vocabulary"]
    return chunks.select(*columns).mapInPandas(ask, "slice int, chunk long, deleted boolean, keys binary, counts binary")


def _add_up(asked: pd.DataFrame) -> pd.DataFrame:
    """Corpus totals of a slice's n-grams, for each chunk in the order in which it asked."""
    keys = [np.cumsum(_unpack(k), dtype="uint64") for k in asked["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    all_counts, rest_counts = np.zeros(len(distinct), "int64"), np.zeros(len(distinct), "int64")
    parts = np.split(places, ends)
    for place, blob, deleted in zip(parts, asked["counts"], asked["deleted"]):
        counts = _unpack(blob).astype("int64")
        all_counts[place] += counts
        if not deleted:
            rest_counts[place] += counts
    words = int((((distinct & np.uint64(3)) == 1) & (all_counts > 0)).sum())
    return pd.DataFrame({
        "slice": asked["slice"], "chunk": asked["chunk"], "deleted": asked["deleted"],
        "totals": [_pack_counts((rest_counts if d else all_counts)[p]) for p, d in zip(parts, asked["deleted"])],
        "all_totals": [_pack_counts(all_counts[p]) if d else None for p, d in zip(parts, asked["deleted"])],
        "words": [words] + [0] * (len(asked) - 1),
    })


@dataclass(frozen=True)
class Interpolation:
    """Size of the training text, and the weights of pairs and triples by context frequency."""

    tokens: int
    documents: int
    words: int
    pair_weights: np.ndarray | None = None
    triple_weights: np.ndarray | None = None

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / (self.tokens + 0.5 * (self.words + 1))

    def estimates(self, grams: _Grams, totals: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Per token: the count of its word; frequency range of the context and estimate, for pairs and triples."""
        word, pair, triple = (own[p] for own, p in zip(totals, grams.places))
        pair_context = np.where(grams.first, self.documents, np.roll(word, 1))
        triple_context = np.where(grams.first, 0, np.roll(pair, 1))
        ranges = (np.ceil(np.log2(c + 1.0)).astype("int64") for c in (pair_context, triple_context))
        of_pair, of_triple = pair / np.maximum(pair_context, 1), np.where(grams.first, 0, triple) / np.maximum(triple_context, 1)
        pair_range, triple_range = ranges
        return word, pair_range, of_pair, triple_range, of_triple

    def log_probability(self, grams: _Grams, totals: list[np.ndarray]) -> np.ndarray:
        """log10 of each token's probability after the two before it."""
        word, pair_range, of_pair, triple_range, of_triple = self.estimates(grams, totals)
        a, b = self.pair_weights[pair_range], self.triple_weights[triple_range]
        return np.log10(b * of_triple + (1 - b) * (a * of_pair + (1 - a) * self.word_probability(word)))


def learn_weights(ratio: np.ndarray, ranges: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weight of the higher order for each context-frequency range, by expectation-maximisation.

    ``ratio`` is the higher-order estimate over the lower-order one, seen ``n`` times in held-out text.
    A context never seen has weight 0. Half an observation for and against keeps weights inside (0, 1).
    """
    weights = np.full(66, 0.5)
    weights[0] = 0
    total = np.bincount(ranges, n, minlength=66)
    for _ in range(rounds):
        high = weights[ranges] * ratio
        share = np.bincount(ranges, n * high / (high + 1 - weights[ranges]), minlength=66)
        weights = (share + 0.5) / (total + 1)
        weights[0] = 0
    return weights


def _by_chunk(chunks: DataFrame, answers: DataFrame, work, schema: str) -> DataFrame:
    """Applies ``work(row, grams, answers)`` to every chunk, with the answers in key order."""

    def one(chunk: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        return work(row, _Grams.of(row), own.sort_values("slice"))

    columns = ["chunk", "doc_ids", "trained", "lengths", "tokens", "vocabulary"]
    return chunks.select(*columns).groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(one, schema)


def _levels(ratio: np.ndarray) -> np.ndarray:
    """Ratios as half octaves; 0 has a level of its own."""
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.rint(_STEPS_PER_OCTAVE * np.log2(ratio)), _NEVER).astype("int64")


def _ratio(levels: pd.Series) -> np.ndarray:
    return np.where(levels == _NEVER, 0.0, 2.0 ** (levels / _STEPS_PER_OCTAVE))


def _learned(chunks: DataFrame, answers: DataFrame, rest: Interpolation, model: Interpolation) -> Interpolation:
    """``model`` with weights learned on the documents set apart, against the counts of all others.

    Their tokens are reduced to a histogram of context ranges and rounded ratios, which has a bounded
    number of cells for any corpus; only that reaches the driver.
    """

    def tally(_, grams: _Grams, own: pd.DataFrame) -> pd.DataFrame:
        totals = grams.gathered(list(own["totals"]))
        word, pair_range, of_pair, triple_range, of_triple = rest.estimates(grams, totals)
        p = rest.word_probability(word)
        cells = np.stack((pair_range, _levels(of_pair / p), triple_range, _levels(of_triple / p)), axis=1)
        found = pd.DataFrame(cells, columns=["pair_range", "pair", "triple_range", "triple"])
        return found.groupby(list(found), as_index=False).size().rename(columns={"size": "n"})

    names = ["pair_range", "pair", "triple_range", "triple"]
    counted = _by_chunk(chunks.where("deleted"), answers.where("deleted"), tally, ", ".join(f"{c} long" for c in names) + ", n long")
    seen = counted.groupBy(*names).agg(F.sum("n").alias("n")).toPandas()
    n, pair_range = seen["n"].to_numpy("float64"), seen["pair_range"].to_numpy("int64")
    pairs = learn_weights(_ratio(seen["pair"]), pair_range, n)
    lower = pairs[pair_range] * _ratio(seen["pair"]) + 1 - pairs[pair_range]
    triples = learn_weights(_ratio(seen["triple"]) / lower, seen["triple_range"].to_numpy("int64"), n)
    return Interpolation(model.tokens, model.documents, model.words, pairs, triples)


def score_texts(docs: DataFrame, folds: int = 5, held_out_fold: int = 1) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, text) under a model of the documents outside one fold.

    Tokens are the lower-cased (A to Z only) words between white space, then one end. Returns per row:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (by word
    frequencies alone) and score. Null and empty texts hold only the end. Rows with a null id take part in
    training; repeated rows each count and get the same scores. An empty table gives an empty result, and
    without any training text every score is that of unseen words. Other columns are ignored.
    """
    held_out = in_fold(F.col("doc_id"), folds, held_out_fold)
    deleted = ~held_out & F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(DELETED_SHARE)) == 0, F.lit(False))
    chunks = materialize(_encoded(docs, (~held_out).alias("trained"), deleted.alias("deleted")), "chunks")
    sizes = {
        r["deleted"]: r
        for r in chunks.groupBy("deleted").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "train_tokens", "train_docs")]).collect()
    }
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"
    )
    slices = 1 + sum(2 * r["n_tokens"] for r in sizes.values()) // SLICE_KEYS
    answers = materialize(
        _asked(chunks, slices).groupBy("slice").applyInPandas(
            _add_up, "slice int, chunk long, deleted boolean, totals binary, all_totals binary, words long"
        ),
        "answers",
    )
    words = answers.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    rest, every = (
        Interpolation(sum(r["train_tokens"] for r in part), sum(r["train_docs"] for r in part), words)
        for part in ([r for d, r in sizes.items() if not d], list(sizes.values()))
    )
    model = _learned(chunks, answers, rest, every)

    def score(row: pd.Series, grams: _Grams, own: pd.DataFrame) -> pd.DataFrame:
        totals = grams.gathered([t if a is None else a for t, a in zip(own["totals"], own["all_totals"])])
        count = totals[0][grams.places[0]]

        def by_document(x: np.ndarray) -> np.ndarray:
            return np.bincount(grams.document, x, minlength=len(row["lengths"]))

        return pd.DataFrame({
            "doc_id": row["doc_ids"], "held_out": ~np.asarray(row["trained"], bool), "n_tokens": row["lengths"],
            "n_known": by_document(count > 0).astype("int64"), "train_tokens": model.tokens,
            "base_score": by_document(np.log10(model.word_probability(count))),
            "score": by_document(model.log_probability(grams, totals)),
        })

    return _by_chunk(chunks, answers, score, schema)
