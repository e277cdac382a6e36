"""Samples several distinct ways to cut a text into the pieces of a SentencePiece vocabulary.

Method: Gumbel top-k sampling without replacement. Every segmentation of a text has a probability,
and a random Gumbel number added to its logarithm; the k segmentations with the largest sums are k
draws without replacement. They are found by best-first search over the lattice of pieces. A node of
the search stands for all segmentations that share a beginning, and the largest perturbed value among
them is drawn directly from their total probability, so only the parts that lead to an answer are
opened. All segmentations take part, however unlikely.

Pieces do not cross from one word to the next, so the lattice is built once for the distinct words of
many texts, and the texts are paths through it.

Random numbers follow from the row's key: the same key and text give the same samples on any cluster.

Stored pieces can be turned back into their texts.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenwise.llm.shingles import mix

SPACE = "▁"
_MARK = SPACE.encode()
SAMPLES = 2
# Texts share a lattice until they have so many characters together; a longer text has its own.
LATTICE_CHARS = 500_000

# A word is a run of space marks and what follows it.
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
# Probabilities are summed as whole numbers of this share, so that sums do not depend on their order.
_UNIT = 1 << 32
# Slots of the table that holds the tree of pieces: several for each of its steps.
_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS
# Shares too small to tell from rounding count as this much, so that nothing becomes impossible.
_LEAST = 1e-15


@dataclass(frozen=True)
class Vocabulary:
    """Piece texts by id; ``byte_ids`` has the id of each byte's own piece, ``unused`` the ids no text gets."""

    names: tuple[str, ...]
    byte_ids: tuple[int, ...]
    unused: frozenset[int]

    @cached_property
    def spelled(self) -> tuple[bytes, ...]:
        """The bytes that each piece stands for."""
        of_bytes = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        return tuple(of_bytes.get(i) or name.encode() for i, name in enumerate(self.names))

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All spelled bytes in a row, and where each piece's begin and how many they are."""
        sizes = np.array([len(x) for x in self.spelled])
        return np.frombuffer(b"".join(self.spelled), "uint8"), np.cumsum(sizes) - sizes, sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation: exactly the one that was cut."""
        return self.decoded_bytes(ids).decode("utf-8", "replace")

    def decoded_bytes(self, ids: np.ndarray) -> bytes:
        data, begins, sizes = self._table
        size = sizes[ids]
        ends = np.cumsum(size)
        places = np.arange(ends[-1] if len(ids) else 0) + np.repeat(begins[ids] - ends + size, size)
        # A text begins with a space mark that was added to it.
        return data[places].tobytes()[len(_MARK) :].replace(_MARK, b" ")


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    by_byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    unused = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    return Vocabulary(tuple(model.id_to_piece(i) for i in ids), tuple(by_byte[b] for b in range(256)), unused)


class PieceTree:
    """Finds all pieces that start at each of many places, one character further at a time."""

    def __init__(self, vocabulary: Vocabulary):
        steps: dict[int, int] = {}
        piece_at = {}
        for i, name in enumerate(vocabulary.names):
            if i not in vocabulary.unused:
                node = 0
                for char in name:
                    node = steps.setdefault(node << 21 | ord(char), len(steps) + 1)
                piece_at[node] = i
        # A hash table: a step that finds its slot taken goes to the next free one.
        keys, nodes = (np.fromiter(x, "int64", len(steps)) for x in (steps.keys(), steps.values()))
        self.steps, self.nodes = np.full(_SLOTS, -1), np.zeros(_SLOTS, "int64")
        slots = self._slots(keys)
        while len(keys):
            free = self.steps[slots] < 0
            self.steps[slots[free]], self.nodes[slots[free]] = keys[free], nodes[free]
            left = self.steps[slots] != keys
            keys, nodes, slots = keys[left], nodes[left], (slots[left] + 1) % _SLOTS
        self.piece = np.full(len(steps) + 1, -1, dtype="int64")
        self.piece[list(piece_at)] = list(piece_at.values())
        self.byte_ids = np.array(vocabulary.byte_ids)
        # The vocabulary ranks pieces without giving probabilities: by Zipf's law these fall as one over the rank.
        weights = 1 / (np.arange(len(vocabulary.names)) + 3)
        self.log_p = np.log(weights / weights.sum())

    @staticmethod
    def _slots(steps: np.ndarray) -> np.ndarray:
        return ((steps.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype("int64")

    def _next(self, steps: np.ndarray) -> np.ndarray:
        """The node that each step leads to, or 0 if there is none."""
        slots = self._slots(steps)
        at = self.steps[slots]
        nodes = np.where(at == steps, self.nodes[slots], 0)
        open_ = ((at != steps) & (at >= 0)).nonzero()[0]
        while len(open_):
            slots[open_] = (slots[open_] + 1) % _SLOTS
            at = self.steps[slots[open_]]
            hit = at == steps[open_]
            nodes[open_[hit]] = self.nodes[slots[open_[hit]]]
            open_ = open_[~hit & (at >= 0)]
        return nodes

    def find(self, chars: np.ndarray, closed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece in ``chars`` that covers no ``closed`` place."""
        nothing = np.empty(0, "int64")
        found = [(nothing, nothing, nothing)]
        at = np.arange(len(chars))
        node, length = np.zeros(len(chars), dtype="int64"), 0
        while len(at):
            going = ~closed[at + length]
            at, node = at[going], node[going]
            node = self._next(node << 21 | chars[at + length])
            known = node > 0
            at, node, length = at[known], node[known], length + 1
            whole = self.piece[node] >= 0
            found.append((at[whole], at[whole] + length, self.piece[node[whole]]))
        return tuple(np.concatenate(column) for column in zip(*found))


@lru_cache(maxsize=2)
def piece_tree(vocabulary: Vocabulary) -> PieceTree:
    """The tree of this process; tasks that reuse a Python worker share it."""
    return PieceTree(vocabulary)


class WordLattice:
    """All segmentations of some words, as edges from place to place; ``starts`` has the first place of each word.

    A character without a piece of its own can be written as its bytes; such an edge has piece -1.
    """

    def __init__(self, tree: PieceTree, words: list[str]):
        self.tree = tree
        sizes = np.fromiter(map(len, words), "int64", len(words)) + 1
        last = np.cumsum(sizes) - 1
        self.starts = last - sizes + 1
        # One place after each word closes it.
        self.chars = np.frombuffer("".join(w + " " for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype("int64")
        self.closed = np.zeros(len(self.chars), dtype=bool)
        self.closed[last] = True
        start, end, piece = tree.find(self.chars, self.closed)
        bare = ~self.closed
        bare[start[end == start + 1]] = False
        bare = np.flatnonzero(bare)
        start, end = np.concatenate((start, bare)), np.concatenate((end, bare + 1))
        piece = np.concatenate((piece, np.full(len(bare), -1)))
        order = np.argsort(start, kind="stable")
        self.start, self.end, self.piece = start[order], end[order], piece[order]
        self.first = np.searchsorted(self.start, np.arange(len(self.chars) + 1))
        self.log_share = self._shares(np.repeat(last, sizes))
        self.running = np.concatenate(([0], np.cumsum((np.exp(self.log_share) * _UNIT).astype("int64"))))
        # Whether other edges leave the same place, and their share.
        self.forked = (self.first[1:] - self.first[:-1] > 1)[self.start]
        self.log_rest = np.log(np.maximum(-np.expm1(self.log_share), _LEAST))

    def _shares(self, last: np.ndarray) -> np.ndarray:
        """Log-probability of each edge among those that leave the same place, given all that can follow it."""
        log_p = self.tree.log_p[self.piece]
        bare = np.flatnonzero(self.piece < 0)
        # Each byte of a character without a piece costs as much as the rarest piece.
        log_p[bare] *= 1 + np.searchsorted([0x80, 0x800, 0x10000], self.chars[self.start[bare]], side="right")
        # From the ends of the words backwards, all words together.
        left = last[self.start] - self.start
        left = left.astype(np.min_scalar_type(left.max(initial=0)))
        order = np.argsort(left, kind="stable")
        start = self.start[order]
        places = np.flatnonzero(np.diff(start, prepend=-1))
        steps = np.searchsorted(left[order[places]], np.arange(1, int(left.max(initial=0)) + 2)).tolist()
        bounds = np.append(places, len(order))
        total = np.zeros(len(self.chars))
        for low, high in zip(steps, steps[1:]):
            here = order[bounds[low] : bounds[high]]
            paths = log_p[here] + total[self.end[here]]
            total[start[places[low:high]]] = np.logaddexp.reduceat(paths, places[low:high] - bounds[low])
        return log_p + total[self.end] - total[self.start]

    def _step(self, places: np.ndarray, random: np.ndarray) -> np.ndarray:
        """An edge from each of ``places``, drawn by probability."""
        low, high = self.first[places], self.first[places + 1]
        base = self.running[low]
        drawn = base + (random * (self.running[high] - base)).astype("int64")
        # Mostly it is the longest piece, which comes last.
        edges = high - 1
        others = (drawn < self.running[edges]).nonzero()[0]
        edges[others] = self.running.searchsorted(drawn[others], side="right") - 1
        return edges

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A path through each of ``words`` (numbers of words), drawn by probability: all edges, and where each word's begin.

        ``keys`` are 64-bit numbers that settle the draws of each word.
        """
        found, owners = [], []
        places, owner, step = self.starts[words], np.arange(len(words)), 0
        while len(places):
            step += 1
            random = (mix(keys[owner] + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)) * 2.0**-53
            edges = self._step(places, random)
            found.append(edges)
            owners.append(owner)
            places = self.end[edges]
            going = ~self.closed[places]
            places, owner = places[going], owner[going]
        if not found:
            return np.empty(0, "int64"), np.zeros(1, "int64")
        owners = np.concatenate(owners)
        return np.concatenate(found)[np.argsort(owners, kind="stable")], np.append(0, np.bincount(owners, minlength=len(words)).cumsum())

    def sample(self, draws: list[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator) -> tuple[list[tuple[np.ndarray, float, float]], float]:
        """Distinct segmentations of a text: (edges, log-probability, perturbed value), best value first.

        Also returns the value of the best one left out, or minus infinity. ``draws`` has a path through each of
        the text's words for every segmentation wanted, as from ``draw``. The search keeps open nodes by their
        largest perturbed value. Opening the best one runs to an answer: the value stays with one edge at each
        place, drawn by probability, and the other edges become nodes with smaller values.
        """
        answers: list[tuple[np.ndarray, float, float]] = []
        # A node: -value, a tie-breaker, edges decided, the word where it goes on and the place in it, log-probability
        # so far, and the edges at this place that belong to other nodes.
        nodes = [(-rng.gumbel(), 0, np.empty(0, "int64"), -1, 0, 0.0, ())]
        made = 1
        for path, begins in draws:
            if not nodes:
                break
            minus_value, _, before, word, place, spent, taken = heapq.heappop(nodes)
            inside = []
            if taken:
                free = [e for e in range(self.first[place], self.first[place + 1]) if e not in taken]
                shares = np.exp(self.log_share[free])
                pick = min(int(np.searchsorted(np.cumsum(shares), rng.random() * shares.sum(), side="right")), len(free) - 1)
                if len(free) > 1:
                    log_p = spent + math.log(max(np.delete(shares, pick).sum(), _LEAST))
                    value = np.logaddexp(minus_value, -log_p - rng.gumbel())
                    heapq.heappush(nodes, (value, made, before, word, place, spent, (*taken, free[pick])))
                    made += 1
                before, spent = np.append(before, free[pick]), spent + self.log_share[free[pick]]
                place = self.end[free[pick]]
                while not self.closed[place]:
                    inside.append(int(self._step(np.array([place]), rng.random(1))[0]))
                    place = self.end[inside[-1]]
            edges = np.concatenate((np.array(inside, "int64"), path[begins[word + 1] :]))
            log_share = self.log_share[edges]
            sums = spent + np.concatenate(([0.0], log_share.cumsum()))
            answers.append((np.concatenate((before, edges)), float(sums[-1]), -minus_value))
            # The other edges at a place are one node until it is opened.
            forks = self.forked[edges].nonzero()[0]
            values = -sums[forks] - self.log_rest[edges[forks]] - rng.gumbel(size=len(forks))
            wanted = len(draws) - len(answers) + 1
            best = values.argpartition(wanted - 1)[:wanted] if len(values) > wanted else np.arange(len(values))
            for value, i in zip(values[best].tolist(), forks[best].tolist()):
                # A Gumbel number on condition that it stays below the node's value.
                value = np.logaddexp(minus_value, value)
                own = word if i < len(inside) else int(np.searchsorted(begins, i - len(inside) + begins[word + 1], side="right")) - 1
                heapq.heappush(nodes, (value, made, np.concatenate((before, edges[:i])), own, int(self.start[edges[i]]), sums[i], (int(edges[i]),)))
                made += 1
        return answers, -nodes[0][0] if nodes else -math.inf

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of a path; characters without a piece become the ids of their bytes."""
        pieces = self.piece[edges]
        bare = np.flatnonzero(pieces < 0)
        if not len(bare):
            return pieces
        spelled = [chr(c).encode("utf-8", "replace") for c in self.chars[self.start[edges[bare]]].tolist()]
        times = np.ones(len(pieces), dtype="int64")
        times[bare] = [len(s) for s in spelled]
        pieces = np.repeat(pieces, times)
        pieces[pieces < 0] = self.tree.byte_ids[np.frombuffer(b"".join(spelled), "uint8")]
        return pieces


def _chunks(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts that share a lattice."""
    first, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text or "") > LATTICE_CHARS:
            yield slice(first, i)
            first, chars = i, 0
        chars += len(text or "")
    if first < len(texts):
        yield slice(first, len(texts))


def sampled_pieces(rows: DataFrame, model_path: str, k: int = SAMPLES, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """Up to ``k`` distinct segmentations of each text of ``rows`` (key, text), likeliest draw first.

    Returns (key, sample, n_pieces, pieces, log_prob, inclusion, text_crc32): ``pieces`` holds the ids as
    little-endian unsigned 16-bit numbers, and ``text_crc32`` is a checksum of the text that they decode to. ``inclusion`` is the probability that a segmentation is among the draws, given
    the value of the first draw left out; dividing by it makes sums over samples unbiased. Texts with fewer
    segmentations than ``k`` return them all, with an inclusion of 1. A null or empty text has one segmentation
    without pieces. Repeated rows get the same samples. Other columns are ignored.
    """

    vocabulary = read_vocabulary(model_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = piece_tree(vocabulary)
        for batch in batches:
            keys, texts = batch[key].tolist(), batch["text"].tolist()
            for part in _chunks(texts):
                split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[part]]
                numbers, distinct = pd.factorize(np.array([w for words in split for w in words], dtype=object))
                sizes = np.array([len(words) for words in split])
                ends = np.cumsum(sizes)
                lattice = WordLattice(tree, distinct.tolist())
                own = np.array([zlib.crc32(str(row_key).encode()) for row_key in keys[part]], "uint64")
                in_text = np.arange(len(numbers)) - np.repeat(ends - sizes, sizes)
                word_keys = mix(np.repeat(own << np.uint64(32), sizes) + in_text.astype("uint64") + np.uint64(seed))
                paths = [lattice.draw(numbers, mix(word_keys + np.uint64(i))) for i in range(k)]
                out = []
                for row_key, low, high in zip(keys[part], ends - sizes, ends):
                    rng = np.random.default_rng([seed, zlib.crc32(str(row_key).encode())])
                    draws = [(path[begins[low] : begins[high]], begins[low : high + 1] - begins[low]) for path, begins in paths]
                    drawn, limit = lattice.sample(draws, rng)
                    for sample, (edges, log_p, _) in enumerate(drawn):
                        ids = lattice.ids(edges)
                        inclusion = -math.expm1(-math.exp(min(700.0, log_p - limit))) if limit > -math.inf else 1.0
                        out.append((row_key, sample, len(ids), ids.astype("<u2").tobytes(), log_p, inclusion, zlib.crc32(vocabulary.decoded_bytes(ids))))
                yield pd.DataFrame(out, columns=[key, "sample", "n_pieces", "pieces", "log_prob", "inclusion", "text_crc32"])

    key_type = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInPandas(
        cut, f"`{key}` {key_type}, sample int, n_pieces long, pieces binary, log_prob double, inclusion double, text_crc32 long"
    )


def decoded_text(pieces: Column, model_path: str) -> Column:
    """The text of each segmentation in a column of ``pieces`` as ``sampled_pieces`` returns it; null for null."""
    vocabulary = read_vocabulary(model_path)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if p is None else vocabulary.decode(np.frombuffer(p, "<u2")) for p in batch], dtype=object)

    return F.pandas_udf(decode, "string")(pieces)
