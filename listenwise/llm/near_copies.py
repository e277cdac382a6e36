"""Finds near duplicates: documents that share most of their five-word shingles.

Method: improved consistent weighted sampling. Each shingle weighs its TF-IDF; a sample of a
document is one shingle with a quantised weight, and two documents draw the same sample with a
probability equal to their weighted Jaccard similarity. Documents that agree in all samples of a band
share a bucket. Within a bucket, similarities are computed on the whole texts, but only until every document is
either linked to the others or has been compared with them: no list of pairs is ever stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenwise.llm.components import connected_components
from listenwise.llm.shingles import FREQUENCY_BUCKETS, document_frequencies, mix, shingles
from listenwise.session import materialize

THRESHOLD = 0.8
# At a similarity of 0.8, 16 bands of 4 samples miss 2 pairs in 10,000.
BANDS, BAND_ROWS = 16, 4
# A large family of near copies makes its own shingles common. A small spread of weights keeps its
# members as similar by weight as they are by count.
IDF_SPREAD = 0.3
# Shingles in a smaller share of all documents have the full weight. The share is well above what a frequency
# bucket gathers from rare shingles, whatever the size of the corpus.
COMMON_SHARE = 0.02
# Of the 64 samples, so many must agree before two texts are compared. Texts with a similarity of 0.8
# fall below with a probability of about one in a million.
LEAST_AGREEING = 32
# Documents and characters of a bucket that are compared in one place. Larger buckets are dealt out.
GROUP_MEMBERS, GROUP_CHARS = 2000, 30_000_000

_LEVELS = 1 << 16


def _gamma_levels() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, at the middle of 65,536 equal shares."""
    x = np.concatenate(([0.0], np.geomspace(1e-4, 40, 20_000)))
    return np.interp((np.arange(_LEVELS) + 0.5) / _LEVELS, -np.expm1(-x) - x * np.exp(-x), x)


_GAMMA = _gamma_levels()
_R, _LOG_C = _GAMMA.astype("float32"), np.log(_GAMMA).astype("float32")
_SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15))[:, None]


@dataclass(frozen=True)
class Weights:
    """Weight of each shingle in a document: damped term frequency times inverse document frequency."""

    idf: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> "Weights":
        table, documents = document_frequencies(docs)
        rarity = np.clip(np.log(np.maximum(table, 1) / max(documents, 1)) / np.log(COMMON_SHARE), 0, 1)
        return cls((1 + IDF_SPREAD * rarity).astype("float32"))

    def weigh(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles in order, and their weights."""
        found, times = np.unique(shingles(text), return_counts=True)
        idf = self.idf[(found & np.uint64(FREQUENCY_BUCKETS - 1)).astype("int64")]
        return found, idf * (1 + np.log(times, dtype="float32"))


def samples(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit sample per seed of a weighted set that is not empty."""
    log_w = np.log(weights)
    best = np.full(len(_SEEDS), np.inf, dtype="float32")
    drawn = np.zeros(len(_SEEDS), dtype="uint64")
    rows = np.arange(len(_SEEDS))
    for i in range(0, len(found), 1024):
        part = found[i : i + 1024]
        bits = (part ^ _SEEDS) * np.uint64(0xBF58476D1CE4E5B9)
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0x94D049BB133111EB)
        r = _R[bits >> np.uint64(48)]
        shift = ((bits >> np.uint64(32)) & np.uint64(0xFFFF)).astype("float32") / _LEVELS
        level = np.floor(log_w[i : i + 1024] / r + shift)
        value = _LOG_C[(bits >> np.uint64(16)) & np.uint64(0xFFFF)] - r * (level - shift + 1)
        at = value.argmin(axis=1)
        lowest = value[rows, at]
        better = lowest < best
        best[better] = lowest[better]
        chosen = part[at] + level[rows, at].astype("int64").astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
        drawn[better] = chosen[better]
    return drawn


def bands(drawn: np.ndarray) -> np.ndarray:
    """One hash per band of the samples; equal hashes mean equal samples in the same band."""
    drawn = drawn.reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype="uint64")
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(31) + drawn[:, k])
    return key.view("int64")


def marks(drawn: np.ndarray) -> bytes:
    """One byte per sample, to estimate similarities without the texts."""
    return (mix(drawn) & np.uint64(0xFF)).astype("uint8").tobytes()


def links_within(marked: list[bytes], texts: list[str], weights: Weights, threshold: float) -> list[tuple[int, int]]:
    """Links that join all texts of a group which are at least ``threshold`` similar, directly or through others.

    Each step compares one text with all others at once. The first is the one with most candidates, as a
    rule the original of the copies; texts that are linked to it need no step of their own, since all others
    are compared with them.
    """
    n = len(marked)
    samples_of = np.frombuffer(b"".join(marked), "uint8").reshape(n, -1)
    agreeing = np.zeros((n, n), "uint8")
    for column in samples_of.T:
        agreeing += column[:, None] == column
    candidates = agreeing >= LEAST_AGREEING
    np.fill_diagonal(candidates, False)
    if not candidates.any():
        return []
    weighed = [weights.weigh(t) for t in texts]
    starts = np.cumsum([0, *(len(found) for found, _ in weighed)])
    owner = np.repeat(np.arange(n), np.diff(starts))
    shingle = np.unique(np.concatenate([found for found, _ in weighed]), return_inverse=True)[1]
    weight = np.concatenate([w for _, w in weighed]).astype("float64")
    total, own = np.bincount(owner, weight, n), np.zeros(shingle.max() + 1)
    group, links = np.arange(n), []
    centre = int(candidates.sum(axis=1).argmax())
    for a in [centre, *(i for i in range(n) if i != centre)]:
        others = np.flatnonzero(candidates[a] & (group != group[a]))
        if not len(others) or (a != centre and group[a] == group[centre]):
            continue
        part = slice(starts[a], starts[a + 1])
        own[shingle[part]] = weight[part]
        shared = np.bincount(owner, np.minimum(weight, own[shingle]), n)
        own[shingle[part]] = 0
        for b in others[(shared / (total[a] + total - shared))[others] >= threshold]:
            if group[b] != group[a]:
                links.append((a, int(b)))
                group[group == group[b]] = group[a]
    return links


def _signed(docs: DataFrame, weights: Weights) -> DataFrame:
    """(doc_id, node, bands, marks, chars): node is the digest of the text, so exact copies are one node."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weighed = (weights.weigh(t) for t in batch["text"])
            drawn = [samples(*w) if len(w[0]) else None for w in weighed]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "node": batch["node"],
                "bands": [[] if d is None else bands(d) for d in drawn],
                "marks": [None if d is None else marks(d) for d in drawn],
                "chars": batch["chars"],
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("node"), "text", F.length("text").alias("chars"))
    return rows.mapInPandas(sign, f"doc_id {id_type}, node binary, bands array<long>, marks binary, chars long")


def _buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, node, band, chars) of the buckets with several members; buckets with the same members count once."""
    members = nodes.select("node", "chars", F.posexplode("bands").alias("band", "bucket"))
    sets = members.groupBy("bucket", "band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")
    ).where("n > 1")
    once = sets.groupBy("n", "x", "y").agg(F.min(F.struct("band", "bucket")).alias("kept")).select("kept.bucket")
    return members.join(once, "bucket").select("bucket", "node", "band", "chars")


def _dealt(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bucket, part, node), and the buckets with more than one part.

    A bucket too large for one place is dealt into parts, all of which also get its smallest node.
    """
    sizes = members.groupBy("bucket").agg(
        (F.lit(1) + F.greatest(F.count("*") / GROUP_MEMBERS, F.sum("chars") / GROUP_CHARS).cast("int")).alias("parts"),
        F.min("node").alias("hub"))
    hub = F.col("node") == F.col("hub")
    part = F.pmod(F.xxhash64("node", "bucket"), F.col("parts"))
    dealt = members.join(sizes, "bucket").select(
        "bucket", "node",
        F.explode(F.when(hub, F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).otherwise(F.array(part))).alias("part"))
    return dealt, sizes.where("parts > 1").select("bucket")


def _linked(dealt: DataFrame, texts: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """Links (a, b) between nodes that share a part of a bucket."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, group = None, []

        def links() -> pd.DataFrame:
            found = links_within([m for _, m, _ in group], [t for *_, t in group], weights, threshold) if len(group) > 1 else []
            return pd.DataFrame([(group[a][0], group[b][0]) for a, b in found], columns=["a", "b"])

        for batch in batches:
            for bucket, part, *member in zip(*(batch[c] for c in ("bucket", "part", "node", "marks", "text"))):
                if place != (bucket, part):
                    yield links()
                    place, group = (bucket, part), []
                group.append(member)
        yield links()

    together = dealt.join(texts, "node").repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    return together.mapInPandas(compare, "a binary, b binary")


def near_copy_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id.

    class_id is the smallest doc_id of a group of exact and near copies. Links are transitive. Texts
    without a word, and null texts, are alone in their class; so are rows with a null id. Columns
    other than doc_id and text are ignored.

    A bucket that is too large for one place is searched in parts that share one member. If that leaves several
    classes in it, it is split by each later band in turn, so similar texts still meet: texts with a similarity
    of 0.8 share two bands or more with a probability of 0.997.
    """
    weights = Weights.of(docs)
    signed = materialize(_signed(docs, weights), "signed")
    nodes = signed.where(F.size("bands") > 0).groupBy("node").agg(
        F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("bands", "marks", "chars")]
    )
    members = materialize(_buckets(nodes), "members")
    wanted = nodes.join(members.select("node").distinct(), "node").select("node", "first_id", "marks")
    texts = materialize(
        docs.select(F.col("doc_id").alias("first_id"), "text")
        .join(wanted, "first_id")
        .where(F.unhex(F.md5("text")) == F.col("node"))
        .select("node", "marks", "text")
        .dropDuplicates(["node"]),
        "texts",
    )
    links = None
    while True:
        dealt, crowded = _dealt(members)
        found = materialize(_linked(dealt, texts, weights, threshold), "links")
        links = found if links is None else links.union(found)
        classes = connected_components(links)
        rest = members.join(crowded, "bucket").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        apart = rest.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        later = F.filter(
            F.transform("bands", lambda band, i: F.struct(F.xxhash64("bucket", band).alias("bucket"), i.alias("band"))),
            lambda x: x["band"] > F.col("band"))
        members = materialize(
            rest.join(apart.select("bucket"), "bucket").join(nodes.select("node", "bands"), "node")
            .select("node", "chars", F.explode(later).alias("next")).select("next.bucket", "node", "next.band", "chars"),
            "members")
        if members.isEmpty():
            break
    labelled = nodes.select("node", "first_id").join(classes, "node", "left")
    labelled = labelled.select("node", "first_id", F.coalesce("class", "node").alias("class"))
    lowest = labelled.groupBy("class").agg(F.min("first_id").alias("class_id"))
    by_node = labelled.join(lowest, "class").select("node", "class_id")
    return signed.select("doc_id", "node").join(by_node, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )
