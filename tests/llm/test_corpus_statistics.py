"""Filter audit, language model and centroid clusters against plain versions on small, odd rows."""

import hashlib
import math
from collections import Counter
from itertools import permutations
from zlib import crc32

import pytest

from listenwise.llm import filter_audit, language_model
from listenwise.llm.centroids import centroid_clusters
from listenwise.llm.tries import TextTrie, separators

DOCS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def _words(text):
    return [w for w in (text or "").replace("\r", " ").replace("\t", " ").replace("\n", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]


def test_trie_keeps_the_smallest_id_of_each_text():
    texts = [b"", b"a", b"ab" * 50, b"ab" * 50 + b"c", b"ab" * 49, b"b", b"ab" * 50, b"", b"a"]
    trie = TextTrie()
    ends = [trie.insert(t, 100 - i) for i, t in enumerate(texts)]
    assert [e.least for e in ends] == [min(100 - j for j, u in enumerate(texts) if u == t) for t in texts]
    assert len(set(ends)) == len(set(texts))


def test_separators_are_short_and_never_part_equal_texts():
    texts = [b"same start, " + bytes([c]) * 30 for c in b"abcdefgh"] * 3 + [b"z" * 1000] * 20
    cuts = separators(texts, 8)
    assert cuts == sorted(set(cuts)) and all(len(c) <= 13 for c in cuts)


def _plain_audit(docs, labels):
    least = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    judged = []
    for doc_id, text, source in docs:
        text = text or ""
        words = _words(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and least[text] < doc_id,
        }
        marks = [(q, t) for i, q, t in labels if i == doc_id and i is not None]
        judged.append((source or "", fails, any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)))
    rows, total = {}, Counter()
    for part in {j[0] for j in judged}:
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                gone = [j for j in left if j[1][f]]
                left = [j for j in left if not j[1][f]]
                failing = [j for j in judged if j[0] == part and j[1][f]]
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone),
                    sum(sum(j[1].values()) == 1 for j in failing), sum(j[2] for j in gone), sum(j[3] for j in gone),
                ]
                total[part, f] += len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def _audit_rows():
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #", long.replace("w", "W"), "few words", "few words", None, "", "a " * 300, "É x|y", long, "A" * 5000]
    docs = [(i, t, ["a", "b", None][i % 3]) for i, t in enumerate(texts)]
    docs += [(None, long, "a"), (None, "few words", None), (4, "few words", "b"), (4, "few words", "b"), (-1, "few words", "c")]
    return docs, [(1, 1, 0), (1, 0, 1), (4, 1, None), (5, None, 1), (8, 1, 1), (None, 1, 1), (99, 1, 1)]


@pytest.mark.parametrize("range_bytes,most", [(32_000_000, 1000), (400, 1000), (400, 3)])
def test_filter_audit_equals_filtering_in_every_order(spark, monkeypatch, range_bytes, most):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(filter_audit, "MOST_RANGES", most)
    docs, labels = _audit_rows()
    frame = spark.createDataFrame([(*d, "x", 7) for d in docs], DOCS + ", part string, failed int").repartition(5)
    found = filter_audit.filter_audit(frame, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _plain_audit(docs, labels)
    assert len(found) == 600 * 4


def test_filter_audit_of_no_documents_is_empty(spark):
    assert filter_audit.filter_audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def _model_rows():
    docs = [(i, " ".join(["the", "Cat" if i % 3 else "dog", "sat", f"w{i % 7}", "on the mat"][: 1 + i % 6])) for i in range(60)]
    return docs + [(60, None), (61, ""), (62, " \t\n"), (63, "never seen before ÀB"), (7, docs[7][1]), (None, "the cat"), (64, "word " * 3000)]


def test_language_model_counts_and_base_score_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 50)
    monkeypatch.setattr(language_model, "SLICE_KEYS", 300)
    docs = _model_rows()
    tokens = [[*("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in _words(t)), None] for _, t in docs]
    held = [i is not None and crc32(str(i).encode()) % 5 == 1 for i, _ in docs]
    counts = Counter(t for own, out in zip(tokens, held) if not out for t in own)
    n, v = sum(counts.values()), len(counts)
    expected = sorted(
        (str(i), out, len(own), sum(counts[t] > 0 for t in own), n,
         round(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own), 6))
        for (i, _), own, out in zip(docs, tokens, held)
    )
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, chunk int, deleted string").repartition(3)
    found = language_model.score_texts(frame).collect()
    assert sorted((str(r[0]), *r[1:5], round(r[5], 6)) for r in found) == expected
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)


def test_language_model_probabilities_of_all_next_words_sum_to_one():
    """After the first word of a text, the chances of every known word, the end and an unknown word add up to 1."""
    import numpy as np

    ranges = np.linspace(0, 0.9, 66)
    model = language_model.Interpolation(100, 10, 4, ranges, ranges / 2)
    first_word, after_start = 40, 7
    places = [np.array([0, 1])] * 3
    next_words = [(40, 20, 4), (30, 15, 3), (25, 5, 0), (5, 0, 0), (0, 0, 0)]  # counts of word, pair and triple
    chances = []
    for word, pair, triple in next_words:
        grams = language_model._Grams([], places, np.array([True, False]), np.array([0, 0]))
        totals = [np.array([first_word, word]), np.array([after_start, pair]), np.array([0, triple])]
        chances.append(10 ** model.log_probability(grams, totals)[1])
    assert sum(chances) == pytest.approx(1)


def test_expectation_maximisation_finds_the_likeliest_weight():
    import numpy as np

    ratio, n = np.array([0.0, 0.5, 4.0, 30.0]), np.array([40.0, 30.0, 20.0, 10.0])
    weight = language_model.learn_weights(ratio, np.full(4, 3), n, 2000)[3]
    grid = np.linspace(0.001, 0.999, 999)
    best = grid[np.argmax([(n * np.log(w * ratio + 1 - w)).sum() for w in grid])]
    assert weight == pytest.approx(best, abs=0.01)


def test_language_model_prefers_texts_like_the_training_text(spark):
    docs = [(i, f"the cat sat on the mat number{i}") for i in range(400)]
    held = [i for i in range(1000, 1100) if crc32(str(i).encode()) % 5 == 1][:2]
    docs += [(held[0], "the cat sat on the mat"), (held[1], "mat the on sat cat the")]
    scores = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    a, b = scores[held[0]], scores[held[1]]
    assert a["base_score"] == pytest.approx(b["base_score"])
    assert a["score"] > a["base_score"] + 2 and a["score"] > b["score"] + 2


def test_language_model_of_no_documents_is_empty(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _plain_clusters(vectors, k, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    seeds = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in seeds[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[place(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    placed = [(i, *place(v)) for i, v in kept]
    inertia = Counter()
    for _, d, j in placed:
        inertia[j] += d
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, j, d, inertia[j], sum(inertia.values()), shas[j]) for i, d, j in placed), key=repr)


def test_centroid_clusters_equal_exact_arithmetic(spark):
    import random

    draw = random.Random(3)
    vectors = [(i, [draw.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(120)]
    vectors += [(200 + i, [0.5, -0.5, 0.25, -0.001]) for i in range(30)] + [(5, vectors[5][1]), (None, [1.0, 1.0, 1.0, 1.0])]
    vectors += [(300, None), (301, []), (302, [1.0] * 3), (303, [1.0, None, 1.0, 1.0]), (304, [float("nan")] * 4), (305, [float("-inf"), 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, cluster string")
    for k in (1, 5, 500):
        found = centroid_clusters(frame, k=k, rounds=3, dimensions=4)
        assert sorted(map(tuple, found.collect()), key=repr) == _plain_clusters(vectors, k, 3, 4)


def test_centroid_clusters_without_complete_vectors_are_empty(spark):
    frame = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    found = centroid_clusters(frame)
    assert found.count() == 0 and found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
