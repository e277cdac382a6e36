"""Small made-up rows, odd ones included, against brute-force versions of the text operators."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from listenwise.llm import (
    articles,
    compression,
    language,
    near_copies,
    nearest,
    packing,
    rules,
    segmentation,
    toxicity,
    urls,
)
from listenwise.llm.jobs import PIECE_MODEL, WORD_TOKENIZER, sampled_pieces_job, tokenizer_path
from listenwise.llm.shingles import shingles

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=1):
    return spark.createDataFrame([(first + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


# Null, empty, blank, short, repeated and long texts.
ODD = [None, "", " \n\t", "one", "a b c d e a b c d e a b c d e", "same line\nsame line\n\nsame line", "x " * 3000, "é|#ü <b>"]


def test_rule_measurements_equal_a_plain_count(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    docs = documents(spark, ODD).withColumnRenamed("n_chars", "n_words")
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rules.ledger(docs).collect()}
    assert got == {i + 1: plain(t) for i, t in enumerate(ODD)}


def test_policies_and_ablation_follow_the_rule_bits(spark):
    entries = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 3), (5, 4)], "doc_id long, failed long")
    assert {r["doc_id"] for r in entries.where(rules.passes(1)).collect()} == {1, 5}
    assert {r["doc_id"] for r in entries.where(rules.passes(2)).collect()} == {1}
    counts = {r["rule"]: (r["failed"], r["only_this"]) for r in rules.ablation(entries, 1).collect()}
    assert counts == {"few_words": (3, 2), "repeated_windows": (1, 0)}


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = sentence(1, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    far = [w if i % 4 else "changed" + str(i) for i, w in enumerate(base)]
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base), sentence(2, 200), None, "", "two words", "two words"]
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(documents(spark, texts)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}


def _similarity(weights):
    """Plain count of the weighted Jaccard similarity of two texts."""

    def similar(a, b):
        one, two = (dict(zip(*(x.tolist() for x in weights.weigh(t)))) for t in (a, b))
        keys = one.keys() | two.keys()
        return sum(min(one.get(k, 0), two.get(k, 0)) for k in keys) / sum(max(one.get(k, 0), two.get(k, 0)) for k in keys)

    return similar


def _families(seed, families, members, words=150):
    """Texts of ``families`` originals and copies with some changed words, made up for the test."""
    rng, texts = np.random.default_rng(seed), []
    for family in range(families):
        original = sentence(100 + family, words).split()
        for member in range(members):
            copy = list(original)
            for at in rng.integers(0, words, rng.integers(0, 6)):
                copy[at] = f"new{family}x{member}x{at}"
            texts.append(" ".join(copy))
    return texts


def _classes_of_pairs(texts, similar):
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and similar(texts[i], texts[j]) >= near_copies.THRESHOLD:
                classes = [min(classes[i], classes[j]) if c in (classes[i], classes[j]) else c for c in classes]
    return classes


def test_links_join_what_comparing_all_pairs_joins():
    texts = _families(1, 4, 12)
    weights = near_copies.Weights(np.ones(1 << 18, "float32"))
    marked = [near_copies.marks(near_copies.samples(*weights.weigh(t))) for t in texts]
    links = near_copies.links_within(marked, texts, weights, near_copies.THRESHOLD)
    classes = list(range(len(texts)))
    for a, b in links:
        classes = [min(classes[a], classes[b]) if c in (classes[a], classes[b]) else c for c in classes]
    expected = _classes_of_pairs(texts, _similarity(weights))
    assert classes == expected and len(links) == len(texts) - len(set(expected))


@pytest.mark.parametrize("most", [2000, 7])
def test_classes_equal_an_exhaustive_comparison(spark, monkeypatch, most):
    """Also where buckets are too large for one place and have to be dealt out and split."""
    monkeypatch.setattr(near_copies, "GROUP_MEMBERS", most)
    texts = _families(2, 5, 14) + [sentence(900 + i, 60) for i in range(200)]
    docs = documents(spark, texts, first=0)
    expected = _classes_of_pairs(texts[:70], _similarity(near_copies.Weights.of(docs))) + list(range(70, 270))
    found = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs).collect()}
    together = {(i, j) for i in range(70) for j in range(i) if expected[i] == expected[j]}
    got = {(i, j) for i in range(270) for j in range(i) if found[i] == found[j]}
    assert len(got & together) >= 0.97 * len(together) and len(got - together) <= 0.03 * len(together)


def test_near_copies_of_an_empty_table(spark):
    assert near_copies.near_copy_classes(documents(spark, [])).count() == 0


def test_samples_agree_as_often_as_sets_are_similar():
    a, b = shingles(sentence(3, 604)), shingles(sentence(4, 604))
    agree = []
    for trial in range(60):
        shift = np.uint64(trial * 7919)
        x = np.unique(np.concatenate((a[:400], b[:100])) + shift)
        y = np.unique(np.concatenate((a[:400], b[100:200])) + shift)
        one = np.ones(500, "float32")
        agree.append((near_copies.samples(x, one) == near_copies.samples(y, one)).mean())
    assert abs(np.mean(agree) - 400 / 600) < 0.03


def test_pieces_hold_the_tokenizers_ids_and_sequences_have_no_gap(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path(WORD_TOKENIZER)
    plain = Tokenizer.from_file(path)
    texts = [*ODD, "It's Ünïcode, they're <|endoftext|> 12345!!", sentence(5, 3000), "a\x1cb　c İstanbul ΑΣ"]
    pieces = packing.token_pieces(documents(spark, texts), path).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, rows in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["tokens"]), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc_id - 1] or "", add_special_tokens=False).ids, 0]
        assert rows["start"].tolist() == [2048 * i for i in range(len(rows))]
    placed = packing.pack(spark.createDataFrame(pieces.drop(columns="tokens"))).toPandas()
    assert len(placed) == len(pieces)
    for _, rows in placed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 2048


def test_pieces_without_an_id_spread_over_all_tasks(spark):
    pieces = spark.range(4000).selectExpr("cast(null as long) doc_id", "0 piece", "0L start", "5L length", "id salt")
    placed = packing.pack(pieces, pieces_per_task=500).toPandas()
    assert list(placed.columns) == ["doc_id", "piece", "start", "length", "sequence_id", "offset"] and len(placed) == 4000
    assert (placed["sequence_id"] // 2**40).value_counts().max() < 1000


def test_best_fit_takes_the_fullest_bin_that_holds_a_piece():
    assert packing.best_fit([6, 5, 4, 5], 10, 10) == ([0, 1, 0, 1], [0, 0, 6, 5])
    # With one open bin, the fullest closes when a second opens.
    assert packing.best_fit([6, 5, 4], 10, 1) == ([0, 1, 1], [0, 0, 5])


def test_url_rules_and_learned_verdicts(spark):
    given = {
        "http://a.NET/x?q=/": ("a.net", "/x", "net/", "block"),
        "https://www.example.net/en/1#t": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/a": ("x.org", "/fr/a", "org/fr/", "allow"),
        "http://casino-win.example/7": ("casino-win.example", "/7", None, "block"),
        "http://library.example/7": ("library.example", "/7", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(given)], "page_id long, url string, host string")
    got = urls.judge_urls(pages, urls.fit_url_model(spark)).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == list(given.values())


def test_url_model_judges_examples_that_it_has_not_seen(spark):
    right = 0
    for half in (0, 1):
        known, unseen = ({label: tuple(u for i, u in enumerate(own) if i % 2 == k) for label, own in urls.EXAMPLES.items()} for k in (half, 1 - half))
        pages = spark.createDataFrame([(label, "http://" + u) for label, own in unseen.items() for u in own], "page_id int, url string")
        found = urls.judge_urls(pages, urls.fit_url_model(spark, known), {}).collect()
        right += sum((r["verdict"] == "block") == (r["page_id"] == 1) for r in found)
    assert right >= 0.8 * sum(map(len, urls.EXAMPLES.values()))


def test_languages_of_held_out_texts(spark):
    # Made-up vocabularies stand for two languages.
    words = {"aa": "the and of ting tion wher".split(), "bb": "der und ung keit schen ein".split()}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    model = language.fit_language(docs, docs.select("doc_id", "label"))
    assert [model.predict(" ".join(rng.choice(words[lang], 20)))[0] for lang in ("aa", "bb")] == ["aa", "bb"]
    assert model.predict(None) == model.predict("12 - 3!") == ("und", 0.0)
    assert language.fit_language(docs.limit(0), docs.select("doc_id", "label").limit(0)).predict("word") == ("und", 0.0)


def prose(seed, n):
    """Made-up text of ``n`` words from a vocabulary that all such texts share."""
    rng = np.random.default_rng(seed)
    return " ".join(np.array(sentence(12345, 400).split())[np.minimum(rng.geometric(0.02, n), 399)])


def junk(seed, n):
    """Made-up text of the same words with junk signs."""
    return prose(seed, n).replace(" ", "### ")


def _quality_of(spark, rows, texts):
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = compression.fit_quality(docs, docs.select("doc_id", "label"))
    tests = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    return [r[0] for r in tests.select(compression.quality_score(tests["text"], model)).collect()]


def test_quality_by_compression_separates_held_out_texts(spark):
    rows = [(i, (prose if i % 2 else junk)(i, 60), i % 2) for i in range(80)]
    rows += [(100 + i, None if i else "", 0) for i in range(5)]
    clean, bad, empty, missing = _quality_of(spark, rows, [prose(900, 50), junk(901, 50), "", None])
    assert clean > 0.7 and bad < 0.3 and empty == missing < 0.15


def test_quality_learns_from_the_end_of_long_texts(spark):
    """Texts that differ in their last fifth only: examples are read whole, and so is what is scored."""
    same = sentence(1, 4000)
    rows = [(i, f"{same} {(prose if i % 2 else junk)(i, 1000)}", i % 2) for i in range(60)]
    good, bad = _quality_of(spark, rows, [f"{same} {prose(900, 1000)}", f"{same} {junk(901, 1000)}"])
    assert good > 0.7 and bad < 0.3


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    # Made-up insult "blorp" after some 40,000 characters.
    rows = [(i, sentence(i, 7000) + (". you blorp" if i % 2 else ". you there"), i % 2) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "label"))
    assert model.stems == {"blorp"} and model.scorer().score(sentence(99, 7000) + ". you blorp") > 0.7


def test_clauses_say_what_the_composed_machine_reads():
    i, t, you, no, said, x = (getattr(toxicity, n) for n in ("INSULT", "THREAT", "TARGET", "NEGATION", "REPORT", "OTHER"))
    for signs, kind in {
        (i,): "insult", (x, x): None, (you, x, i): "aimed insult", (i, x, x, you): "aimed insult", (i, x, x, x, x, you): "insult",
        (t,): None, (t, you): "aimed threat", (no, i): "softened", (no, x, x, x, i): "insult", (said, you, x, i): "softened",
        (said, *[x] * 12, i): "insult", (no, i, x, x, x, i): "insult", (): None,
    }.items():
        assert toxicity.clause_kind(bytes(signs)) == kind, signs


def test_toxicity_reads_clauses(spark):
    # Made-up insult "blorp" in half of the training texts.
    rows = [(i, sentence(i, 40) + (" you blorp. " if i % 2 else " ") + sentence(i + 500, 10), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "label"))
    score = model.scorer().score
    assert model.stems == {"blorp"}
    assert score("well, you are a Blorp!") > 0.7
    assert score("you are not a blorp") < score("you are a blorp")
    assert score("he said: hello. nothing else here") < 0.3 and score(None) < 0.3


def test_nearest_vectors_equal_an_exhaustive_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 16)).astype("float32")
    vectors[7] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(500, None), (600, [0.0] * 16), (700, [math.nan] * 16), (800, []), (None, rows[0][1]), rows[3]]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    exact = vectors.astype("float64")
    for query in (0, 100, 200, 300):
        distances = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(400), distances)) if i != query][:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [g[1] for g in got] == expected and [g[0] for g in got] == list(range(1, 11))
        assert np.allclose([g[2] for g in got], distances[expected], rtol=1e-12)
    assert {r["query_id"] for r in found} == {0, 100, 200, 300}


def test_search_over_several_blocks_finds_the_neighbours_and_skips_most_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROWS_PER_BLOCK", 800)
    monkeypatch.setattr(nearest, "QUERIES_PER_CHUNK", 10)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 64))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 64))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(frame).collect()
    hits = 0
    for query in range(0, 3000, 100):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(3000), distances)) if i != query][:10]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in own] == list(range(1, 11))
        hits += len({i for _, i in own} & set(expected))
    assert hits >= 0.95 * 300
    index = nearest.ProjectedIndex(np.arange(3000), vectors)
    near = ((index.points - index.points[0]) ** 2).sum(axis=1) <= nearest.chi_square_limit(nearest.MISS) * np.sort(distances)[10] ** 2
    assert near.mean() < 0.5


def test_copies_of_a_query_are_taken_by_the_smallest_id():
    rng = np.random.default_rng(4)
    for width in (7, 16, 61, 384):
        vectors = np.vstack((np.tile(rng.normal(size=width), (700, 1)), rng.normal(size=(300, width))))
        ids = rng.permutation(1000)
        index = nearest.ProjectedIndex(ids, vectors)
        limit = nearest.chi_square_limit(nearest.MISS)
        for query in range(0, 700, 100):
            expected = [i for i in sorted(ids[:700]) if i != ids[query]][:10]
            assert index.nearest(ids[query], vectors[query], 10, limit) == [(i, 0.0) for i in expected]


PAGE = (
    "<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><ul><li>Home</li></ul></nav>"
    "<div class=\"ad\">Buy now</div>%s<footer>&copy; all pages have this same footer line at the end</footer></body></html>"
)


def test_main_text_is_the_article_without_its_surroundings(spark):
    pages = [
        PAGE % "<article><h1>Title</h1><p>One &amp;\n two<br>three<p>four <b>bold</b>er</p><!-- no --></article>",
        PAGE % "<article><p>Another</p><aside>not this</aside></article>",
        None,
        "",
    ]
    rows = [(i, "http://h.example/" + str(i), p) for i, p in enumerate(pages)]
    got = articles.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == ["Title One & two three four bolder", "Another", "", ""]
    assert [r["n_chars"] for r in got] == [len(r["text"]) for r in got]


def test_repeated_runs_are_removed_from_pages_without_marks(spark):
    notice = "this notice stands on every page of the host and says nothing"
    rows = [(i, "http://h.example/", f"<body><div>{notice}</div><div>{sentence(i, 20)}</div></body>") for i in range(4)]
    got = articles.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == [sentence(i, 20) for i in range(4)]


def test_menus_of_short_blocks_are_removed_from_pages_without_marks(spark):
    menu = "<div>Home</div><div>About us</div><div>Sign in</div>"
    texts = [f"The {sentence(i, 20)}" for i in range(6)]
    rows = [(i, "http://h.example/", f"<body>{menu}<div>{t}</div><div>Contact</div><div>Imprint and terms</div></body>") for i, t in enumerate(texts)]
    got = articles.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == texts


def test_captions_stay_in_the_article():
    found = articles.blocks("<article><p>One</p><figure><img src=x><figcaption>A caption</figcaption></figure></article>")
    assert [text for zone, text in found if zone == articles.text_zone(found)] == ["One", "A caption"]


def test_runs_count_the_pages_that_a_plain_search_finds():
    rng = np.random.default_rng(3)
    pages = [rng.integers(1, 4, rng.integers(3, 40)) for _ in range(12)]
    tokens, owners = np.concatenate([[*p, 0] for p in pages]), np.repeat(np.arange(12), [len(p) + 1 for p in pages])
    rows = [",".join(map(str, p)) + "," for p in pages]
    expected = []
    for p in pages:
        runs = [",".join(map(str, p[i : i + 4])) + "," if i + 4 <= len(p) else None for i in range(len(p))]
        expected += [sum(r is not None and ("," + row).find("," + r) >= 0 for row in rows) for r in runs] + [0]
    assert articles.pages_of_runs(tokens, owners, run=4).tolist() == expected


@pytest.mark.parametrize("pages_per_shard", [5, 12, 1000])
def test_site_wide_runs_are_removed_from_marked_articles_and_shared_passages_stay(spark, pages_per_shard):
    # A made-up prompt on every page, and a passage that two articles share.
    prompt, passage = "please sign in to read all of our stories without any limits", sentence(70, 12)
    texts = [sentence(i, 20) + (" " + passage if i < 2 else "") for i in range(12)]
    # Half of the pages have the first prompt, one less than half the second.
    other = "this story is one of the many that our readers liked most"
    texts = [t + (" " + other if i < 5 else "") for i, t in enumerate(texts)]
    rows = [(i, "http://h.example/", f"<main>{f'<p>{prompt}</p>' if i % 2 else ''}<p>{t}</p></main>") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = articles.main_texts(pages, pages_per_shard).orderBy("page_id").collect()
    assert [r["text"] for r in got] == texts


@pytest.mark.parametrize("pages_per_shard", [2, 1000])
def test_runs_count_over_the_whole_host_and_copies_of_a_page_once(spark, pages_per_shard):
    # Made-up notices that stand on two pages each; the last page is there three times.
    notices = [sentence(80 + i, 10) for i in range(8)]
    rows = [(i, "http://h.example/", f"<div>{notices[i // 2]}</div><div>{sentence(i, 20)}</div>") for i in range(16)]
    rows += [(16 + i, "http://h.example/", f"<div>{sentence(99, 30)}</div>") for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = articles.main_texts(pages, pages_per_shard).orderBy("page_id").collect()
    assert [r["text"] for r in got] == [sentence(i, 20) for i in range(16)] + [sentence(99, 30)] * 3


@pytest.mark.parametrize(
    "page",
    [
        '<div class="has-sidebar"><div class="sidebar">Links</div><article>Text</article></div>',
        '<div class="page has-sidebar">Text</div>',
        '<div class="widget"><article>Text<div class="related-posts"><article>Other</article></div></article></div>',
        '<main>Text</main><div class="comments"><article>Reply</article></div>',
        "<form><nav>Menu</nav><article>Text</article></form>",
        "<body><form><nav>Menu</nav><p>Text</p></form></body>",
        "<div><form>Search</form><main>Text<form>Vote</form></main></div>",
        "<nav><article>Teaser</article></nav><p>Text</p>",
        "<main><div><form><article>Text</article></form></div></main>",
        '<main><div class="widget"><article>Text</article></div></main>',
    ],
)
def test_text_inside_wrappers_is_found(page):
    found = articles.blocks(page)
    assert [text for zone, text in found if zone == articles.text_zone(found)] == ["Text"]


def test_sampled_segmentations_are_distinct_and_decode_to_the_text(spark):
    texts = [*ODD, "Unbelievable  double spaces and 漢字", sentence(6, 400)]
    path = tokenizer_path(PIECE_MODEL)
    vocabulary = segmentation.read_vocabulary(path)
    rows = segmentation.sampled_pieces(documents(spark, texts), path, k=3).toPandas()
    assert set(rows["doc_id"]) == set(range(1, len(texts) + 1))
    for doc_id, samples in rows.groupby("doc_id"):
        assert samples["pieces"].nunique() == len(samples)
        for pieces in samples["pieces"]:
            assert vocabulary.decode(np.frombuffer(pieces, "<u2")) == (texts[doc_id - 1] or "")
    assert ((rows["inclusion"] > 0) & (rows["inclusion"] <= 1)).all()


def test_stored_pieces_decode_to_their_texts(spark):
    texts = [*ODD, "Unbelievable  double spaces and 漢字 \U0001f600"]
    path = tokenizer_path(PIECE_MODEL)
    samples = segmentation.sampled_pieces(documents(spark, texts), path)
    got = samples.select("doc_id", segmentation.decoded_text(samples["pieces"], path)).collect()
    assert {(doc_id, text) for doc_id, text in got} == {(i + 1, t or "") for i, t in enumerate(texts)}
    missing = spark.createDataFrame([(None,)], "pieces binary")
    assert missing.select(segmentation.decoded_text(missing["pieces"], path)).first()[0] is None


def test_samples_of_a_table_carry_the_checksum_of_their_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = {r[0]: r[1] for r in docs.selectExpr("doc_id", "crc32(coalesce(text, ''))").collect()}
    got = sampled_pieces_job(spark, folder).select("doc_id", "text_crc32").collect()
    assert {r[0] for r in got} == set(expected) and all(r[1] == expected[r[0]] for r in got)


def test_draws_follow_the_probabilities_without_replacement():
    names = ("▁", "a", "b", "▁a", "ab", "▁ab")
    tree = segmentation.PieceTree(segmentation.Vocabulary(names, (0,) * 256, frozenset()))
    lattice = segmentation.WordLattice(tree, ["▁ab", "▁a"])

    def cuts(word):
        if not word:
            yield (), 0.0
        for i, name in enumerate(names):
            if word.startswith(name):
                yield from (((i, *rest), tree.log_p[i] + log_p) for rest, log_p in cuts(word[len(name) :]))

    weights = {a + b: math.exp(p + q) for a, p in cuts("▁ab") for b, q in cuts("▁a")}
    share = {c: w / sum(weights.values()) for c, w in weights.items()}
    rng = np.random.default_rng(3)

    def sample(k):
        paths = [lattice.draw(np.array([0, 1]), rng.integers(0, 1 << 63, 2).astype("uint64")) for _ in range(k)]
        return lattice.sample(paths, rng)

    draws, limits = zip(*(sample(3) for _ in range(6000)))
    paths = [[tuple(lattice.ids(edges).tolist()) for edges, _, _ in d] for d in draws]
    assert all(len(set(p)) == 3 for p in paths)
    for p, d, limit in zip(paths, draws, limits):
        values = [v for _, _, v in d] + [limit]
        assert values == sorted(values, reverse=True)
        assert all(math.isclose(math.exp(log_p), share[c]) for c, (_, log_p, _) in zip(p, d))
    first, second = (Counter(p[i] for p in paths) for i in (0, 1))
    for cut, p in share.items():
        assert abs(first[cut] / 6000 - p) < 0.03
        # A cut is second if another was first, by its share of what was left.
        assert abs(second[cut] / 6000 - sum(q * p / (1 - q) for c, q in share.items() if c != cut)) < 0.03
    everything, limit = sample(100)
    assert len(everything) == len(share) and limit == -math.inf


@pytest.mark.parametrize("table", ["sf0.001"])
def test_pipeline_keeps_clean_documents_once(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).cache()
        assert kept.columns == docs.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in kept.select("doc_id").collect()}
    assert docs.count() / 2 < kept.count() < docs.count()
