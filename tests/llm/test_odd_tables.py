"""Every text operator and every pipeline stage on empty tables, and on odd rows with clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from listenwise.llm import jobs

# Nulls, empty, blank and very long texts, repeated rows, ties; the last columns clash with names that operators use.
LONG = "word " * 60_000 + "\n" + "#" * 1000
TEXTS = [None, "", " \n\t", "one", "same text here", "same text here", LONG, LONG + "x", "a b c d e f g h i j k l m n o p"]
EXTRA = ", node string, class string, failed string, task string, chunk string, score string, text_crc32 string, _text_hash string, id string, hash string"
DOCS = "doc_id long, text string, lang string, source string, n_chars long" + EXTRA
PAGES = "page_id long, url string, html string, host string, place string, content string, text string"
VECTORS = "vec_id long, embedding array<float>, label int, cluster string, vector string, block string"
LABELS = "doc_id long, quality int, toxic int, label string, times string"


def _rows():
    docs = [(i if i != 3 else None, t, [None, "en", "de"][i % 3], [None, "a"][i % 2], len(t or ""), *"xyzuvwrstq") for i, t in enumerate(TEXTS)]
    pages = [(i if i else None, u, h, *"xyzt") for i, (u, h) in enumerate([
        (None, None), ("", ""), ("no scheme", "<"), ("http://h.example/a", "<p>" + LONG), ("http://h.example/a", "<p>" + LONG), ("http://", "text")])]
    vectors = [(i if i < 9 else None, v, None, *"xyz") for i, v in enumerate([None, [], [0.0] * 64, [None] * 64, [float("nan")] * 64, *[[1.0] * 64] * 6])]
    labels = [(i, i % 2, (i + 1) % 2, "x", "y") for i in range(9)] + [(None, 1, 1, "x", "y"), (4, 1, None, "x", "y")]
    return {"documents": (docs + docs[4:5], DOCS), "pages": (pages, PAGES), "embeddings": (vectors, VECTORS), "labels": (labels, LABELS)}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    out = {}
    for kind in ("empty", "odd"):
        out[kind] = str(tmp_path_factory.mktemp(kind))
        for name, (rows, schema) in _rows().items():
            spark.createDataFrame(rows if kind == "odd" else [], schema).write.parquet(os.path.join(out[kind], f"{name}.parquet"))
    return out


PER_DOCUMENT = [
    jobs.rule_ledger_job, jobs.near_copy_classes_job, jobs.quality_scores_job, jobs.toxicity_scores_job, jobs.languages_job,
    jobs.text_probabilities_job,
]
OTHERS = [
    jobs.packed_sequences_job, jobs.url_verdicts_job, jobs.main_texts_job, jobs.nearest_vectors_job, jobs.sampled_pieces_job,
    jobs.filter_audit_job, jobs.centroid_clusters_job, corpus_pipeline.run,
]


@pytest.mark.parametrize("job", PER_DOCUMENT + OTHERS, ids=lambda j: j.__name__)
def test_an_empty_table_gives_an_empty_result(spark, folders, job):
    assert job(spark, folders["empty"]).count() == 0


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_every_odd_document_gets_a_row_and_repeated_ones_the_same(spark, folders, job):
    rows = job(spark, folders["odd"]).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r[0]) for r in _rows()["documents"][0])
    assert len({r for r in rows if r["doc_id"] == 4}) == 1


@pytest.mark.parametrize("job", OTHERS, ids=lambda j: j.__name__)
def test_odd_rows_are_handled(spark, folders, job):
    found = job(spark, folders["odd"])
    least = {"main_texts_job": 6, "url_verdicts_job": 6, "centroid_clusters_job": 6, "filter_audit_job": 1200}
    assert found.count() >= least.get(job.__name__, 0)


def test_stages_keep_all_columns_whatever_their_names(spark, folders):
    docs = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folders["odd"])
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0


def test_one_of_each_group_of_copies_stays(spark, folders):
    docs = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, folders["odd"])
    assert kept.where(F.col("text") == "same text here").count() == 1
    assert kept.where(F.length("text") > 1000).count() == 1
