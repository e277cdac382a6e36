"""Judges web addresses by host rules first and a learned spam score otherwise.

Method: logistic regression on hashed character n-grams of host and path, learned from a small
table of labelled addresses. Only built-in SQL functions and Spark's own regression run here: the
fitted weights become one array in the plan, and a score is a sum over the address's n-grams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4)
BUCKETS = 4096

# Addresses made up to show what each verdict looks like: label 1 is to be blocked.
EXAMPLES: dict[int, tuple[str, ...]] = {
    1: (
        "casino-bonus.example/play", "best-casino.example/slots", "win-casino-online.example/", "casinowin.example/spin",
        "free-bets.example/today", "sport-bets-free.example/odds", "bets-win.example/jackpot", "bet-now.example/live",
        "cheap-pills.example/order", "pills-online.example/buy", "cheap-meds-pills.example/", "buy-cheap-viagra.example/pills",
        "adult-cams.example/x", "xxx-adult.example/videos", "adult-x-chat.example/", "hot-adult-dating.example/join",
        "spam-farm.example/links", "link-farm.example/seo", "seo-spam-links.example/", "content-farm-spam.example/page",
        "ads-track.example/click", "track-ads-server.example/pixel", "adtrack.example/banner", "click-ads.example/redirect",
        "win-free-prize.example/claim", "free-money-win.example/", "loan-cheap-fast.example/apply", "crypto-win-free.example/",
    ),
    0: (
        "daily-news.example/world", "www.city-library.example/books", "blog.gardening.example/roses", "weather.example/today",
        "university.example/physics/course", "recipes.example/soup", "m.football-club.example/results", "museum.example/visit",
        "docs.software.example/install", "travel-guide.example/lisbon", "health-service.example/advice", "maps.example/route",
        "forum.cyclists.example/thread/12", "shop.bookstore.example/novels", "research-institute.example/papers", "radio.example/live",
        "history.example/rome", "www.school.example/timetable", "council.example/parks", "theatre.example/tickets",
        "encyclopedia.example/en/whale", "photos.example/album/7", "jobs.example/engineer", "charity.example/donate",
        "northern-theatre.example/en/4120", "gathering.example/fr/77.html", "other-things.example/de/31?page=2", "blog.nation.example/es/9",
        "www.weatherhead.example/7", "mountains.example/article/88", "m.thunder.example/en/news", "reading.example/12.html",
    ),
}
# Host and path prefix, and the verdict for it. The longest rule that fits an address decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path begins ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, rest = rule.split("/", 1)
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _bucket_at(text: Column, size: int, where: int) -> Callable[[Column], Column]:
    return lambda i: F.pmod(F.xxhash64(F.substr(text, i, F.lit(size)), F.lit(where)), F.lit(BUCKETS)).cast("int")


def _with_buckets(addresses: DataFrame) -> DataFrame:
    """Adds ``buckets``: hash buckets of the character n-grams of host and path.

    The host is bracketed and loses a leading www. Digits say nothing about an address's kind; as one
    sign they keep page numbers from adding noise. Both texts are columns of their own, as an
    expression inside the lambda would run once per n-gram.
    """
    grams = []
    for where, text in enumerate(("_host_text", "_path_text")):
        for size in GRAM_SIZES:
            starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1)))
            grams.append(F.transform(starts, _bucket_at(F.col(text), size, where)))
    return (
        addresses.withColumn("_host_text", F.concat(F.lit("<"), F.regexp_replace("host", r"\Awww\.", ""), F.lit(">")))
        .withColumn("_path_text", F.regexp_replace("path", "[0-9]+", "0"))
        .withColumn("buckets", F.array_distinct(F.concat(*grams)))
        .drop("_host_text", "_path_text")
    )


def fit_url_model(spark: SparkSession, examples: dict[int, tuple[str, ...]] = EXAMPLES) -> tuple[list[float], float]:
    """Weight per bucket, and the intercept, learned from labelled addresses without a scheme."""
    rows = [("http://" + url, float(label)) for label, urls in examples.items() for url in urls]
    url = F.col("url")
    table = spark.createDataFrame(rows, "url string, label double").select(
        "label", host_of(url).alias("host"), path_of(url).alias("path")
    )
    found = _with_buckets(table).select("label", "buckets").collect()
    vectors = [(r["label"], Vectors.sparse(BUCKETS, sorted(r["buckets"]), [1.0] * len(r["buckets"]))) for r in found]
    model = LogisticRegression(regParam=0.02, standardization=False, maxIter=100).fit(
        spark.createDataFrame(vectors, ["label", "features"]).coalesce(1)
    )
    return [float(w) for w in model.coefficients], float(model.intercept)


def judge_urls(pages: DataFrame, model: tuple[list[float], float], rules: dict[str, str] = RULES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, spam_score.

    A url that is null or has no ``://`` has an empty host and path and is scored like any other, which
    allows it. Other columns are ignored.
    """
    weights, intercept = model
    url = F.col("url")
    parts = _with_buckets(pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")))
    total = F.aggregate(
        "buckets",
        F.lit(intercept),
        lambda sum_, b: sum_ + F.get(F.lit(weights), b),
    )
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    scored = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "spam_score", F.when(F.col("host") == "", F.lit(0.0)).otherwise(1 / (1 + F.exp(-total)))
    )
    by_model = F.when(F.col("spam_score") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce(verdict, by_model).alias("verdict"), "spam_score")
