"""Extracts the main text of web pages by what a host's pages have in common.

Method: the pages of a host are split into blocks of text, and the blocks' words are put in a row, with
marks where a page or a block begins or ends. A suffix array over that row puts equal runs next to each other,
which shows the long runs that stand on several pages: menus, notices, footers. A word covered by such a run is
boilerplate; the runs that only one page has are its text. A run may cross from block to block, as menus do that
have a word or two in each; it then counts for blocks that runs cover whole. Markup has a say too: what a page marks as its article
is not removed because a few other pages quote or copy it, only if a large share of the host's pages
has it, and what it marks as menu, footer, advert or the like is removed even if it is unique.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenwise.llm.urls import host_of
from listenwise.session import materialize

# Words and marks that a repeated run has at least. The suffixes are sorted by so many words.
RUN_WORDS = 8
# Pages that a run must stand on to be boilerplate.
RUN_PAGES = 2
# Inside a marked article, a run must stand on so many pages and on this share of the host's pages.
SITE_PAGES = 5
SITE_SHARE = 0.5
PAGES_PER_SHARD = 1000
# What stands in a page's row of words where it begins, where a block ends and where it ends itself. Words hold no line break.
PAGE_START, BLOCK_END, PAGE_END = "\nstart", "\n", "\nend"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd mark q s samp small span strong sub sup time tt u var wbr del ins".split())
_FURNITURE = frozenset("nav header footer aside form button dialog menu head title label".split())
_ARTICLE = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Whole names such as "ad", "cookie-banner" or "related-posts", but not "has-sidebar" or "header-image-page".
_FURNITURE_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|global|cookie|post|social|email)[-_])?"
    r"(?:ads?|advert\w*|banner|sidebar|menu|nav(?:bar|igation)?|footer|header|cookies?|consent|notice|comments?|promo|sponsored|related"
    r"|share|social|newsletter|subscribe|breadcrumbs?|popup|modal|widget)"
    r"(?:[-_](?:bar|banner|box|links?|list|posts|articles|buttons?|icons|signup|form|menu|notice|slot|unit))?",
    re.I,
)

# An article inside n elements that only their names make furniture stands in zone ARTICLE + n.
BODY, FURNITURE, ARTICLE = range(3)


def has_furniture_name(attributes: str | None) -> bool:
    """Whether a class, id or role names a menu, footer, advert or the like."""
    return any(
        _FURNITURE_NAME.fullmatch(name) for found in _NAMES.findall(attributes or "") for name in "".join(found).split()
    )


def blocks(page: str | None) -> list[tuple[int, str]]:
    """Blocks of text in page order, each with where it stands: body, furniture or article.

    Character references are decoded and white space is one space. Unclosed elements end with the
    element around them; a paragraph cannot hold an article or furniture open. An article may stand in
    an element that only its name or a form makes furniture. A form around the whole body is none.
    """
    out: list[tuple[int, str]] = []
    text: list[str] = []
    # Name, zone, and how many elements around are furniture by name; -1 where no article can open.
    opened: list[tuple[str, int, int]] = []
    zone, wraps = BODY, 0

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((zone, joined))
        text.clear()

    for found in _TOKEN.finditer(page or ""):
        name = (found[3] or "").lower()
        if not name:
            piece = found[0]
            if found[1]:
                end_block()
            elif piece[0] != "<" or piece == "<":
                text.append(piece)
            continue
        if name in _INLINE and not has_furniture_name(found[4]):
            if not found[2] or not any(name == o[0] for o in opened[-1:]):
                continue
        end_block()
        if found[2]:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    zone, wraps = opened[-1][1:] if opened else (BODY, 0)
                    break
        elif name not in _VOID and name != "p":
            # An article's own header holds its title.
            if name in _FURNITURE and name != "form" and not (zone >= ARTICLE and name == "header"):
                zone, wraps = FURNITURE, -1
            elif name in _ARTICLE:
                if wraps >= 0:
                    zone = ARTICLE + wraps
            elif name not in ("html", "body") and has_furniture_name(found[4]):
                zone, wraps = FURNITURE, wraps + 1 if wraps >= 0 else -1
            elif name == "form" and any(o[0] not in ("html", "body") for o in opened):
                zone = FURNITURE
            opened.append((name, zone, wraps))
    end_block()
    return out


def pages_of_runs(tokens: np.ndarray, pages: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """On how many pages the run of ``run`` words stands that starts at each token; 0 where none starts.

    ``tokens`` are word numbers, 0 after each page; ``pages`` tells each token's page. Suffixes are
    sorted by their first ``run`` words through doubling: the rank of a suffix by 2n words follows from
    the ranks by n words of itself and of the suffix n words on.
    """
    n = len(tokens)
    if n < run:
        return np.zeros(n, dtype="int64")
    rank, length = tokens.astype("int64"), 1
    while length < run:
        step = min(length, run - length)
        ahead = np.concatenate((rank[step:], np.full(step, -1)))
        _, rank = np.unique(rank * (rank.max() + 2) + ahead + 1, return_inverse=True)
        length += step
    order = np.lexsort((pages, rank))
    ranks, on = rank[order], pages[order]
    new_page = np.concatenate(([True], (ranks[1:] != ranks[:-1]) | (on[1:] != on[:-1])))
    on_pages = np.bincount(ranks, weights=new_page, minlength=int(ranks.max()) + 1).astype("int64")
    return np.where(whole_runs(tokens, run), on_pages[rank], 0)


def whole_runs(tokens: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """Where a run starts that ends on the same page: none holds a 0."""
    n = len(tokens)
    ends = np.concatenate((np.cumsum(tokens == 0), np.full(run, n + 1)))
    return (ends[run - 1 : run - 1 + n] == ends[:n]) & (tokens != 0)


def covered_words(starts: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """Which tokens lie in one of the runs that start where ``starts`` is true."""
    n = len(starts)
    at = np.flatnonzero(starts)
    change = np.zeros(n + run + 1, dtype="int64")
    change[at] += 1
    change[at + run] -= 1
    return np.cumsum(change)[:n] > 0


class WordKeys(dict):
    """Maps a word to an odd 64-bit number, the same in every process."""

    def __missing__(self, word: str) -> int:
        self[word] = key = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) | 1
        return key


def run_keys(keys: np.ndarray, host: str, run: int = RUN_WORDS) -> np.ndarray:
    """A 64-bit number for each run of ``run`` words of a host; ``keys`` are word keys, 0 after each page."""
    padded = np.concatenate((keys, np.zeros(run, dtype="uint64")))
    total = np.full(len(keys), WordKeys()[host], dtype="uint64")
    for i in range(run):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(keys)]
    return total.view("int64")


def text_zone(found: list[tuple[int, str]]) -> int:
    """The zone that holds a page's text: its least wrapped article, or the body if it marks none."""
    return min((zone for zone, _ in found if zone >= ARTICLE), default=BODY)


def needs_runs(found: list[tuple[int, str]]) -> bool:
    """Whether a page's text depends on runs that as few as two pages share."""
    return text_zone(found) == BODY and any(zone == BODY for zone, _ in found)


def page_words(found: list[tuple[int, str]]) -> list[str]:
    """The words of a page's blocks in a row, with marks."""
    row = [PAGE_START]
    for _, text in found:
        row += text.split(" ")
        row.append(BLOCK_END)
    return [*row, PAGE_END]


def covered_by(starts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which words the runs cover that start where ``starts`` is true; ``marks`` tells marks from words.

    A run within a block counts for each of its words. One that crosses a mark counts where runs cover a block
    whole, so that a menu does not take the first words of the text after it along.
    """
    crossing = np.convolve(marks, np.ones(RUN_WORDS, "int64"))[RUN_WORDS - 1 :] > 0
    within, anyhow = covered_words(starts & ~crossing), covered_words(starts)
    block = np.cumsum(marks) - marks
    whole = np.bincount(block, ~anyhow & ~marks) == 0
    return within | (anyhow & whole[block])


def _article_texts(
    page_blocks: list[list[tuple[int, str]]], contents: np.ndarray, host: str = "",
    shared: np.ndarray | None = None, site: np.ndarray | None = None,
) -> list[str]:
    """Main text of each page of one shard of a host.

    ``contents`` numbers the distinct pages from 0: copies of a page count once. For a host of several shards,
    ``shared`` and ``site`` hold the keys of runs that stand on several of its pages and on a large share of them.
    """
    numbers: dict[str, int] = {PAGE_START: 1, BLOCK_END: 2, PAGE_END: 3}
    tokens, pages = [], []
    for page, found in enumerate(page_blocks):
        words = page_words(found)
        tokens += [*(numbers.setdefault(w, len(numbers) + 1) for w in words), 0]
        pages += [contents[page]] * (len(words) + 1)
    words_at = np.array(tokens, dtype="int64")
    marks = words_at < 4
    if site is None:
        on_pages = pages_of_runs(words_at, np.array(pages, dtype="int64"))
        on_several, on_most = on_pages >= RUN_PAGES, on_pages >= max(SITE_PAGES, SITE_SHARE * (contents.max() + 1))
    else:
        keys = run_keys(np.array([0, *map(WordKeys().__getitem__, numbers)], dtype="uint64")[words_at], host)
        on_several, on_most = (np.isin(keys, known) & whole_runs(words_at) for known in (shared, site))
    repeated, site_wide = covered_by(on_several, marks), covered_by(on_most, marks)
    texts, at = [], 0
    for found in page_blocks:
        wanted = text_zone(found)
        kept = []
        at += 1
        for zone, text in found:
            words = text.split(" ")
            here = slice(at, at + len(words))
            at += len(words) + 1
            if zone == wanted:
                covered = (repeated if wanted == BODY else site_wide)[here]
                if not covered.all():
                    kept.append(" ".join(w for w, c in zip(words, covered) if not c) if covered.any() else text)
        at += 2
        texts.append(" ".join(kept))
    return texts


def _needs_runs(pages: pd.Series) -> pd.Series:
    return pages.map(lambda page: needs_runs(blocks(page))).astype(bool)


def _runs(batch: pd.DataFrame) -> Iterator[tuple[list[tuple[int, str]], np.ndarray]]:
    """The blocks and the distinct runs of each page of a batch (host, html)."""
    keys = WordKeys()
    for host, page in zip(batch["host"], batch["html"]):
        found = blocks(page)
        words = page_words(found)
        at = np.append(np.fromiter(map(keys.__getitem__, words), "uint64", len(words)), np.uint64(0))
        yield found, np.unique(run_keys(at, host)[whole_runs(at)]) if len(at) > RUN_WORDS else np.empty(0, "int64")


def _page_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct runs of each page (host, place, content, html); the place only if the page needs to know them."""
    for batch in batches:
        found = list(_runs(batch))
        sizes = [len(runs) for _, runs in found]
        places = [place if needs_runs(own) else None for place, (own, _) in zip(batch["place"], found)]
        yield pd.DataFrame({
            "run": np.concatenate([np.empty(0, dtype="int64"), *(runs for _, runs in found)]),
            "place": pd.array(np.repeat(np.array(places, dtype=object), sizes), dtype="Int64"),
            "content": np.repeat(batch["content"].to_numpy("int64"), sizes),
        })


def shared_runs(pages: DataFrame) -> DataFrame:
    """(place, run): the runs on several distinct pages of a host, for each place with a page that needs them.

    ``pages`` has host, place, content and html. A run is on several pages if its least and greatest content
    differ, so a run on every page of a large host takes no more room than a rare one.
    """
    asking = materialize(pages.where(F.pandas_udf(_needs_runs, "boolean")("html")).select("host").distinct(), "asking_hosts")
    found = pages.join(asking, "host", "left_semi").select("host", "place", "content", "html")
    return (
        found.mapInPandas(_page_runs, "run long, place long, content long")
        .groupBy("run")
        .agg(F.min("content").alias("least"), F.max("content").alias("greatest"), F.collect_set("place").alias("places"))
        .where("least <> greatest")
        .select(F.explode("places").alias("place"), "run")
    )


def _frequent_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(host, run): runs on the wanted share of a host's distinct pages within a batch (host, content, html)."""
    for batch in batches:
        for host, own in batch.drop_duplicates(["host", "content"]).groupby("host", dropna=False):
            runs, times = np.unique(np.concatenate([runs for _, runs in _runs(own)]), return_counts=True)
            yield pd.DataFrame({"host": host, "run": runs[times >= SITE_SHARE * len(own)]})


def site_runs(pages: DataFrame) -> DataFrame:
    """(host, run): the runs on a large share of all distinct pages of a host. ``pages`` has host, content and html.

    What stands on half of a host's pages does so in at least one batch of them. These candidates are then
    counted on every page. A bitmap of a fixed size keeps most other runs from being sent; the join decides.
    """
    rows = pages.select("host", "content", "html")
    candidates = materialize(rows.mapInPandas(_frequent_runs, "host string, run long").distinct(), "frequent_runs")
    bits = F.pmod("run", F.lit(1 << 23)) + 1
    bitmap = np.zeros(1 << 20, "uint8")
    for bucket, found in candidates.groupBy(F.bitmap_bucket_number(bits)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bits))).collect():
        bitmap[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(found, "uint8")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for host, content, (_, runs) in zip(batch["host"], batch["content"], _runs(batch)):
                at = runs % (1 << 23)
                near = runs[bitmap[at >> 3] >> (at & 7).astype("uint8") & 1 == 1]
                yield pd.DataFrame({"host": host, "run": near, "content": content})

    totals = pages.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    standing = rows.mapInPandas(count, "host string, run long, content long").join(candidates, ["host", "run"], "left_semi")
    return (
        standing.distinct().groupBy("host", "run").agg(F.count("*").alias("n"))
        .join(totals, "host").where(F.col("n") >= F.greatest(F.lit(SITE_PAGES), SITE_SHARE * F.col("pages")))
        .select("host", "run")
    )


def main_texts(pages: DataFrame, pages_per_shard: int = PAGES_PER_SHARD) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has an empty text. Hosts with more than ``pages_per_shard`` pages are split by
    hash into shards of about that size; their runs are counted over the whole host first, so the texts do not
    depend on the shards. Pages without a host share one. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    sizes = materialize(
        rows.groupBy("host").agg(F.ceil(F.count("*") / pages_per_shard).cast("int").alias("shards")).where("shards > 1"), "hosts"
    )
    shard = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("shards", F.lit(1)))
    dealt = rows.join(sizes, "host", "left").withColumn("place", F.xxhash64("host", shard))
    split = rows.join(sizes, "host").withColumn("place", F.xxhash64("host", shard)).withColumn("content", F.xxhash64("html"))
    places = sizes.select("host", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")).select(
        "host", F.xxhash64("host", F.col("shard").cast("long")).alias("place"))
    known = shared_runs(split).select("place", "run", F.lit(False).alias("site")).union(
        site_runs(split).join(places, "host").select("place", "run", F.lit(True)))
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(shard: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        texts = []
        if len(shard):
            contents = pd.factorize(shard["html"])[0]
            runs, site = known["run"].to_numpy("int64"), known["site"].to_numpy(bool)
            counted = (runs[~site], runs[site]) if shard["shards"].notna().iloc[0] else (None, None)
            texts = _article_texts([blocks(page) for page in shard["html"]], contents, shard["host"].iloc[0], *counted)
        return pd.DataFrame({"page_id": shard["page_id"], "url": shard["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return (
        dealt.select("place", "host", "shards", "page_id", "url", "html")
        .groupBy("place")
        .cogroup(known.groupBy("place"))
        .applyInPandas(extract, f"page_id {id_type}, url string, text string, n_chars long")
    )
