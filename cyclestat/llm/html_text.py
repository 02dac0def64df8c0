"""Main text of web pages: blocks labelled by a recurrent network that reads the whole page.

A page is a sequence of blocks, each with its path of tags and its words. The
network is trained on pages whose own markup says what is what (an ``article``
here, a ``nav`` there) and then judges every block of every page, by its path,
its words and what stands around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.block_labeller import Weights, main_text_chances, train
from cyclestat.llm.shingles import list_array, text_words
from cyclestat.llm.storage import read_table

#: The network learns from about this many different pages, drawn by a hash of the page,
#: of up to so many blocks each.
TRAINING_PAGES, TRAINING_BLOCKS = 600, 1000
#: Blocks whose features are held at once, and those of one page more.
BLOCKS_AT_ONCE = 20_000
PATH_FEATURES, WORD_FEATURES = 48, 24

#: Elements whose content is never text of the page. Those of the first kind hold no
#: markup and run to the end of the page if nothing ends them.
RAW = "script style textarea"
HIDDEN = set("noscript template svg title select button iframe object canvas audio video".split())
#: Elements that start and end a block. All others, formulas and unknown ones too, stand
#: within a line.
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements, and words in class, id and role, that mark main text or anything else.
TEXT_MARKS = set("article main articlebody content post entry story".split())
OTHER_MARKS = set(
    "nav header footer aside form menu dialog ad ads advert advertisement banner breadcrumb breadcrumbs comment comments "
    "cookie cookies consent disclaimer modal navbar navigation newsletter notice pagination popup promo related share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW.split())})(?=[\s/>])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-z!?/][^<>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def hidden_ends(tokens: list[re.Match]) -> dict[int, int]:
    """The number of the end tag for that of the start tag of every hidden element.
    Elements that nothing ends, or that end themselves, have none."""
    waiting, ends = defaultdict(list), {}
    for i, token in enumerate(tokens):
        if token[3] and (tag := token[3].lower()) in HIDDEN:
            if not token[2]:
                if not token[4].endswith("/"):
                    waiting[tag].append(i)
            elif waiting[tag]:
                ends[waiting[tag].pop()] = i
    return ends


def element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """The names in class, id and role, and ``-part`` for each part of a compound one.

    A part alone marks nothing: ``with-sidebar`` is not a sidebar. Names of the whole page
    describe its layout, so they count as parts too.
    """
    names = " ".join(x for found in NAMES.findall(attributes) for x in found).lower().split()
    parts = [f"-{part}" for name in names for part in re.findall(r"[a-z]+", name) if part != name or tag in ("html", "body")]
    return (*(() if tag in ("html", "body") else names), *parts)


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, float]]:
    """(path, text, share of letters in links) of every block with text, in page order.

    The path has the open blocks with their :func:`element_names`. The head needs no
    end: all that it may hold is hidden by itself.
    """
    path: list[tuple[str, tuple[str, ...]]] = []
    parts, linked, in_link, at = [], 0, 0, 0

    def block() -> Iterator[tuple[tuple[str, ...], str, float]]:
        if text := " ".join(unescape("".join(parts)).split()):
            yield tuple(x for tag, names in path for x in (tag, *names)), text, min(linked / len(text), 1.0)

    tokens = list(TOKEN.finditer(html))
    ends = hidden_ends(tokens)
    for i, token in enumerate(tokens):
        if token.start() < at:  # inside a hidden element
            continue
        parts.append(html[at : token.start()])
        linked += in_link * (token.start() - at)
        at, tag = token.end(), (token[3] or "").lower()
        if tag in HIDDEN or tag == "head":
            at = tokens[ends.get(i, i)].end()
            continue
        if tag == "a":
            in_link = int(not token[2])
        if tag == "br":
            parts.append(" ")
        elif tag in BLOCK:
            yield from block()
            parts, linked = [], 0
            if token[2]:
                opened = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), len(path))
                del path[opened:]
            elif tag != "hr":
                while path and path[-1][0] == "p" or path and path[-1][0] == tag == "li":
                    path.pop()
                path.append((tag, element_names(tag, token[4])))
    parts.append(html[at:])
    yield from block()


def marked_label(path: tuple[str, ...]) -> int:
    """1 for main text, 0 for anything else, -1 if the path doesn't say."""
    marks = [x for x in path if x in TEXT_MARKS or x in OTHER_MARKS]
    # A header inside an article belongs to it; any other mark inside counts more.
    if marks and marks[-1] == "header" and any(x in TEXT_MARKS for x in marks):
        marks = [x for x in marks if x != "header"]
    return -1 if not marks else int(not any(x in OTHER_MARKS for x in marks))


def _slot(name: str) -> tuple[int, float]:
    code = crc32(name.encode())
    return code % PATH_FEATURES, 1.0 if code & 0x10000 else -1.0


def features(page: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, length and share of links."""
    out = np.zeros((len(page), PATH_FEATURES + WORD_FEATURES + 3), np.float32)
    for row, (path, text, linked) in zip(out, page):
        for name in set(path):
            for slot, sign in (_slot(name), _slot(name + "#")):
                row[slot] += sign
        row[-3:] = np.log1p(len(text)) / 5, linked, text[-1] in ".!?:;\"'…"
    words, owner = text_words(pa.array([text for _, text, _ in page], pa.large_string()))
    slots = (words % np.uint64(WORD_FEATURES)).astype(np.int64)
    signs = np.where(words & np.uint64(1 << 40), 1.0, -1.0)
    counts = np.bincount(owner * WORD_FEATURES + slots, signs, len(page) * WORD_FEATURES).reshape(-1, WORD_FEATURES)
    out[:, PATH_FEATURES : PATH_FEATURES + WORD_FEATURES] = counts / np.sqrt(np.maximum(np.bincount(owner, minlength=len(page)), 1))[:, None]
    return out


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [list(blocks(html)) for html in batch.column("html").to_pylist()]
        pages = [p for p in pages if 0 < len(p) <= TRAINING_BLOCKS]
        yield pa.RecordBatch.from_arrays([
            list_array([features(p).ravel() for p in pages], pa.float32()),
            list_array([np.array([marked_label(b[0]) for b in p], np.float32) for p in pages], pa.float32()),
        ], names=["features", "labels"])


def learn_blocks(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> Weights | None:
    """Train the labeller on a bounded sample of pages; None if no block is marked."""
    pages = pages.where(F.col("html").isNotNull())
    share = training_pages / max(pages.count(), 1)
    if share < 1:
        pages = pages.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = sorted(pages.select("html").distinct().mapInArrow(_training_rows, "features array<float>, labels array<float>").collect())
    labels = [np.array(r.labels, np.float32) for r in rows]
    if not any((y >= 0).any() for y in labels):
        return None
    return train([np.array(r.features, np.float32).reshape(len(y), -1) for r, y in zip(rows, labels)], labels, PATH_FEATURES)


def extract_text(pages: DataFrame, weights: Weights | None) -> DataFrame:
    """``page_id, url, text, n_chars``: the blocks labelled as main text, in page
    order, with an empty line between them.

    Character references are decoded and white space inside a block becomes one
    space. Scripts, styles, comments in the markup and form controls are never text.
    A null or empty page, and a page without main text, gets the empty text. Without
    weights (no page to learn from) blocks go by their markup alone. Every row stays,
    repeated ones too.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held, size = [], [], 0

            def label() -> None:
                if weights is None:
                    chances = [[float(marked_label(b[0]) == 1) for b in page] for page in held]
                else:
                    rows, ends = features([b for page in held for b in page]), np.cumsum([len(p) for p in held])
                    chances = main_text_chances(np.split(rows, ends[:-1]), weights)
                out.extend("\n\n".join(b[1] for b, chance in zip(p, c) if chance > 0.5) for p, c in zip(held, chances))
                held.clear()

            for html in batch.column("html"):
                held.append(list(blocks(html.as_py() or "")))
                size += len(held[-1])
                if size > BLOCKS_AT_ONCE:
                    label()
                    size = 0
            if held:
                label()
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], names=["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_text(pages, learn_blocks(pages))
