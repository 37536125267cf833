"""Main text of web pages: flat text blocks, told apart by a small decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by its number of words and its
link density, those of the blocks before and after it, and the part of the page it stands in (marked as an
article, marked as something else, or unmarked).  A decision tree trained on ``labelled_blocks.csv``, block
measures of made-up pages labelled by hand, tells the main text from the rest.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from html import unescape
from pathlib import Path

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.frames import map_texts, read_table

LABELLED_BLOCKS = Path(__file__).with_name("labelled_blocks.csv")
FEATURES = ["part", "heading", "words", "density", "words_before", "density_before", "words_after", "density_after"]

# Where a block stands.  A firm mark holds for all that is inside; an article inside a loose one is an article.
FIRM, LOOSE, UNMARKED, ARTICLE = -2, -1, 0, 1
PARTS = {"boilerplate": FIRM, "unmarked": UNMARKED, "article": ARTICLE}

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_NEXT = HEADINGS | {"p"}       # their end tags are often missing
FIRM_TAGS = frozenset("nav footer aside dialog menu select button svg template noscript".split())
BLOCK_TAGS = FIRM_TAGS | CLOSED_BY_NEXT | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form header html legend "
    "li main ol pre section summary table tbody td tfoot th thead tr ul".split())
LONE_TAGS = frozenset("hr".split())     # blocks without content

# Words in a class, id or role that mark a part as no main text.
COMMENT_MARKS = frozenset("comment comments respond disqus kommentar kommentare commentaire commentaires comentario comentarios".split())
MARKS = frozenset(
    "ad ads advert advertisement adverts anuncio banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header login menu modal "
    "nav navbar navigation newsletter notice popup promo publicidad related search share sharing sidebar signup social sponsor "
    "sponsored subscribe werbung widget".split())
# Beside one of these, such a word describes the page's frame rather than the part itself.
FRAME_MARKS = frozenset("article content has layout main no page with wrapper".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|title|textarea|iframe|noframes|xmp)\b.*?(?:</(?:script|style|title|textarea|iframe|noframes|xmp)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^<>"'])*+|[^<>]*+)>"""
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z", re.S | re.I)
MARKED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARK_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def part_inside(part: int, tag: str, attributes: str) -> int:
    """The part that the content of an element stands in, given the part around it."""
    if part == FIRM or tag in FIRM_TAGS:
        return FIRM
    marks = set()
    if attributes and tag not in ("html", "body"):
        marks = {w.lower() for m in MARKED.finditer(attributes) for w in MARK_WORDS.findall(m[1] or m[2] or m[3] or "")}
    if marks & COMMENT_MARKS and not marks & FRAME_MARKS:
        return FIRM
    if tag in ("article", "main") or marks >= {"article", "body"}:
        return ARTICLE
    if tag == "form" or tag == "header" and part != ARTICLE:
        return LOOSE
    if marks & MARKS and not marks & FRAME_MARKS and not (part == ARTICLE and "header" in marks):
        return LOOSE
    return part


def blocks(html: str) -> list[tuple[str, int, int, int, int]]:
    """(text, part, heading, words, linked words) of every block of a page that has words."""
    found, pieces, links = [], [], 0
    open_tags, count = [("", UNMARKED)], Counter()
    at = 0

    def flush() -> None:
        words = " ".join(unescape("".join(t for t, _ in pieces)).split())
        if words:
            linked = len(unescape(" ".join(t for t, a in pieces if a)).split())
            n = words.count(" ") + 1
            tag, part = open_tags[-1]
            found.append((words, part, int(tag in HEADINGS), n, min(linked, n)))
        pieces.clear()

    def close() -> None:
        count[open_tags.pop()[0]] -= 1

    for m in TOKEN.finditer(html):
        if m.start() > at:
            pieces.append((html[at:m.start()], links > 0))
        at = m.end()
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag == "br":
            pieces.append((" ", False))
        elif tag in LONE_TAGS:
            flush()
        elif tag in BLOCK_TAGS:
            flush()
            if m["end"]:
                while count[tag] and open_tags[-1][0] != tag:
                    close()
                if count[tag]:
                    close()
            else:
                if open_tags[-1][0] in CLOSED_BY_NEXT:
                    close()
                open_tags.append((tag, part_inside(open_tags[-1][1], tag, m["attributes"])))
                count[tag] += 1
    pieces.append((html[at:], links > 0))
    flush()
    return found


def features(measures: list[tuple[int, int, int, int]]) -> list[tuple[float, ...]]:
    """``FEATURES`` of the blocks of one page, from their (part, heading, words, linked words)."""
    own = [(0.0, 0.0), *[(float(n), linked / n) for _, _, n, linked in measures], (0.0, 0.0)]
    return [(float(max(part, LOOSE)), float(heading), *own[i + 1], *own[i], *own[i + 2])
            for i, (part, heading, _, _) in enumerate(measures)]


def train_tree(spark: SparkSession, labelled: Path = LABELLED_BLOCKS, depth: int = 6) -> tuple:
    """A decision tree as nested tuples: (feature number, threshold, tree up to it, tree above it), or a class.

    Every labelled page without marks is learned a second time as it would look with its parts marked, and every
    marked block once more as the only block of a page, since marks tell more than the blocks around.
    """
    pages: dict[str, list] = {}
    with open(labelled, newline="") as f:
        for r in csv.DictReader(f):
            pages.setdefault(r["page"], []).append((PARTS[r["part"]], int(r["heading"]), int(r["words"]), int(r["linked"]), float(r["main"])))
    pages |= {f"{name}, marked": [(ARTICLE if r[-1] else LOOSE, *r[1:]) for r in page]
              for name, page in pages.items() if page[0][0] == UNMARKED}
    pages |= {f"{name}, block {i}": [r] for name, page in pages.items() for i, r in enumerate(page) if r[0] != UNMARKED}
    rows = [(*x, r[-1]) for page in pages.values() for x, r in zip(features([r[:-1] for r in page]), page)]
    table = spark.createDataFrame(rows, [*FEATURES, "main"]).coalesce(1)
    model = DecisionTreeClassifier(labelCol="main", maxDepth=depth, maxBins=64, minInstancesPerNode=2, seed=1).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table))

    def nested(node):
        if node.numDescendants() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), nested(node.leftChild()), nested(node.rightChild())
    return nested(model._call_java("rootNode"))


def decide(tree: tuple | float, x: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if x[feature] <= threshold else high
    return tree == 1.0


def main_text(html: str | None, tree: tuple) -> str:
    """The blocks of the main text, white space made single, with an empty line between them."""
    found = blocks(html or "")
    return "\n\n".join(b[0] for b, x in zip(found, features([b[1:] for b in found])) if decide(tree, x))


def extract(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``pages``, text (main text of the column html) and n_chars (its code points).

    One row per row, repeated ones too.  Null and empty pages, and those without main text, have an empty
    text.  Pages are read whole, however long.
    """
    tree = train_tree(pages.sparkSession)

    def start():
        def run(pages):
            texts = [main_text(p, tree) for p in pages]
            return pa.array(texts, pa.string()), [len(t) for t in texts]
        return run
    kept = pages.select(F.struct(*keep).alias("page"), F.col("html").alias("text"))
    return map_texts(kept, ["page"], "text string, n_chars long", start).select("doc.page.*", "text", "n_chars")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages of a folder."""
    return extract(read_table(spark, folder, "pages"), ["page_id", "url"])
