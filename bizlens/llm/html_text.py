"""Extract the main text of web pages.

A page is cut into flat text blocks at its block-level tags.  Each block is
described by its words and link density, those of the blocks before and after
it, and what it lies in: page furniture (menus, footers, sidebars, notices,
adverts, forms, reader comments), known from element names, roles and the last
word of class names, or an article.  Class names such as ``has-sidebar`` or
``tag-search`` tell what a page has or is about and don't count.  What holds most
of a page's words and its headline is no furniture, whatever its name.  A decision tree, trained on the labelled
blocks of ``LABELLED_BLOCKS``, tells which blocks are main text.

Character references are decoded; white space within a block becomes one space
and blocks are joined by an empty line.  Null and empty pages, and pages
without main text, give the empty text.  Unclosed tags and comments end with
the page.

Each row is handled by itself, so repeated rows get the same result; an empty table gives an
empty one.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content isn't text of the page.
SKIPPED = "script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|</?[a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output picture progress q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tags may be missing: the next of them ends them.
OPEN_ENDED = frozenset("p li dt dd td th h1 h2 h3 h4 h5 h6".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies dialog disqus disclaimer footer form gdpr header hint links login masthead menu message meta modal nav "
    "navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar topbar widget widgets".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies reply respond".split())
#: First words of class names that tell what an element has or is about, not what it is.
MODIFIERS = frozenset("has with without no not is tag category type format status".split())
ARTICLE = frozenset("article main".split())
ARTICLE_NAMES = frozenset("article articlebody content entry main post story text".split())

COLUMNS = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")
#: Blocks judged by hand: COLUMNS as above (links are shares of words; furniture and article 0 or 1), then 1 for main text.
LABELLED_BLOCKS = """
   1 1.0    0 0.0    1 1.0 1 0  0   menu entry
   2 1.0    1 1.0    2 1.0 1 0  0   menu entry
   1 1.0    1 1.0   60 0.0 1 1  0   menu within an article
  12 0.0    1 1.0   10 0.0 1 0  0   advert before a headline
  40 0.0   10 0.0   12 0.0 1 0  0   long advert
  25 0.0   80 0.0   90 0.0 1 1  0   advert between paragraphs
   9 0.0   30 0.0    0 0.0 1 0  0   footer
  60 0.0    9 0.0    0 0.0 1 0  0   long footer
  70 0.1    8 0.0   50 0.0 1 1  0   reader comment
   3 0.0   70 0.0   40 0.0 1 1  0   name of a commenter
  35 0.0    2 0.5    6 1.0 1 0  0   sidebar text
   8 0.0   12 0.0  100 0.0 0 1  1   headline of an article
   1 0.0    8 0.0    1 0.0 0 1  1   paragraph of one word
   1 0.0  100 0.0    0 0.0 0 1  1   last word of an article
 120 0.0    8 0.0   60 0.0 0 1  1   paragraph
  60 0.2  120 0.0    1 0.0 0 1  1   paragraph with a link
   5 1.0   60 0.0   70 0.0 0 1  1   paragraph that is one link
   4 1.0    8 0.0    3 1.0 0 1  1   first source of an article's list
   3 1.0    4 1.0    0 0.0 0 1  1   last source of an article's list
   6 0.0   30 0.0    4 1.0 0 1  1   heading of an article's sources
   2 0.0    0 0.0    3 1.0 0 1  1   headline before a linked line
  12 0.0    3 1.0    5 1.0 0 1  1   sentence between links
   2 1.0    2 1.0    2 1.0 0 0  0   link list without a name
   4 1.0    0 0.0    3 1.0 0 0  0   link at the top
   3 1.0   80 0.0    0 0.0 0 0  0   link at the bottom
  30 0.9   40 0.0   25 0.9 0 0  0   teasers
   4 0.0    2 1.0    3 1.0 0 0  0   heading of a link list
   6 0.0    3 1.0    0 0.0 0 0  0   copyright line after links
   5 0.0    0 0.0    2 1.0 0 0  0   site name above the menu
   9 0.0    0 0.0    2 1.0 0 0  0   slogan above the menu
  12 0.0    3 1.0    0 0.0 0 0  0   long copyright line after links
  14 0.0    2 1.0    2 1.0 0 0  0   sentence among links
   3 0.0    2 1.0   80 0.0 0 0  1   short headline
   7 0.0    2 1.0   80 0.0 0 0  1   headline without an article element
  80 0.0    7 0.0   90 0.0 0 0  1   paragraph without an article element
  90 0.1   80 0.0    3 0.0 0 0  1   paragraph with a link
   3 0.0   90 0.0   60 0.0 0 0  1   short paragraph between long ones
  60 0.0    3 0.0    2 1.0 0 0  1   last paragraph before links
  50 0.0    0 0.0    0 0.0 0 0  1   page of one paragraph
   2 0.0    0 0.0    0 0.0 0 0  1   page of two words
  20 0.0   20 0.0   20 0.0 0 0  1   even paragraphs
   9 0.0   40 0.0    0 0.0 0 0  1   closing sentence
  50 0.0    2 1.0    0 0.0 0 0  1   only paragraph, after a menu
   1 0.0    0 0.0    4 0.0 0 0  1   headline before a short text
   4 0.0    1 0.0    2 1.0 0 0  1   short text between a headline and a link
   6 0.0    3 0.0    3 1.0 0 0  1   short text between a headline and a link
"""


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    rows = np.array([line.split()[:len(COLUMNS) + 1] for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return rows[:, :-1], rows[:, -1]


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree: a label, or (column, threshold, tree up to it, tree above it).

    Each split leaves the least Gini impurity; thresholds lie midway between values.
    """
    if len(set(labels)) == 1:
        return bool(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, column, float(threshold), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, threshold, low = best
    return column, threshold, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def apply_tree(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, threshold, low, high = tree
    return np.where(rows[:, column] <= threshold, apply_tree(low, rows), apply_tree(high, rows))


def _place(name: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element is page furniture, whether it is reader comments, and whether it is an article."""
    furniture, comments, article = name in FURNITURE or name == "header" and not in_article, False, name in ARTICLE
    if name not in ("html", "body"):
        for kind, *values in NAMES.findall(attributes):
            for value in "".join(values).lower().split():
                parts = [x for x in re.split(r"[^a-z]+", value) if x]
                known = [x for x in parts if x in FURNITURE_NAMES or x in ARTICLE_NAMES]
                if not known or parts[0] in MODIFIERS:
                    continue
                if known[-1] in FURNITURE_NAMES:
                    furniture = furniture or not (known[-1] == "header" and in_article)
                    comments = comments or known[-1] in COMMENT_NAMES
                elif kind.lower() != "role":
                    article = True
    return furniture, comments, article


class Furniture:
    """An element that looks like page furniture, and what it holds."""

    def __init__(self, name: str, comments: bool):
        self.is_form, self.comments, self.words, self.has_headline = name == "form", comments, 0, False

    def holds_the_page(self, words: int, all_inside: bool) -> bool:
        """Whether it wraps the page's own text, of ``words`` in all; ``all_inside`` if no text is outside of furniture."""
        return not self.comments and 2 * self.words > words and (self.has_headline or self.is_form and all_inside)


def text_blocks(page: str) -> tuple[list[str], list[tuple[int, float, int, int]]]:
    """The texts of a page's blocks, and for each its words, link share and whether it is in furniture and in an article."""
    texts, facts = [], []
    open_elements: list[tuple[str, tuple[Furniture, ...], bool]] = [("", (), False)]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if in_link:
                linked += len(text.split())

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            words = text.count(" ") + 1
            texts.append(text)
            _, inside, article = open_elements[-1]
            facts.append((words, min(1.0, linked / words), inside, article))
            for own in inside:
                own.words += words
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        elif name == "br":
            parts.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        close()
        if token[2]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
        elif name not in VOID:
            if name in OPEN_ENDED and open_elements[-1][0] in OPEN_ENDED:
                open_elements.pop()
            _, inside, in_article = open_elements[-1]
            furniture, comments, article = _place(name, token[4], in_article)
            if name in ("h1", "main") or name == "article" and not furniture:
                for own in inside:
                    own.has_headline = True
            open_elements.append((name, (*inside, Furniture(name, comments)) if furniture else inside, in_article or article))
            if furniture and name == "main":
                open_elements[-1][1][-1].has_headline = True
    add(page[at:])
    close()
    own_words = sum(words for words, _, inside, _ in facts if not any(x.comments for x in inside))
    all_inside = all(inside for _, _, inside, _ in facts)
    return texts, [(words, links, any(not x.holds_the_page(own_words, all_inside) for x in inside), article) for words, links, inside, article in facts]


def main_text(tree, page: str | None) -> str:
    texts, facts = text_blocks(page or "")
    if not texts:
        return ""
    own = np.array(facts, float)
    around = np.vstack([np.zeros(2), own[:, :2], np.zeros(2)])
    keep = apply_tree(tree, np.hstack([own[:, :2], around[:-2], around[2:], own[:, 2:]]))
    return "\n\n".join(text for text, kept in zip(texts, keep, strict=True) if kept)


def extractor():
    """A column function from a page's HTML to its main text."""
    tree = grow_tree(*labelled_blocks())
    return F.arrow_udf(lambda pages: pa.array([main_text(tree, page.as_py()) for page in pages], pa.string()), "string")


def run_main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", extractor()(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
