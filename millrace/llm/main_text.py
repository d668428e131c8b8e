"""Main text of web pages from flat text blocks.

A page is cut into blocks at the borders of block-level elements. A decision tree decides which
blocks belong to the article. It sees a block's words and share of linked words, the same two of the
blocks before and after, whether the block lies in an article, beside one, or in page furniture (menus,
footers, sidebars, forms, adverts, comments). It is trained on the small table of labelled pages beside
this module, which gives each block's words and linked words in page order.

Within a block, character references are decoded and white space becomes single spaces; blocks are
joined in page order by a blank line. A null or empty page, or one without article blocks, has the
empty text. Markup that is left open at the end of a page closes there.
"""

from __future__ import annotations

import csv
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrace.llm.batches import text_chunks, texts_of

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_furniture",
            "beside_article"]

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p
pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is not markup and never text of the page.
RAW_TAGS = "script|style|title|textarea|iframe"
#: Elements whose content is markup, but never text of the page.
HIDDEN_TAGS = frozenset("template noscript object svg math canvas select button audio video".split())
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog search".split())
ARTICLE_TAGS = frozenset("article main".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
commentlist complementary consent contentinfo cookie cookies copyright disqus footer gdpr header masthead menu menubar modal nav
navbar navigation newsletter notice pager pagination popup promo promoted related replies reply respond share sharing sidebar signup
social sponsor sponsored subscribe toolbar topbar widget""".split())
#: Of these, words for furniture that may hold articles of its own, such as comments and teasers.
FOREIGN_NAMES = frozenset("""ad ads advert adverts advertisement advertising comment comments commentlist disqus promo promoted related
replies reply respond sponsor sponsored""".split())
#: Words that say where or how something stands. A name of these and furniture words alone marks furniture;
#: any other word, as in comment-on-law or social-policy, tells what a text is about.
PLACE_NAMES = frozenset("""area article articles bar block body bottom box btn button buttons card center col column container content
cta entries entry extra feed fixed float form global group home icons in inner item items js layout left lg like link links list
main md media menu mobile more module new next of outer page panel popular post posts prev primary recent region right row secondary
section site slot sm sticky story tertiary text thread title top up us user web wp wrap wrapper""".split())
#: Names of a page's layout, such as has-sidebar, tell what lies beside the text.
LAYOUT_WORDS = frozenset("has no not with without".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:{RAW_TAGS})(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    rf"|<({RAW_TAGS})(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*>|<[!?/][^>]*>|<", re.I | re.S)
#: Furniture that may hold articles of its own.
FOREIGN_TAGS = FURNITURE_TAGS - {"form"} | {"header"}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORDS_OF_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def furniture_words(attributes: str) -> frozenset[str]:
    """Furniture words of the names in a tag's attributes, of names without any other meaning."""
    found: set[str] = set()
    for name in " ".join(value.strip("\"'") for value in NAMES.findall(attributes)).split():
        words = {word.lower() for word in WORDS_OF_NAME.findall(name)}
        if not words & LAYOUT_WORDS and words <= FURNITURE_NAMES | PLACE_NAMES:
            found |= words & FURNITURE_NAMES
    return frozenset(found)


class HiddenElements:
    """Where elements that hide their content end. One that is never closed hides only the words right after it."""

    def __init__(self, page: str):
        self.page = page
        self.left_open: set[str] = set()  # tags that are not met again

    def end(self, tag: str, at: int) -> int:
        """End of the element ``tag`` whose start tag ends at ``at``."""
        if tag not in self.left_open:
            found = re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*>?", re.I).search(self.page, at)
            if found and found[1]:
                return found.end()
            if not found:
                self.left_open.add(tag)
        return max(self.page.find("<", at), at)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    in_article: bool
    in_furniture: bool


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, hidden elements left out."""
    blocks: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    opened: list[tuple[str, bool, bool, bool]] = []  # block elements: tag, article, furniture, foreign
    article = furniture = foreign = in_link = False
    hidden = HiddenElements(page)

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            linked = len(html.unescape(" ".join(links)).split())
            blocks.append(Block(text, text.count(" ") + 1, linked, article, furniture))
        parts.clear()
        links.clear()

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() < at:
            continue
        if token.start() > at:
            parts.append(page[at:token.start()])
            if in_link:
                links.append(parts[-1])
        at = token.end()
        tag = token[3]
        if tag is None:
            if token[0] == "<":
                parts.append("<")
            continue
        tag, closing = tag.lower(), token[2]
        if tag in HIDDEN_TAGS:
            if not closing and not token[4].endswith("/"):
                at = hidden.end(tag, at)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            close_block()
            in_link = False
            if closing:
                for k in range(len(opened) - 1, -1, -1):
                    if opened[k][0] == tag:
                        del opened[k:]
                        break
            elif tag != "hr":
                while opened and opened[-1][0] == "p" or tag == "li" and opened and opened[-1][0] == "li":
                    opened.pop()
                article, furniture, foreign = opened[-1][1:] if opened else (False, False, False)
                if tag == "main" or tag == "article" and not article and not foreign:
                    furniture = foreign = False  # the text of the page, whatever its wrappers are called
                names = furniture_words(token[4]) if "=" in token[4] and tag not in ("html", "body") else frozenset()
                if article:
                    names -= {"header"}  # that of the article, with its title
                furniture = furniture or tag in FURNITURE_TAGS or tag == "header" and not article or bool(names)
                foreign = foreign or furniture and (tag in FOREIGN_TAGS or bool(names & FOREIGN_NAMES))
                opened.append((tag, article or tag in ARTICLE_TAGS, furniture, foreign))
            article, furniture, foreign = opened[-1][1:] if opened else (False, False, False)
    parts.append(page[at:])
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block of one page."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    flags = np.array([(b.in_article, b.in_furniture) for b in blocks], float).reshape(-1, 2)
    beside = flags[:, :1].any() & (flags[:, :1] == 0)
    return np.concatenate([own, around[:-2], around[2:], flags, beside], axis=1)


@dataclass
class Node:
    """A split on ``feature <= limit``, or a leaf with its share of article blocks."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.share)
        left = rows[:, self.feature] <= self.limit
        found = np.empty(len(rows))
        found[left], found[~left] = self.low.predict(rows[left]), self.high.predict(rows[~left])
        return found


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A classification tree by Gini impurity; the first best split in feature order wins a tie."""
    share = labels.mean()
    best = (share * (1 - share) * len(labels) - 1e-9, -1, 0.0)
    for feature in range(rows.shape[1]) if depth else ():
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, feature] <= limit
            impurity = sum(side.mean() * (1 - side.mean()) * len(side) for side in (labels[left], labels[~left]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, limit)
    _, feature, limit = best
    if feature < 0:
        return Node(share)
    left = rows[:, feature] <= limit
    return Node(share, feature, limit, grow_tree(rows[left], labels[left], depth - 1),
                grow_tree(rows[~left], labels[~left], depth - 1))


def labelled_pages() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks in this package's table of labelled pages."""
    pages: dict[str, list[dict[str, str]]] = {}
    with resources.files(__package__).joinpath("labelled_blocks.csv").open() as lines:
        for row in csv.DictReader(lines):
            pages.setdefault(row["page"], []).append(row)
    rows = [block_features([Block("", int(row["words"]), int(row["linked"]), row["in_article"] == "1", row["in_furniture"] == "1")
                            for row in page]) for page in pages.values()]
    return np.concatenate(rows), np.array([float(row["main"]) for page in pages.values() for row in page])


@cache
def trained_tree() -> Node:
    """The tree for the labelled pages of this package."""
    return grow_tree(*labelled_pages())


def main_texts(pages: list[str], tree: Node | None = None) -> list[str]:
    """The main text of each page, by the tree of this package unless another is given."""
    blocks = [page_blocks(page) for page in pages]
    rows = np.concatenate([block_features(own) for own in blocks]) if pages else np.zeros((0, len(FEATURES)))
    chosen = iter(((tree or trained_tree()).predict(rows) > 0.5).tolist())
    return ["\n\n".join([block.text for block in own if next(chosen)]) for own in blocks]


def extract_main_text(df: DataFrame, page: str = "html", to: str = "text") -> DataFrame:
    """``df`` with the main text of the column ``page`` as ``to`` in its place."""
    kept = df.drop(to) if to != page else df
    names = [name for name in kept.columns if name != page]
    tree = trained_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, page):
                texts = pa.array(main_texts(texts_of(part, page), tree), pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), texts], [*names, to])

    fields = [field for field in kept.schema.fields if field.name != page]
    return kept.mapInArrow(run, T.StructType([*fields, T.StructField(to, T.StringType(), False)]))
