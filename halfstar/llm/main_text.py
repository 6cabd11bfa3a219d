"""The main text of web pages: the article without what surrounds it.

Boosted trees judge every element and every run of text from its tag, the words of its
attributes, its depth, its neighbours and how densely its subtree is filled with text. The
page is then decoded as a whole: what lies in a rejected element is rejected with it, so
the choice for an element and for its parts never contradict each other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.llm.batches import add_columns
from halfstar.llm.boosting import BoostedTrees, fit_trees
from halfstar.llm.dom import TEXT, Tree, attribute_words
from halfstar.llm.layouts import MARK, PARAGRAPHS, labelled_page
from halfstar.sources.tables import table_path

#: Words in attributes that tell what an element is for.
PURPOSES = {
    "content": "article content post entry story main text body",
    "navigation": "nav navigation menu breadcrumb breadcrumbs toc pagination pager",
    "edge": "header footer masthead banner topbar copyright colophon contentinfo",
    "aside": "sidebar aside widget related recommended rail complementary trending",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "comments": "comment comments respond replies reply discussion disqus",
    "notice": "cookie cookies consent notice gdpr alert popup modal newsletter subscribe overlay",
    "sharing": "share sharing social tags meta author",
}
TAGS = {
    "article": "article main",
    "navigation": "nav",
    "edge": "header footer",
    "aside": "aside",
    "form": "form fieldset",
    "heading": "h1 h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre",
    "list": "ul ol dl li dt dd",
    "table": "table tbody thead tr td th",
    "head": "head",
}
#: Pages whose texts fill the training layouts; fewer are read where they have more
#: characters than this on average.
TRAINING_PAGES = 400
TRAINING_CHARS = 50_000

_PURPOSE_BIT = {w: 1 << i for i, words in enumerate(PURPOSES.values()) for w in words.split()}
_TAG_BIT = {w: 1 << (len(PURPOSES) + i) for i, words in enumerate(TAGS.values()) for w in words.split()}
_BITS = len(PURPOSES) + len(TAGS)


class Reader:
    """Reads pages into features, remembering what attributes it has seen before."""

    def __init__(self):
        self._seen: dict[str, int] = {}

    def _own(self, tag: str, attributes: str) -> int:
        bits = _TAG_BIT.get(tag, 0)
        if attributes:
            known = self._seen.get(attributes)
            if known is None:
                known = 0
                for word in attribute_words(attributes):
                    known |= _PURPOSE_BIT.get(word, 0)
                if len(self._seen) < 10_000:
                    self._seen[attributes] = known
            bits |= known
        return bits

    def features(self, trees: list[Tree]) -> np.ndarray:
        """One row for each element and run of text of all pages."""
        own, above, depth, place, siblings = [], [], [], [], []
        parent, last, size, linked, marks, start = [], [], [], [], [], []
        for tree in trees:
            base = len(own)
            seen = [0] * len(tree.tag)
            for i, (tag, attributes, up) in enumerate(zip(tree.tag, tree.attributes, tree.parent)):
                bits = self._own(tag, attributes)
                own.append(bits)
                if up < 0:
                    above.append(0)
                    depth.append(0)
                    place.append(0)
                else:
                    above.append(above[base + up] | own[base + up])
                    depth.append(depth[base + up] + 1)
                    place.append(seen[up])
                    seen[up] += 1
            siblings += [seen[up] if up >= 0 else 1 for up in tree.parent]
            parent += [base + max(up, 0) for up in tree.parent]
            last += [base + end for end in tree.last]
            size += map(len, tree.text)
            linked += tree.linked
            marks += [t.count(",") + t.count(".") for t in tree.text]
            start += [base] * len(tree.tag)
        own_bits, above_bits = (np.array(x)[:, None] >> np.arange(_BITS) & 1 for x in (own, above))
        first, last, parent, start = np.arange(len(own)), np.array(last), np.array(parent), np.array(start)
        total = lambda x: np.concatenate([[0], np.cumsum(x)])
        inside = lambda x: total(x)[last] - total(x)[first]
        chars, links, stops = inside(size), inside(linked), inside(marks)
        elements = last - first
        page = chars[start]
        columns = [
            np.log1p(chars),
            chars / (page + 1),
            links / (chars + 1),
            stops / (chars + 1),
            chars / elements,
            np.log(elements),
            np.array(depth),
            np.array(place),
            np.array(siblings),
            np.log1p(chars[parent]),
            links[parent] / (chars[parent] + 1),
            chars[parent] / elements[parent],
            (total(size)[first] - total(size)[start]) / (page + 1),
        ]
        return np.concatenate([own_bits, above_bits, np.stack(columns, 1)], 1).astype(np.float32)


def decode(tree: Tree, odds: list[float]) -> list[bool]:
    """The most likely choice of elements under the rule that a rejected element's parts are
    rejected too. The page itself is always kept."""
    n = len(tree.tag)
    take, leave = [0.0] * n, [0.0] * n
    for i in range(n - 1, 0, -1):
        take[i] += odds[i]  # log-odds against leaving, which counts as 0
        up = tree.parent[i]
        take[up] += max(take[i], leave[i])
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[tree.parent[i]] and take[i] > leave[i]
    return kept


def train(texts: list[list[str]], seed: int = 11) -> BoostedTrees:
    """Fit the trees on generated layouts whose main text is known by construction, filled
    with the given paragraphs, or with PARAGRAPHS if there are none. An element is wanted if
    it holds any main text."""
    rng = np.random.default_rng(seed)
    trees = [Tree(labelled_page(texts or PARAGRAPHS, rng)) for _ in range(TRAINING_PAGES)]
    wanted: list[bool] = []
    for tree in trees:
        main = [False] * len(tree.tag)
        holds = [False] * len(tree.tag)
        for i, (tag, attributes, up) in enumerate(zip(tree.tag, tree.attributes, tree.parent)):
            main[i] = f'{MARK}="1"' in attributes or (main[up] and f'{MARK}="0"' not in attributes if up >= 0 else False)
            holds[i] = main[i] and tag == TEXT
        for i in range(len(tree.tag) - 1, 0, -1):
            holds[tree.parent[i]] |= holds[i]
        wanted += holds
    return fit_trees(Reader().features(trees), np.array(wanted, float))


def extract(model: BoostedTrees, reader: Reader, pages: list[str]) -> list[str]:
    """The main text of each page, its blocks set apart by an empty line."""
    trees = [Tree(page) for page in pages]
    if not trees:
        return []
    odds = model.log_odds(reader.features(trees)).tolist()
    texts, at = [], 0
    for tree in trees:
        kept = decode(tree, odds[at : at + len(tree.tag)])
        at += len(tree.tag)
        texts.append("\n\n".join(text for text, keep in zip(tree.text, kept) if text and keep))
    return texts


def training_texts(pages: DataFrame, html_col: str = "html") -> list[list[str]]:
    """The paragraphs of about TRAINING_PAGES different pages, chosen by hash, or of as many
    as have TRAINING_CHARS characters each. Copies of a page count once."""
    rows = pages.select(html_col).where(F.length(html_col) > 0)
    key = F.xxhash64(html_col)
    different, chars = rows.agg(F.approx_count_distinct(key), F.avg(F.length(html_col))).first()
    wanted = TRAINING_PAGES * min(1.0, TRAINING_CHARS / (chars or 1))
    place = F.pmod(key, F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = rows.where(place < wanted / max(different, 1))
    sample = sorted(chosen.distinct().collect())
    texts = [[t for t in Tree(r[0]).text if len(t) > 40] for r in sample]
    return [t for t in texts if t]


def fit(pages: DataFrame, html_col: str = "html") -> BoostedTrees:
    """Train with the pages' own paragraphs, or built-in ones if they have none."""
    return train(training_texts(pages, html_col))


def extract_main_text(pages: DataFrame, model: BoostedTrees, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page, and ``n_chars``. A null or
    empty page has an empty text. Input columns with these names are replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def make():
        reader = Reader()

        def compute(html: list[str]) -> list:
            texts = extract(shared.value, reader, html)
            return [texts, [len(t) for t in texts]]

        return compute

    return add_columns(pages, html_col, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], make)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return extract_main_text(pages.select("page_id", "url", "html"), fit(pages)).drop("html")
