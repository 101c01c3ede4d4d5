"""Extracts the main text of web pages by two passes over their blocks.

The first pass decides the clear cases: menus, adverts and other parts that the markup names, blocks
made of links, and running text, which is long or rich in stop words. The second lets the short blocks
in between take the label of the nearest decided block. Stop words are known for four languages; where
a page is in another, its long blocks are judged by length and links alone. Where a page marks its
article, only blocks of the article can be text, and an undecided one among them is. Of a header inside
the article, its headings stay. Comments are left out, also where each is marked as an article.

Malformed markup is read as far as possible, much as browsers do; it never raises an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_CHARS = 140
SHORT_CHARS = 70
STOP_WORD_SHARE = 0.3
LINK_SHARE = 0.5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or that the this to was which with
auch auf aus das dem den der des die ein eine er für im in ist mit nicht sich sie und von zu
au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une
al como con de del el en es la las lo los más no para por que se su un una y
""".split())

_SKIPPED = frozenset("script style template noscript svg math iframe object select option button textarea head".split())
#: Elements that show nothing, so a word may go on behind them.
_UNSEEN = frozenset("script style template noscript".split())
#: How firmly an element stands apart from the text: a heading is taken back out of a header, an article out of a form.
_HEADER, _FORM, _FIRM = 1, 2, 3
_APART = {"header": _HEADER, "form": _FORM} | dict.fromkeys("nav footer aside menu dialog".split(), _FIRM)
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr
""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in the class names, ids and roles of parts that aren't text.
_NAMED_APART = frozenset("""
ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
masthead menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor
sponsored subscribe toolbar widget
""".split())
#: Words that may stand beside them in one name, as in `comment-list`; with others, as in `has-sidebar`, it names a wrapper.
_BESIDE = frozenset("""
area articles author bar block body bottom box button buttons container content form holder inner item items links list main
message page policy posts reader readers reply section signup site text thread top user wrap wrapper
""".split())
#: Names that set even an article apart, which may be one comment of many.
_NOT_ARTICLE = frozenset("ad ads advert advertisement comment comments".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_LATIN = re.compile("[A-Za-z\u00c0-\u024f\u1e00-\u1eff]")
#: Chinese, Japanese and Korean characters, which count as two: they say more than a letter does.
_WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


@lru_cache(10_000)
def _names_apart(name: str, words: frozenset[str]) -> bool:
    """Whether a class name, id or role consists of some of these words and others of page layout."""
    found = {w.lower() for w in _NAME_WORD.findall(name)}
    return not words.isdisjoint(found) and found <= words | _BESIDE


class _Blocks(HTMLParser):
    """Splits a page into blocks: [text, characters in links, apart, in an article]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, skipped, how firmly apart, in an article
        self.parts: list[str] = []
        self.linked = 0
        self.links = 0

    def state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Reads `<![...` up to the next `>` as a comment, as browsers do; the parser fails on unknown ones."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, apart, article = self.state()
            self.blocks.append((text, self.linked, apart > 0, article))
        self.parts, self.linked = [], 0

    def end_head(self, anywhere: bool = False) -> None:
        """Closes a head whose end tag was left out: the innermost element, or one `anywhere`."""
        for i in range(0 if anywhere else max(0, len(self.open) - 1), len(self.open)):
            if self.open[i][0] == "head":
                del self.open[i:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.end_head(tag == "body")
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag in _INLINE or tag in _VOID:
            return
        skipped, apart, article = self.state()
        if tag in _UNSEEN or skipped:
            self.open.append((tag, True, apart, article))
            return
        self.end_block()
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        skipped, apart, article = self.state()
        if tag == "main" or (tag == "article" and apart < _FIRM):
            apart = apart if article else 0
        article = article or tag in _ARTICLE
        if tag in _HEADINGS and article and apart == _HEADER:
            apart = 0
        words = frozenset() if tag in ("html", "body", "main") else _NOT_ARTICLE if tag == "article" else _NAMED_APART
        if any(_names_apart(name, words) for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()):
            apart = _FIRM
        self.open.append((tag, tag in _SKIPPED, max(apart, _APART.get(tag, 0)), article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _INLINE and tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in _INLINE or tag in _VOID:
            return
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag not in _UNSEEN and not (self.state()[0] if at is None else at and self.open[at - 1][1]):
            self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if self.state()[0]:
            return
        self.parts.append(data)
        if self.links and not (self.open and self.open[-1][0] in _HEADINGS and self.state()[2]):
            self.linked += len(data)


def _is_long(text: str) -> bool:
    return len(text) >= LONG_CHARS or (not text.isascii() and len(text) + len(_WIDE.findall(text)) >= LONG_CHARS)


def _stop_words(text: str) -> tuple[int, int]:
    """The number of stop words and of all words."""
    words = text.lower().split()
    return sum([w.strip(".,;:!?#$%&*|()\"'") in STOP_WORDS for w in words]), len(words)


def _first_labels(blocks: list[tuple[str, int, bool, bool]]) -> list[bool | None]:
    """Whether each block is text, where it can be told without its neighbours."""
    marked = any(article and not apart for _, _, apart, article in blocks)
    labels: list[bool | None] = []
    unclear, known = [], 0
    for i, (text, linked, apart, article) in enumerate(blocks):
        if apart or (marked and not article) or linked > LINK_SHARE * len(text):
            labels.append(False)
            continue
        stops, words = _stop_words(text)
        long = _is_long(text)
        if long and (article or stops >= STOP_WORD_SHARE / 2 * words):
            labels.append(True)
        elif len(text) >= SHORT_CHARS and stops >= STOP_WORD_SHARE * words:
            labels.append(True)
        else:
            labels.append(False if long else None)
            if long:
                unclear.append(i)
            continue
        known += len(text)
    # Where most text has the stop words, a long block without them is a list, unless its script is another.
    other = known < sum(len(blocks[i][0]) for i in unclear)
    for i in unclear:
        labels[i] = other or _other_script(blocks[i][0])
    return labels


def _other_script(text: str) -> bool:
    """Whether most letters aren't Latin."""
    return not text.isascii() and 2 * len(_LATIN.findall(text)) < sum(map(str.isalpha, text))


def main_text(html: str | None) -> str:
    """The text of a page's article, its blocks joined by one space; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    labels = _first_labels(parser.blocks)
    decided = [i for i, x in enumerate(labels) if x is not None]
    kept, k = [], 0
    for i, (block, label) in enumerate(zip(parser.blocks, labels)):
        if label is None and not block[3]:
            while k < len(decided) and decided[k] < i:
                k += 1
            near = [j for j in decided[max(0, k - 1) : k + 1]]
            # Of two blocks equally near, one of text decides.
            label = bool(near) and min((abs(j - i), not labels[j]) for j in near)[1] is False
        if label or (label is None and block[3]):
            kept.append(block[0])
    return " ".join(kept)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replaces the html column by `text`, the main text; an existing column of that name gives way.

    Null and empty html give an empty text.
    """
    rest = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(html_col)
            texts = pa.array([main_text(x.as_py()) for x in batch.column(at)], pa.string())
            yield batch.set_column(at, "text", texts)

    schema = ", ".join(
        "text string" if f.name == html_col else f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields
    )
    return rest.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main texts of the `pages` table of a folder."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).withColumn("n_chars", F.char_length("text").cast("long"))
