"""Extract the main text of web pages with a style tree for each site.

The pages of a host are merged into one tree of element paths. For each branch
of the tree, the entropy of its presentation (which child elements it has) and
of its content over the host's pages says how important it is: a branch that
looks and reads the same everywhere is part of the template. Such branches are
removed from each page, besides those whose markup names them as menus, adverts,
forms and the like, which a host with few pages cannot show by repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators.sizing import materialize
from geoweave.sources.tables import read_table

#: Branches below this importance are removed, if this many different pages of the host have them. Importance is an
#: entropy in nats, whatever the number of pages: two values, one of them on a tenth of the pages, have 0.33.
LEAST_IMPORTANCE = 0.32
LEAST_PAGES = 5

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr"
    " math menclose mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder"
    " munderover semantics".split()
)
_PROSE = set("h1 h2 h3 h4 h5 h6 p".split())
#: Elements without readable text.
_SILENT = set(
    "head script style noscript template svg annotation annotation-xml iframe object canvas audio video textarea select datalist".split()
)
#: Elements that are not part of an article.
_ASIDE = set("nav footer aside form button dialog menu".split())
_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Words in class and id names of elements that are not part of an article.
_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar"
    " navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice notices popup modal overlay newsletter"
    " subscribe subscription share sharing social related recommended comment comments disqus footer header masthead"
    " pagination pager login signup widget toolbar skip".split()
)
#: An element that starts ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_NAME_WORD = re.compile("[A-Za-z]+")


class Page(HTMLParser):
    """Elements of a page in order, each with its parent, and its text blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.keys = ["html"], [-1], [0]
        self.aside, self.silent, self.main = [False], [False], [""]
        self.open = [0]
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.owner = 0
        self.feed(html)
        self.close()
        self.end_block()
        for i in range(1, len(self.tags)):
            above = self.parents[i]
            self.aside[i] |= self.aside[above]
            self.main[i] = self.main[i] or self.main[above]

    def end_block(self) -> None:
        """Close the current block: white space becomes single spaces, empty blocks vanish."""
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.owner, text))
        self.text = []

    def handle_data(self, data: str) -> None:
        if not self.silent[self.open[-1]]:
            if not self.text:
                self.owner = self.open[-1]
            self.text.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in _INLINE:
            self.end_block()
            ending = _ENDS.get(tag, ())
            for at in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[at]]
                if name == "p" or name in ending:
                    del self.open[at:]
                    if name == "p":
                        break
                elif name not in _INLINE:
                    break
        if tag in _VOID or tag in ("html", "body"):
            return
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        above = self.open[-1]
        inside = any(self.tags[i] in ("article", "main") for i in self.open)
        # The id of an article's heading is often made from its words.
        telling = named.get("class") or "" if inside and tag in _PROSE else names
        words = set(map(str.lower, _NAME_WORD.findall(telling)))
        hidden = "hidden" in named or named.get("aria-hidden") == "true"
        aside = tag in _ASIDE or hidden or (named.get("role") or "") in _ROLES or (tag == "header" and not inside)
        told = bool(words & (_NAMES - {"header"} if inside else _NAMES))
        if tag in ("article", "main") and not (aside or told):
            # What holds the article is not a menu or notice, whatever its class is called; some pages are one form.
            for i in self.open:
                self.aside[i] &= self.tags[i] in _ASIDE and self.tags[i] != "form"
        self.tags.append(tag)
        self.parents.append(above)
        self.keys.append(xxhash.xxh64_intdigest(f"{tag} {names}", seed=self.keys[above]))
        self.aside.append(aside or told)
        self.silent.append(self.silent[above] or tag in _SILENT)
        self.main.append(tag if tag in ("article", "main") else "")
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if name == tag:
                del self.open[at:]
                break
            if tag in _INLINE and name not in _INLINE:
                break

    def branches(self) -> dict[int, tuple[int, int]]:
        """For each element path its presentation and its content as hashes, children included."""
        content = [0] * len(self.tags)
        children: list[set[int]] = [set() for _ in self.tags]
        for owner, text in self.blocks:
            content[owner] = xxhash.xxh64_intdigest(text, seed=content[owner])
        found: dict[int, tuple[int, int]] = {}
        for i in range(len(self.tags) - 1, 0, -1):
            above = self.parents[i]
            content[above] = (content[above] * 31 + content[i]) % (1 << 64)
            children[above].add(self.keys[i])
            style, text = found.get(self.keys[i], (0, 0))
            found[self.keys[i]] = (style ^ hash(frozenset(children[i])), (text * 31 + content[i]) % (1 << 64))
        return found

    def article(self, low: set[int]) -> str:
        """Text of the article's blocks, without branches of low importance.

        Headings and paragraphs of a declared article stay, even if every article has them.
        """
        kept = [(owner, text) for owner, text in self.blocks if not self.aside[owner]]
        for kind in ("article", "main"):
            declared = [block for block in kept if self.main[block[0]] == kind]
            if declared:
                kept = declared
                break
        if low:
            total = sum(len(text) for _, text in kept)
            size = [0] * len(self.tags)
            for owner, text in kept:
                size[owner] += len(text)
            for i in range(len(self.tags) - 1, 0, -1):
                size[self.parents[i]] += size[i]
            gone = [False] * len(self.tags)
            for i in range(1, len(self.tags)):
                # What holds half of the text is the article, even if the host repeats it.
                judged = self.keys[i] in low and not (self.main[i] and self.tags[i] in _PROSE)
                gone[i] = gone[self.parents[i]] or (judged and 2 * size[i] < total)
            kept = [block for block in kept if not gone[block[0]]]
        return "\n".join(text for _, text in kept)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["host", "branch", "page", "style", "content"]
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            page = xxhash.xxh64_intdigest(html)
            rows.extend((host, _signed(key), _signed(page), style, _signed(text)) for key, (style, text) in Page(html).branches().items())
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.string()] + [pa.int64()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """``host, branches``: element paths of each host that look and read alike on its pages (host, html).

    Importance is the larger entropy of presentation and content over the
    different pages with the branch. It is not divided by the largest entropy
    possible, which grows with the site: a byline with a few authors would count
    as template on a large site only. Identical pages count once.
    """
    rows = pages.where("host is not null and html is not null").mapInArrow(
        _branches, "host string, branch long, page long, style long, content long"
    )
    shown = rows.distinct().select("host", "branch", F.posexplode(F.array("style", "content")).alias("kind", "value"))
    counts = shown.groupBy("host", "branch", "kind", "value").agg(F.count("*").alias("n"))
    entropy = counts.groupBy("host", "branch", "kind").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same")
    )
    importance = F.max(F.log("pages") - F.col("same") / F.col("pages"))
    low = (
        entropy.where(F.col("pages") >= LEAST_PAGES)
        .groupBy("host", "branch")
        .agg(importance.alias("importance"))
        .where(F.col("importance") < LEAST_IMPORTANCE)
    )
    return low.groupBy("host").agg(F.collect_list("branch").alias("branches"))


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            Page(html or "").article({b % (1 << 64) for b in low or ()})
            for html, low in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
        ]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "url", "text"])


def extract_articles(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``id, url, text`` for every page: its article, one line per block; empty without one or without html.

    A page without a readable host is judged by its own markup alone.
    """
    host = F.regexp_extract(F.lower(F.col(url_col)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).alias("url"),
        F.nullif(host, F.lit("")).alias("host"),
        F.col(html_col).alias("html"),
    )
    # Stored, so that the planner knows its size and broadcasts it only if it is small.
    low = materialize(unimportant_branches(rows.select("host", "html")))
    rows = rows.join(low, "host", "left").select("id", "url", "html", "branches")
    return rows.mapInArrow(_articles, "id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_articles(read_table(spark, folder, "pages"), "page_id", "url", "html")
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
