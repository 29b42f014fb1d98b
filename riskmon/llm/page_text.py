"""Main text of web pages by deducing each host's template.

Pages of a host share a template. A token of it (a container, or a block of text
in its container) occurs as often on each page as its neighbours do, so tokens
with equal occurrence vectors form an equivalence class. Large classes that span
most of a host's pages and nest within its containers are its template. What is
left are the slots that hold each page's own text; those in navigation, adverts
and other surroundings are passed over.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmon.session import broadcast_if_small, checkpointed

# One piece of markup. Elements whose content is not text are taken whole, up to
# the end of a page that was cut short.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|object|annotation-xml|annotation)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")

# Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rp rt s samp small span strike strong sub sup time tt u var wbr "
                   "math menclose mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
# Elements that never hold the article, those that do not outside of it, and those that are it.
ASIDE = frozenset("nav footer aside form head title button dialog menu".split())
OUTER = frozenset(["header"])
ARTICLE = frozenset(["article", "main"])
# Class names, ids and roles that mark surroundings.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer gdpr menu modal nav navbar "
    "navigation newsletter notice notification paywall popup promo promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Start tags that end an open paragraph, those that end an open element of their kind, and what bounds these.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
LISTS = frozenset("ul ol menu dl table".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Occurrence vectors are kept as sums modulo this number.
VECTORS = 2**62
# Templates are sent to all tasks up to this number of tokens, 8 bytes each.
MAX_BROADCAST_TOKENS = 2_000_000
# An article keeps text that the template also holds if less than this share of it would be left.
LEAST_OWN = 0.2


def names_of(m: re.Match) -> list[str]:
    """Whole class names, id and role of a start tag."""
    return " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(m[4])).lower().split() if m[4] else []


def elements(marks: list[re.Match], length: int) -> tuple[list[tuple[int, int]], list[bool]]:
    """For every start tag, the next markup and text position after its element, and whether it holds an article.

    An end tag that may be left out is where HTML implies it.
    """
    ends, holds = [(len(marks), length)] * len(marks), [False] * len(marks)
    path: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()

    def close(depth: int, end: tuple[int, int]) -> None:
        while len(path) > depth:
            tag, at = path.pop()
            opened[tag] -= 1
            ends[at] = end

    for i, m in enumerate(marks):
        tag = (m[3] or "").lower()
        if not tag or tag in VOID and tag != "hr":
            continue
        if m[2]:
            if opened[tag]:
                depth = len(path) - 1
                while path[depth][0] != tag:
                    depth -= 1
                close(depth + 1, (i, m.start()))
                close(depth, (i + 1, m.end()))
            continue
        ended = ("p",) if tag in ENDS_P else ENDS.get(tag, ())
        if any(opened[x] for x in ended):
            depth = len(path) - 1
            while depth >= 0 and path[depth][0] not in ended and (path[depth][0] in INLINE if tag in ENDS_P else path[depth][0] not in LISTS):
                depth -= 1
            if depth >= 0 and path[depth][0] in ended:
                close(depth, (i, m.start()))
        if tag in VOID or m[4].endswith("/"):
            ends[i] = i + 1, m.end()
            continue
        if tag in ARTICLE and SURROUNDINGS.isdisjoint(names_of(m)):
            for _, at in reversed(path):
                if holds[at]:
                    break
                holds[at] = True
        path.append((tag, i))
        opened[tag] += 1
    return ends, holds


def blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """(container path, text, within the article) of every block of text outside of surroundings, in order.

    Where all articles are within elements named like surroundings, those wrap the page and are not passed over.
    """
    page = page or ""
    marks = list(MARKUP.finditer(page))
    ends, holds = elements(marks, len(page))
    found = _blocks(page, marks, ends, [False] * len(marks))
    return found if any(x[2] for x in found) or not any(holds) else _blocks(page, marks, ends, holds)


def _blocks(page: str, marks: list[re.Match], ends: list[tuple[int, int]], kept: list[bool]) -> list[tuple[str, str, bool]]:
    at, i, inside = 0, 0, 0  # inside: open article elements
    found, line, path = [], [], []

    def finish() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            found.append(("/".join(path), text, inside > 0))
        line.clear()

    while i < len(marks):
        m = marks[i]
        line.append(page[at : m.start()])
        at, i = m.end(), i + 1
        tag = (m[3] or "").lower()
        if not tag:
            continue
        names = [] if m[2] else names_of(m)
        if not m[2] and tag not in VOID and tag not in ("html", "body") and tag not in ARTICLE and not kept[i - 1] and (tag in ASIDE or (tag in OUTER and not inside) or not SURROUNDINGS.isdisjoint(names)):
            finish()
            i, at = ends[i - 1]
        elif tag not in INLINE:
            finish()
            if tag in ARTICLE:
                inside = max(0, inside + (-1 if m[2] else 1))
            if tag in ("div", "section", "table", *ARTICLE):
                if not m[2]:
                    path.append(".".join([tag, *WORD.findall(" ".join(names))[:3]]))
                elif any(x.split(".")[0] == tag for x in path):
                    while path.pop().split(".")[0] != tag:
                        pass
    line.append(page[at:])
    finish()
    return found


def tokens(found: list[tuple[str, str]]) -> list[int]:
    """Signed 64-bit names for containers (with an empty text) and for texts within them."""
    return pd.util.hash_array(np.array([f"{path}\n{text}" for path, text in found], object), categorize=False).view(np.int64).tolist() if found else []


def main_text(page: str | None, template: set[int]) -> str:
    """The blocks in the slots of a page's template, joined by spaces.

    If there is an article element, only the slots within it count. Where they hold
    next to nothing of it, the host's pages are reprints of one article, which is kept.
    """
    found = blocks(page)
    article = [x for x in found if x[2]]
    chosen = article or found
    whole = [x[1] for x in chosen]
    if not template:
        return " ".join(whole)
    own = [text for text, key in zip(whole, tokens([x[:2] for x in chosen]), strict=True) if key not in template]
    reprint = bool(article) and sum(map(len, own)) < LEAST_OWN * sum(map(len, whole))
    return " ".join(whole if reprint else own)


def host_templates(pages: DataFrame, host: Column, least_pages: int = 8, least_tokens: int = 3, share: float = 0.5) -> DataFrame:
    """``host, template``: the text tokens of each host's template.

    An occurrence vector is kept as a hash that adds up over pages in any order, so
    a host of any size needs one row per token and task. A class is valid if it has
    ``least_tokens`` tokens, a container among them, on at least ``least_pages``
    pages and ``share`` of the host's. Equal pages of a host count as one.
    """
    def count(batches):
        for batch in batches:
            rows: dict[tuple[str, int, bool], list[float]] = {}
            for name, content, copies, page in zip(*(batch[c].to_pylist() for c in ("host", "content", "copies", "html")), strict=True):
                found = [x[:2] for x in blocks(page)]
                seen = Counter((key, False) for key in tokens([(p, "") for p in {x[0] for x in found}]))
                seen.update((key, True) for key in tokens(found))
                seen[(0, False)] = 1  # the page itself
                for (key, is_text), n in seen.items():
                    row = rows.setdefault((name, key, is_text), [0, 0])
                    row[0] += 1 / copies
                    row[1] = (row[1] + hash((content, n))) % VECTORS  # integers hash alike in every process
            keys, values = list(rows), list(rows.values())
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int64()), pa.array([k[2] for k in keys], pa.bool_()),
                pa.array([v[0] for v in values], pa.float64()), pa.array([v[1] for v in values], pa.int64())], ["host", "token", "is_text", "pages", "vector"])

    own = pages.select(host.alias("host"), F.xxhash64("html").alias("content"), "html")
    repeated = checkpointed(own.groupBy("host", "content").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    counted = (own.join(broadcast_if_small(repeated), ["host", "content"], "left").select("host", "content", F.coalesce("copies", F.lit(1)).alias("copies"), "html")
               .mapInArrow(count, "host string, token long, is_text boolean, pages double, vector long")
               .groupBy("host", "token", "is_text")
               .agg(F.round(F.sum("pages")).alias("pages"), (F.sum(F.col("vector").cast("decimal(20,0)")) % VECTORS).cast("long").alias("vector"))
               .where(F.col("pages") >= least_pages))
    counted = checkpointed(counted)
    classes = (counted.groupBy("host", "vector").agg(F.count(F.lit(1)).alias("tokens"), F.max(~F.col("is_text")).alias("nested"), F.max("pages").alias("span"))
               .where((F.col("tokens") >= least_tokens) & F.col("nested")))
    whole = counted.where("token = 0 and not is_text").select("host", F.col("pages").alias("all"))
    valid = classes.join(whole, "host").where(F.col("span") >= share * F.col("all")).select("host", "vector")
    return counted.where("is_text").join(valid, ["host", "vector"]).groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space within a block becomes one space,
    and blocks follow one another in page order, joined by one space. Null, empty and
    text-free pages give an empty text. Pages without a host share a template.
    Repeated rows give repeated results; other columns are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    templates = checkpointed(host_templates(pages, host))
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= MAX_BROADCAST_TOKENS:
        templates = F.broadcast(templates)

    def extract(html_pages: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, set() if t is None else set(t)) for p, t in zip(html_pages, template, strict=True)], dtype=object)

    own = pages.select("page_id", "url", "html", host.alias("host"))
    text = own.join(templates, "host", "left").select("page_id", "url", F.pandas_udf(extract, "string")("html", "template").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
