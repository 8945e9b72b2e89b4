"""Main text of web pages by deducing each host's template.

Pages of one host are made from one template, so what belongs to the template stands on the
same pages. Its elements (known by their path of containers) and its blocks of text each
have an occurrence vector, kept as a sum of page hashes, which combines before a shuffle, so
a host may hold any share of all pages. Elements and blocks with equal vectors form a class.
A class is valid if at least half of the host's pages have it and they differ in their text;
its blocks are template if they nest inside one of its elements. A container that holds only
template text on a page is left out there; beside text of the page's own, such as below a
heading that every article has, it stays. Text is returned from every slot of the article or
main element, or of the whole page on hosts without one. Navigation, advertisements and the like also differ from page to
page, so they are told by their tags and names.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a whole script or the like, or a tag; an attribute may hold ">" in quotes. What
#: is never closed ends with the head or where the body starts or ends.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|select)\b(?:[^>"']|"[^"]*"|'[^']*')*>(?:.*?</\1\s*>|.*?(?=</?(?:head|body)\b|\Z))|<(/?[A-Za-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Texts that a host's pages must show at least, of 63 told apart, before any block is template.
_LEAST_TEXTS = 8
#: Elements that can hold other parts of a page.
CONTAINERS = set("html body article main section div nav aside header footer form ul ol dl table center details dialog figure".split())
#: Elements that never belong to an article, and words in names that say the same.
OUTSIDE = set("nav aside header footer form button dialog menu".split())
OUTSIDE_NAMES = set("ad ads advert advertisement banner breadcrumb comment comments cookie cookies menu navigation newsletter notice promo related share sidebar social sponsored".split())
#: Names of what readers wrote. They never wrap a page, so such a container may be longer than the article.
COMMENT_NAMES = {"comment", "comments"}
#: Elements that start a block of text and end the one before.
BLOCKS = CONTAINERS | OUTSIDE | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption summary title".split())


def _parts(page: str) -> Iterator[tuple[str, str | None, str]]:
    """Text and tags in page order: ``(text before, tag name or None, attributes)``."""
    at = 0
    for m in _MARKUP.finditer(page):
        yield page[at : m.start()], m[2].lower() if m[2] else None, m[3] or ""
        at = m.end()
    yield page[at:], None, ""


@dataclass
class _Container:
    """``outside``: never part of an article; ``suspect``: only its name or tag says so;
    ``comments``: named so; ``article``: is or holds an article that no name speaks against."""

    name: str
    path: str
    parent: int
    outside: bool = False
    suspect: bool = False
    comments: bool = False
    article: bool = False
    chars: int = 0


def page_text(page: str | None) -> list[tuple[str, list[str]]]:
    """Each container on the page as ``(path, its own blocks of text)``, in page order of
    the blocks; containers that stand outside an article are left out with all they hold.

    A path names the containers from the root on, with 0 for any number in them. Text counts
    for the innermost one. A form or a name such as "sidebar" puts a container outside only if
    it holds at most half of the page's text, and never the page's root or body. Readers'
    comments are outside whatever their length, unless nothing else would be left.
    """
    containers, stack = [_Container("", "", 0)], [0]
    parts: list[tuple[int, str]] = []  # a container's start (no text) or a block in it
    block: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            parts.append((stack[-1], text))
            containers[stack[-1]].chars += len(text)

    for text, tag, attributes in _parts(page or ""):
        block.append(text)
        if not tag:
            continue
        name = tag.lstrip("/")
        if name == "br":
            block.append(" ")
        if name not in BLOCKS:
            continue
        end_block()
        if name not in CONTAINERS and name not in OUTSIDE:
            continue
        if tag[0] == "/":
            depth = next((i for i in range(len(stack) - 1, 0, -1) if containers[stack[i]].name == name), 0)
            if depth:
                del stack[depth:]
        elif not attributes.rstrip().endswith("/"):
            names = sorted({w for m in _NAMED.findall(attributes) for w in m.strip("\"'").lower().split()})
            # An article may be named for what it has, as in "with-comments"; of others every part counts.
            said = {part for w in names for part in re.split("[-_]+", w)[: 1 if name in ("article", "main") else None]}
            suspect = name == "form" or not OUTSIDE_NAMES.isdisjoint([*said, *names])
            path = f"{containers[stack[-1]].path}/{re.sub('[0-9]+', '0', '.'.join([name, *names]))}"
            suspect &= name not in ("html", "body")
            comments = suspect and not COMMENT_NAMES.isdisjoint(said)
            containers.append(_Container(name, path, stack[-1], name in OUTSIDE and name != "form", suspect, comments, name in ("article", "main") and not suspect))
            stack.append(len(containers) - 1)
            parts.append((stack[-1], ""))
    end_block()
    for c in reversed(containers[1:]):
        containers[c.parent].chars += c.chars
        containers[c.parent].article |= c.article
    for c in containers[1:]:
        c.outside |= containers[c.parent].outside or (c.suspect and 2 * c.chars <= containers[0].chars)
    comments = [c.comments and not c.article for c in containers]
    for i, c in enumerate(containers):
        comments[i] |= comments[c.parent]
    if any(text and not containers[i].outside and not comments[i] for i, text in parts):
        for c, theirs in zip(containers, comments, strict=True):
            c.outside |= theirs
    found: list[tuple[str, list[str]]] = []
    for i, text in parts:
        if not containers[i].outside:
            if not text or not found or found[-1][0] != containers[i].path:
                found.append((containers[i].path, []))
            if text:
                found[-1][1].append(text)
    return found


@functools.lru_cache(maxsize=100_000)
def _article(path: str) -> str | None:
    """The outermost article or main element on a path."""
    found = re.match(r"(?:/[^/]*)*?/(?:(?:article|main)(?:\.[^/]*)?|[^/]*\.main(?:\.[^/]*)?)(?=/|$)", path)
    return found[0] if found else None


def _token(path: str, text: str) -> int:
    """A number above 0 for a block of text in its place."""
    return 1 + int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "surrogatepass"), digest_size=7).digest())


def _slots(found: list[tuple[str, list[str]]], article: str | None) -> list[tuple[str, str]]:
    """Path and text of each block in ``article``; on a page without that, in the page's own
    fullest article, or else on the whole page."""
    sizes: dict[str, int] = {}
    for path, blocks in found:
        if own := _article(path):
            sizes[own] = sizes.get(own, 0) + sum(map(len, blocks))
    if article not in sizes:
        article = max(sizes, key=lambda p: (sizes[p], p), default=None)
    return [(path, text) for path, blocks in found if article is None or _article(path) == article for text in blocks]


def article_text(page: str | None, article: str | None, template: Iterable[int] = ()) -> str:
    """The blocks of containers that hold text of the page's own, joined by empty lines. A
    page that has only blocks of the template keeps them."""
    blocks, template = _slots(page_text(page), article), set(template)
    own = {path for path, text in blocks if not template or _token(path, text) not in template}
    return "\n\n".join(text for path, text in blocks if path in own or not own)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``article`` (path of the element that holds the articles, if any) and
    ``template`` (numbers of the blocks that belong to the template), one row per host, from
    ``pages`` with ``host``, ``page`` (a page's hash) and ``html``."""

    def occurrences(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sums: dict[tuple[str, str, int], list[int]] = {}
            for host, page, source in zip(frame.host, frame.page, frame.html, strict=True):
                found = page_text(source)
                text = 1 << zlib.crc32("\n".join(t for _, t in _slots(found, None)).encode("utf-8", "surrogatepass")) % 63
                chars: dict[tuple[str, int], int] = {("", 0): 0}
                for path, blocks in found:
                    chars.setdefault((path, 0), 0)
                    chars.update(((path, _token(path, t)), 0) for t in blocks)
                    if own := _article(path):
                        chars[own, 0] = chars.get((own, 0), 0) + sum(map(len, blocks))
                for (path, token), size in chars.items():
                    total = sums.setdefault((host, path, token), [0, 0, 0, 0])
                    total[0] += 1
                    total[1] = (total[1] + page) % (1 << 61)
                    total[2] |= text
                    total[3] += size
            yield pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=["host", "path", "token", "pages", "vector", "texts", "chars"])

    found = pages.mapInPandas(occurrences, "host string, path string, token bigint, pages bigint, vector bigint, texts bigint, chars bigint")
    sums = found.groupBy("host", "path", "token").agg(
        F.sum("pages").alias("pages"),
        F.expr("sum(cast(vector as decimal(38,0))) % 2305843009213693952").alias("vector"),
        F.bit_count(F.expr("bit_or(texts)")).alias("texts"),
        F.sum("chars").alias("chars"),
    ).where(f"token = 0 or texts >= {_LEAST_TEXTS}")
    classes = sums.groupBy("host", "pages", "vector").agg(
        F.max(F.expr("if(token = 0 and chars > 0, struct(pages * chars as weight, path), null)")).alias("article"),
        F.expr(f"collect_list(path) filter (where token = 0 and texts >= {_LEAST_TEXTS})").alias("elements"),
        F.expr("collect_list(struct(path, token)) filter (where token > 0)").alias("blocks"),
    )
    nested = F.expr("transform(filter(blocks, b -> exists(elements, e -> b.path = e or startswith(b.path, e || '/'))), b -> b.token)")
    valid = classes.select("host", "pages", "article", nested.alias("blocks"))
    return valid.groupBy("host").agg(
        F.max("article").getField("path").alias("article"),
        F.max("pages").alias("most"),
        F.expr("collect_list(struct(pages, blocks)) filter (where size(blocks) > 0)").alias("classes"),
    ).select("host", "article", F.expr("flatten(transform(filter(classes, c -> 2 * c.pages >= most), c -> c.blocks))").alias("template"))


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``.

    The text is the article's blocks without those of the host's template, with character references decoded and white space
    reduced to single spaces, joined by empty lines. A null or empty page gives an empty
    text; pages without a URL count as one host. Repeated rows give equal rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(pages[key].cast("long").alias("key"), pages[url].alias("url"), host.alias("host"), pages[source].alias("html"))
    hashed = rows.select("host", F.pmod(F.xxhash64("key", "url"), F.lit((1 << 40) - 87)).alias("page"), "html")

    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [article_text(*page) for page in zip(frame.pop("html"), frame.pop("article"), frame.pop("template"), strict=True)]
            yield frame.assign(text=texts, n_chars=list(map(len, texts)))

    return (
        rows.join(host_templates(hashed), "host", "left")
        .select("key", "url", "html", "article", "template")
        .mapInPandas(extract, "key bigint, url string, text string, n_chars bigint")
        .withColumnRenamed("key", key)
        .withColumnRenamed("url", url)
    )
