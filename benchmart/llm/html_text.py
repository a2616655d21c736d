"""Extract the main text of web pages with templates deduced from pages of the same host.

Every page is read as a sequence of tokens: the containers it opens, each with the containers
around it, and the text blocks in them. Tokens that occur equally often on the same pages of a
host have equal occurrence vectors and form a class. A vector is summed up in one number (the
pages and occurrences, hashed and combined), so classes come from a plain aggregation however
many pages a host has. Classes nest as their containers do. A text in the class of a container
around it belongs to the template: wherever that container stands, the text stands in it. All
other text fills a slot and is content, except in slots that a host fills mostly with links.
Containers are told apart by tag, class and id, not by place: a notice that stands on some pages
only, in containers named like those of articles, stays in the text.

Tags and class names are hints besides: menus, forms and the like are no content, and if a page
marks its main part, only text in there is.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small, checkpoint, materialize
from .batches import map_batches, read_table, texts_of

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[|\]\]>|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)"
                    r"((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S)
# A tag that the page ends in.
CUT_OFF = re.compile(r"<[/!?A-Za-z][^>]*\Z")
NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW = frozenset("script style textarea title noscript template iframe svg math select".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q ruby rt rp s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(("article", "main"))
# Within a main part these hold content, even if pages repeat it.
PROSE = frozenset("article main blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
# The end of an element whose content is no markup.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}
# Containers that never hold an article's own text, by tag and by word in class, id or role.
ASIDE = frozenset("head nav header footer aside form button dialog menu".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner banners breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices "
                        "popup promo promotion related reply replies share sharing sidebar social sponsor sponsored "
                        "subscribe subscription toolbar widget".split())
# A class needs so many pages before it counts as part of a template.
TEMPLATE_PAGES = 4
# Hosts whose templates (a few hundred hashes each) are broadcast at most.
TEMPLATES_BROADCAST = 20_000


def container_words(attributes: str) -> str:
    """The class, id and role of a container."""
    return " ".join(a or b or c for a, b, c in NAME.findall(attributes)).lower() if "=" in attributes else ""


def blocks_of(page: str, opened: Counter | None = None, linked: Counter | None = None) -> list[tuple[str, bool, bool, str]]:
    """Text blocks in page order: (containers around it, inside an aside, inside a main part, text).

    Containers are written as a path, outermost first. ``opened`` counts how often each path is
    opened, and ``linked`` how much link text it directly holds.

    A container is an aside by its tag or by a word in its class, id or role. Words say nothing about the whole
    page or its main part, and little about its first article: neither those around it nor parts of names count.
    """
    found, text, stack = [], [], []  # the stack holds (tag, path, aside, main, aside by tag)
    last, articles = 0, 0
    opened, linked = Counter() if opened is None else opened, Counter() if linked is None else linked
    link = None  # where the text of an open link begins

    def end_link() -> None:
        nonlocal link
        if link is not None:
            linked[stack[-1][1] if stack else ""] += sum(len(part.strip()) for part in text[link:])
        link = None

    def close() -> None:
        end_link()
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            _, path, aside, main, _ = stack[-1] if stack else ("", "", False, False, False)
            found.append((path, aside, main, block))

    while m := MARKUP.search(page, last):
        text.append(page[last:m.start()])
        last = m.end()
        if not m[2]:
            continue
        tag, closed = m[2].lower(), m[3].endswith("/")
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                end_link()
                link = None if m[1] else len(text)
            continue
        if tag in RAW and not m[1]:
            if not closed:
                end = RAW_END[tag].search(page, last)
                last = end.end() if end else len(page)
            continue
        close()
        if m[1]:
            if any(entry[0] == tag for entry in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not closed:
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                stack.pop()
            elif tag == "body":
                stack.clear()
            words = container_words(m[3])
            _, around, outer_aside, outer_main, outer_tag = stack[-1] if stack else ("", "", False, False, False)
            article_header = tag == "header" and outer_main and not words  # holds the headline
            by_tag = outer_tag or tag in ASIDE and not article_header
            articles += tag == "article"
            if tag in ("html", "body", "main"):
                aside = by_tag
            elif tag == "article" and articles == 1:
                aside = by_tag or not ASIDE_WORDS.isdisjoint(words.split())  # a comment, not a post open to comments
            else:
                aside = outer_aside or by_tag or not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", words))
            path = f"{around}>{tag}.{words.replace('>', ' ')}" if words else f"{around}>{tag}"
            opened[path] += 1
            stack.append((tag, path, aside, outer_main or tag in MAIN, by_tag))
    text.append(CUT_OFF.sub("", page[last:]))
    close()
    return found


def always_content(path: str, main: bool) -> bool:
    """Whether text directly in this container is content, whatever other pages hold."""
    return main and re.split(r"[.]", path.rsplit(">", 1)[-1])[0] in PROSE


def host_of(url):
    """The host name of a URL column in lower case; empty for null or other text."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1), F.lit("")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Read every page of (page_id, url, host, html) once.

    Returns page_id, url, host, page (a hash of the html), blocks and places (texts outside
    asides, of the main part if there is one, and the containers around each; none for text that
    is always content), and the page's tokens as four arrays: paths, texts (null for a container),
    counts (occurrences) and links (characters of link text less those of other text).
    """

    def parse(batches):
        for batch in batches:
            columns = {name: [] for name in ("blocks", "places", "paths", "texts", "counts", "links")}
            for page in texts_of(batch, "html"):
                opened, linked = Counter(), Counter()
                kept = [("" if always_content(path, main) else path, main, block)
                        for path, aside, main, block in blocks_of(page, opened, linked) if not aside]
                in_main = any(main for _, main, _ in kept)
                kept = [(path, block) for path, main, block in kept if main or not in_main]
                texts, sizes = Counter((path, block) for path, block in kept if path), Counter()
                for path, block in kept:
                    sizes[path] += len(block)
                columns["blocks"].append([block for _, block in kept])
                columns["places"].append([path for path, _ in kept])
                columns["paths"].append([*opened, *(path for path, _ in texts)])
                columns["texts"].append([None] * len(opened) + [block for _, block in texts])
                columns["counts"].append([*opened.values(), *texts.values()])
                columns["links"].append([2 * linked[path] - sizes[path] if path in sizes else 0 for path in opened] + [0] * len(texts))
            yield {**{name: batch.column(name) for name in ("page_id", "url", "host", "page")}, **columns}

    parsed = map_batches(pages.select("page_id", "url", "host", F.xxhash64("html").alias("page"), "html"), parse,
                         "page_id bigint,url string,host string,page bigint,blocks array<string>,places array<string>,"
                         "paths array<string>,texts array<string>,counts array<bigint>,links array<bigint>")
    return parsed.withColumn("texts", F.transform("texts", lambda text: F.when(text.isNotNull(), F.xxhash64(text))))


def deduce_templates(parsed: DataFrame) -> DataFrame:
    """What each host's template drops: hashes of (path, hash of the text), and of the paths of link slots.

    Takes rows of :func:`parse_pages`. Equal pages count once, so a text is no template only
    because its page was delivered several times. Within a main part, text must belong to the
    class of the very container that holds it; elsewhere, to that of any container around it.
    """
    tokens = parsed.select("host", "page", F.inline(F.arrays_zip("paths", "texts", "counts", "links"))).distinct()
    vectors = tokens.groupBy("host", "paths", "texts").agg(
        F.bit_xor(F.xxhash64("page", "counts")).alias("vector"), F.count("*").alias("pages"), F.sum("links").alias("links"))
    frequent = checkpoint(vectors.where((F.col("pages") >= TEMPLATE_PAGES) | (F.col("links") > 0)))
    parts = F.split("paths", ">")
    around = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), ">"))
    in_main = F.col("paths").rlike(r">(article|main)([.>]|$)")
    texts = frequent.where((F.col("pages") >= TEMPLATE_PAGES) & F.col("texts").isNotNull()).select(
        "host", "vector", F.xxhash64("paths", "texts").alias("token"),
        F.explode(F.when(in_main, F.array("paths")).otherwise(around)).alias("paths"))
    containers = frequent.where("texts is null")
    template = texts.join(containers.select("host", "vector", "paths"), ["host", "vector", "paths"]).select("host", "token")
    link_slots = containers.where((F.col("links") > 0) & ~in_main).select("host", F.xxhash64("paths").alias("token"))
    return template.unionByName(link_slots).groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns a row per input row: page_id, url and text, whose blocks are joined by an empty
    line; the text is empty if the page has none or its html is null. White space within a
    block becomes one space. Pages without a readable host share one template. Other
    columns are ignored. Pages are parsed once, into a table in the shared work folder.
    """
    parsed = materialize(parse_pages(pages.select("page_id", "url", "html", host_of("url").alias("host"))), "page-blocks")
    templates = broadcast_if_small(checkpoint(deduce_templates(parsed)), max_rows=TEMPLATES_BROADCAST)

    def is_content(block):
        tokens = F.array(F.xxhash64(block["places"]), F.xxhash64(block["places"], F.xxhash64(block["blocks"])))
        return (block["places"] == "") | ~F.arrays_overlap("template", tokens)

    content = F.when(F.col("template").isNull(), F.col("blocks")).otherwise(
        F.filter(F.arrays_zip("blocks", "places"), is_content)["blocks"])
    return parsed.join(templates, "host", "left").select("page_id", "url", F.array_join(content, "\n\n").alias("text"))


def extract_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
