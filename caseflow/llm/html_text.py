"""The main text of web pages, found by deducing the template of each host.

A page is a sequence of tokens: elements, each known by the path of elements around it, and
the texts between them. Tokens that occur equally often on each page of a host, that is with
the same occurrence vector, form an equivalence class. Classes on at least half of the pages
that hold an element are valid; their texts are the template's own, and all other texts fill
its slots. A class that occurs once on a page, inside others that do, frames a single slot.
The main text is what lies in a framed article or, without one, in all remaining slots.
Articles that come in varying numbers, such as reader comments, frame nothing. Menus, adverts
and other parts that name themselves never count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import free_name, saved, text_of

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/<>]*)((?:"[^"]*+"|'[^']*+'|[^<>"'])*+)>
    |<[a-z/!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements inside a line; they neither hold a slot nor end a block.
_INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr img picture source audio video".split()
)
#: Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the key ends where one of these begins.
_BLOCKS = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_ENDS_AT = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}, "head": {"body"}}

#: Elements, and words in names of elements, that mark parts beside the main text.
_ASIDE_TAGS = set("head nav footer aside form menu dialog noscript button select textarea".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|sidebar|complementary|footer|contentinfo|masthead"
    r"|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|login|search|comments?|replies|disqus|share|sharing|social|related|breadcrumbs?|pagination|pager)(?:$|[^a-z])",
    re.I,
)
#: The share of an element's pages that must hold it once, for it to frame a single slot.
_MOSTLY = 0.9
#: Deeper elements share the path of the one at this depth.
_DEEPEST = 100
_MAIN = re.compile(r"(?:^|>)(?:article|main)(?:[.>]|$)|\.main(?:[.>]|$)")


def page_slots(html: str) -> tuple[list[str], list[tuple[str, str]]]:
    """The paths of all elements, and the blocks of text with the path that each lies in.

    Parts beside the main text have a path that ends in ``!`` and no text.
    """
    elements, blocks, words = [], [], []
    stack = [("", "", False)]  # tag, path, aside
    still_open: Counter[str] = Counter()
    end = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text and not stack[-1][2]:
            blocks.append((stack[-1][1], text))
        words.clear()

    for token in _TOKEN.finditer(html):
        words.append(html[end : token.start()])
        end = token.end()
        if not token[0].endswith(">") and not token[1] and not token[0].startswith("<!--"):
            words.append(token[0])  # a tag that never ends is text
        tag = (token[3] or "").lower()
        if tag == "br":
            words.append(" ")
        if not tag or tag in _INLINE or tag == "br":
            continue
        close_block()
        if token[2]:
            while still_open[tag]:
                still_open[stack[-1][0]] -= 1
                if stack.pop()[0] == tag:
                    break
            continue
        while tag in _ENDS_AT.get(stack[-1][0], ()):
            still_open[stack.pop()[0]] -= 1
        names = " ".join(sorted(" ".join(filter(None, found)) for found in _NAMES.findall(token[4]))).replace(">", " ")
        _, path, aside = stack[-1]
        header = tag == "header" and not _MAIN.search(path)  # an article has its title in a header of its own
        aside = aside or tag in _ASIDE_TAGS or header or bool(names and _ASIDE_NAMES.search(names) and tag not in ("html", "body", "article", "main"))
        path = path if path.endswith("!") or len(stack) > _DEEPEST else f"{path}>{tag}{'.' if names else ''}{names}{'!' if aside else ''}".lstrip(">")
        elements.append(path)
        if tag not in _VOID:
            stack.append((tag, path, aside))
            still_open[tag] += 1
    words.append(html[end:])
    close_block()
    return elements, blocks


def _token(path: str, text: str) -> int:
    """A text token's name: 63 bits of a hash of its path and text."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}") >> 1


def main_text(html: str, articles: list[str], own_texts: set[int]) -> str:
    """The blocks of the main slots, in page order, with an empty line between them.

    ``articles`` are the paths that frame the host's main slots, and ``own_texts`` the text
    tokens of its template. A page without text in these articles gives all its slots, and
    one that holds only the template's texts gives them all.
    """
    _, blocks = page_slots(html)
    within = tuple(f"{path}>" for path in articles)
    inside = [text for path, text in blocks if f"{path}>".startswith(within)]
    slots = inside or [text for path, text in blocks if _token(path, text) not in own_texts]
    return "\n\n".join(slots or [text for _, text in blocks])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][^:/]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def deduce_templates(pages: DataFrame, url: str = "url", html: str = "html", least_share: float = 0.5, least_pages: int = 3) -> DataFrame:
    """For each host, the classes of its template, its articles and its own texts.

    Columns host, classes (each an array of element paths with one occurrence vector),
    articles (paths that frame a main slot) and own_texts (see ``main_text``). Only tokens on
    ``least_share`` of a host's pages are part of its template, and only on ``least_pages``
    pages or more can a text be its own. A vector is kept as the exclusive or and the sum of
    one hash for each page and count, which add up in any order; the sum tells repeated pages
    apart, which cancel each other out in the other.
    """

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for host, page in zip(batch["host"], batch["html"]):
                elements, blocks = page_slots(page)
                identity = xxhash.xxh64_intdigest(page)
                tokens = [(path, 0, times) for path, times in Counter(["", *elements]).items()]
                tokens += [(path, _token(path, text), times) for (path, text), times in Counter(blocks).items()]
                vectors = {times: xxhash.xxh64_intdigest(f"{identity} {times}") >> 1 for _, _, times in tokens}
                found += [(host, path if not text else None, text, vectors[times], times == 1) for path, text, times in tokens]
            yield pd.DataFrame(found, columns=["host", "path", "text", "vector", "once"])

    rows = pages.select(host_of(F.col(url)).alias("host"), text_of(html).alias("html")).mapInPandas(
        occurrences, "host string, path string, text long, vector long, once boolean"
    )
    tokens = rows.groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"), F.bit_xor("vector").alias("vector"), F.sum(F.col("vector") % 2**31).alias("total"), F.avg(F.col("once").cast("int")).alias("once")
    )
    tokens = saved(tokens.where("pages > 1 or path is not null"), "tokens")
    hosts = tokens.where("path = ''").select("host", F.col("pages").alias("all_pages"))
    frequent = tokens.join(hosts, "host").where(F.col("pages") >= least_share * F.col("all_pages"))
    classes = frequent.groupBy("host", "vector", "total").agg(
        F.sort_array(F.collect_list(F.when(F.col("path") != "", F.col("path")))).alias("paths"),
        F.count("path").alias("elements"),
        F.collect_list(F.when((F.col("text") != 0) & (F.col("pages") >= least_pages), F.col("text"))).alias("texts"),
        (F.min(F.when(F.col("path").isNotNull(), F.col("once"))) >= _MOSTLY).alias("single"),
    )
    found = classes.where("elements > 0").groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(F.size("paths") > 0, F.col("paths")))).alias("classes"),
        F.flatten(F.collect_list(F.when(F.col("single"), F.col("paths")))).alias("frames"),
        F.flatten(F.collect_list("texts")).alias("own_texts"),
    )
    # An element frames a slot only if all elements around it do.
    around = lambda path: F.transform(F.sequence(F.lit(1), F.size(F.split(path, ">"))), lambda depth: F.array_join(F.slice(F.split(path, ">"), 1, depth), ">"))
    articles = F.filter("frames", lambda path: path.rlike(_MAIN.pattern) & ~path.endswith("!") & (F.size(F.array_except(around(path), F.col("frames"))) == 0))
    return found.select("host", "classes", articles.alias("articles"), "own_texts")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "main_text") -> DataFrame:
    """Add the main text of each whole page in column ``text``, empty if there is none.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by an empty line. A null page counts as empty. Pages without a host
    share one template.
    """
    host, articles, own = (free_name(pages, name) for name in ("_host", "_articles", "_own_texts"))
    # Written first, so that the pages of a large host can be split in the join.
    templates = saved(deduce_templates(pages, url, html), "templates").select(F.col("host").alias(host), F.col("articles").alias(articles), F.col("own_texts").alias(own))

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, articles: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, [] if a is None else list(a), set() if o is None else set(o)) for h, a, o in zip(htmls, articles, own)], dtype=object)

    found = pages.withColumn(host, host_of(F.col(url))).join(templates, host, "left")
    return found.withColumn(text, extract(text_of(html), F.col(articles), F.col(own))).drop(host, articles, own)
