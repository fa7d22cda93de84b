"""Main text of web pages by a wrapper inferred for each host.

A page is read as a stream of container tags and text slots, where runs that repeat are folded into
repeated groups. Streams of one host are aligned one after another: what doesn't match
becomes optional, and the result is a regular expression without alternatives that fits all of
the host's pages. Every page is then read through its host's wrapper. Text in article containers is the article. On pages without any,
it is the text of the wrapper's other slots, but for what recurs there: a text that stands in the same slot of different articles
belongs to the template, in whatever language and under whatever name. Copies of a page count once.

Only differing streams are aligned, so a host with a third of all pages costs no more than a small one. They are
spread by their hash: each partition makes a partial wrapper of its share of a host, in sorted order, and the
partial wrappers are then aligned with each other.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.storage import stored

#: A text slot; its token also names the marked containers around it, so only slots with the same part in a page are aligned.
TEXT = "#"
MARKS = "+-~"
MAX_UNIT = 6
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title|button|select)\b.*?(?:</\1\s*>|\Z)"
    r"""|<[a-z/!?](?:[^>"']|"[^"]*"|'[^']*')*+>|<[a-z/!?][^>]*+(?:>|\Z)|[^<]+|<""",
    re.S | re.I,
)
#: Elements that don't end a block of text.
INLINE = set("a abbr b bdi bdo cite code del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that hold blocks; they make up a page's structure.
CONTAINERS = set("nav header footer aside article main section div form ul ol dl table menu dialog figure".split())
#: Containers that never hold the article.
ASIDE_TAGS = set("nav footer aside form menu dialog".split())
#: Words in a container's class, id or role that hint at one beside the article. A name that begins with one of ``STATES`` says what the page
#: has or is about, not what the container is.
STATES = set("no with without has have is not show hide category tag topic".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice notices alert popup "
    "modal newsletter subscribe signup login search comment comments reply replies respond disqus discussion sidebar side menu nav "
    "navigation navbar breadcrumb breadcrumbs footer header masthead share sharing social related recommended widget toolbar "
    "pagination pager complementary contentinfo".split()
)
#: In how many different articles a text must stand in the same slot to be the template's.
RECURS = 3
MAIN_WORDS = set("article articlebody content main post entry story".split())
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _container(tag: str, name: str) -> str:
    """A container's token: its name, and ``-`` for one beside the article, ``+`` for one that holds it.

    ``~`` marks an article that a hint calls something else, such as a comment.
    """
    names = [n for value in ATTRIBUTE.findall(tag) for n in value.lower().strip("\"'").split()]
    words = {w for parts in (re.split(r"[^a-z]+", n) for n in names) if parts[0] not in STATES for w in parts}
    if name in ASIDE_TAGS or name == "header":
        return f"{name}-"
    if name in ("article", "main"):
        return f"{name}~" if words & ASIDE_WORDS and not words & MAIN_WORDS else f"{name}+"
    if words & ASIDE_WORDS:
        return f"{name}-"
    return f"{name}+" if words & MAIN_WORDS else name


def read_page(page: str | None) -> tuple[list[str], list[str]]:
    """A page's tokens and the texts of its text slots, in order."""
    tokens, texts, block, inside = [], [], [], []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            tokens.append(TEXT + "/".join(x for x in inside if x[-1] in MARKS))
            texts.append(text)

    for match in TOKEN.finditer(page or ""):
        part = match[0]
        name = re.match(r"</?([a-z][a-z0-9]*)", part, re.I) if part[0] == "<" else None
        if part[0] != "<" or part == "<":
            block.append(part)
        elif name is None or match[1]:
            continue
        elif (tag := name[1].lower()) not in INLINE:
            close_block()
            if tag in CONTAINERS and part[1] != "/":
                inside.append(_container(part, tag))
                tokens.append(f"<{inside[-1]}>")
            elif tag in CONTAINERS and any(x.rstrip(MARKS) == tag for x in inside):
                while inside:
                    last = inside.pop()
                    tokens.append(f"</{last}>")
                    if last.rstrip(MARKS) == tag:
                        break
    close_block()
    tokens.extend(f"</{x}>" for x in reversed(inside))
    return tokens, texts


def fold(tokens: list[str]) -> tuple[list[str], list[int]]:
    """``tokens`` with each run of equal groups as one group, and where each token went."""
    folded: list[str] = []
    places: list[int] = []
    for token in tokens:
        folded.append(token)
        places.append(len(folded) - 1)
        size = 1
        while size <= min(MAX_UNIT, len(folded) // 2):
            if folded[-size:] == folded[-2 * size : -size]:
                del folded[-size:]
                for at in range(len(places) - 1, -1, -1):
                    if places[at] < len(folded):
                        break
                    places[at] -= size
                size = 0
            size += 1
    return folded, places


def embedded(wrapper: list[str], tokens: list[str]) -> list[int] | None:
    """The first places in ``wrapper`` that hold ``tokens`` in order; None if it doesn't fit them."""
    places, at = [], -1
    try:
        for token in tokens:
            at = wrapper.index(token, at + 1)
            places.append(at)
    except ValueError:
        return None
    return places


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """A wrapper ``[token, optional]...`` that fits all that either of two wrappers fits."""
    own, tokens = [t for t, _ in wrapper], [t for t, _ in other]
    places = embedded(own, tokens)
    if places is not None:
        needed = {place for place, (_, optional) in zip(places, other, strict=True) if not optional}
        return [[t, optional or at not in needed] for at, (t, optional) in enumerate(wrapper)]
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, own, tokens, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [[t, x or y] for (t, x), (_, y) in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            merged += [[t, True] for t, _ in wrapper[a:b] + other[c:d]]
    return merged


def judged(token: str) -> int:
    """What a token's text is: 3 in a container that holds articles, 2 in a plain one, 1 in an article that a hint speaks against, 0 beside the article.

    Hints around an article don't count, only those in it. An article's own header belongs to it.
    """
    if not token.startswith(TEXT):
        return 0
    inside = token[len(TEXT) :].split("/")
    first = next((i for i, x in enumerate(inside) if x in ("article+", "main+")), 0)
    within = max((i for i, x in enumerate(inside) if x in ("article+", "main+")), default=-1)
    if any(x[-1:] == "~" for x in inside):
        return int(within < 0 and not any(x.rstrip("-") in ASIDE_TAGS for x in inside))
    beside = [x for i, x in enumerate(inside) if x.endswith("-") and (i >= first or x.rstrip("-") in ASIDE_TAGS)]
    if any(x != "header-" or within < 0 for x in beside) or any(x == "header-" for x in inside[:within] if within > first):
        return 0
    return 3 if any(x.endswith("+") for x in inside) else 2


def read_slots(page: str | None, wrapper: list[str], known: dict[str, list[int]]) -> tuple[list[int], list[int], list[str]]:
    """For each text of a page, its slot in ``wrapper``, what ``judged`` says of it, and the text. ``known`` holds streams seen before."""
    tokens, texts = read_page(page)
    folded, places = fold(tokens)
    key = " ".join(folded)
    if key not in known:
        known[key] = embedded(wrapper, folded)
    slots = [(known[key][place], judged(token)) for token, place in zip(tokens, places, strict=True) if token.startswith(TEXT)]
    return [slot for slot, _ in slots], [kind for _, kind in slots], texts


def text_key(slot: int, text: str) -> int:
    """A number for a text in a slot."""
    return xxhash.xxh64_intdigest(text, slot) - (1 << 63)


def main_text(slots: list[int], kinds: list[int], texts: list[str], template: set[int]) -> str:
    """The article's text: that of the best kind which the page has, without what belongs to the template."""
    most = max(kinds, default=0)
    chosen = [(slot, text) for slot, kind, text in zip(slots, kinds, texts, strict=True) if kind == most > 0]
    return " ".join(text for slot, text in chosen if most == 3 or text_key(slot, text) not in template)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and the article's ``text`` of every row of ``pages`` (page_id, url, html).

    Blocks are joined by one space. A null or empty page has an empty text. Pages without a host
    in their url share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            seen = list({(own, " ".join(fold(read_page(page)[0])[0])) for own, page in columns})
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in seen], pa.string()), pa.array([s for _, s in seen], pa.string())], names=["host", "stream"]
            )

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for own, group in groupby(rows, itemgetter(0)):
            wrapper = reduce(align, ([[t, False] for t in stream.split()] for _, stream in group))
            yield pa.RecordBatch.from_arrays([pa.array([own]), pa.array([json.dumps(wrapper)])], names=["host", "wrapper"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = sorted(part for batch in batches for part in batch.column(batch.schema.get_field_index("wrapper")).to_pylist())
        wrapper = json.dumps([t for t, _ in reduce(align, map(json.loads, parts))])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([wrapper])], names=["host", "wrapper"])

    def seen_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list[str], dict]] = {}
        for batch in batches:
            rows = []
            for own, page, wrapper in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if wrapper not in known:
                    known[wrapper] = (json.loads(wrapper), {})
                slots, kinds, texts = read_slots(page, *known[wrapper])
                if max(kinds, default=0) in (1, 2):
                    article = xxhash.xxh64_intdigest("\n".join(texts)) - (1 << 63)
                    rows += {(own, text_key(slot, text), article) for slot, kind, text in zip(slots, kinds, texts, strict=True) if kind}
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "text", "article"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list[str], dict]] = {}
        for batch in batches:
            texts = []
            for page, wrapper, template in zip(*[c.to_pylist() for c in batch.columns[2:]], strict=True):
                if wrapper not in known:
                    known[wrapper] = (json.loads(wrapper), {})
                texts.append(main_text(*read_slots(page, *known[wrapper]), set(template or ())))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    different = pages.select("host", "html").mapInArrow(streams, "host string, stream string").distinct()
    partial = different.sortWithinPartitions("host", "stream").mapInArrow(infer, "host string, wrapper string")
    wrappers = stored(partial.groupBy("host").applyInArrow(merge, "host string, wrapper string"), "wrappers")
    seen = pages.join(wrappers, "host").select("host", "html", "wrapper").mapInArrow(seen_texts, "host string, text bigint, article bigint").distinct()
    recurring = seen.groupBy("host", "text").agg(F.count("*").alias("articles")).where(F.col("articles") >= RECURS)
    templates = stored(recurring.groupBy("host").agg(F.collect_list("text").alias("template")), "template-texts")
    kind = pages.schema["page_id"].dataType.simpleString()
    read_by = pages.join(wrappers.join(templates, "host", "left"), "host").select("page_id", "url", "html", "wrapper", "template")
    return read_by.mapInArrow(read, f"page_id {kind}, url string, text string")
