"""Main text of web pages by tree scoring.

Each paragraph passes points for its length and commas to the containers above it. A container's
points count less the more of its text lies in links. The best container and the siblings that
belong to it are kept, and boilerplate inside them is left out. Class names and ids that hint at
boilerplate are weighed against the points below them, as wrappers of the main text have such names too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabkpi.llm.text import text_or_empty

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""",
    re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "select"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
BOILERPLATE = {"nav", "footer", "aside", "button", "menu", "dialog"}
#: Boilerplate unless most of the page lies inside.
WRAPPERS = {"form"}
WHOLE = {"article", "main"}
#: Elements that belong to the text beside them, however short they are.
TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "figure", "ul", "ol", "dl", "table"}
#: Words in a class, id or role that mark boilerplate.
MARKS = set(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice popup modal "
    "sidebar menu navigation nav navbar breadcrumb breadcrumbs footer header masthead share sharing social related recommended "
    "newsletter subscribe comment comments disqus reply replies pagination pager widget".split()
)
#: Marks of text by readers, which can be longer than the text that it is about.
REPLIES = {"comment", "comments", "disqus", "reply", "replies"}
#: Open elements that a start tag ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOUNDS = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}


def _mark(tag: str, attributes: str) -> str:
    """The first name of an element that hints at boilerplate, or an empty text."""
    if tag in WRAPPERS:
        return tag
    if not attributes or tag in WHOLE or tag in ("body", "html"):
        return ""
    names = (name for value in NAMED.findall(attributes) for name in value.strip("\"'").lower().split())
    return next((name for name in names if not MARKS.isdisjoint(re.split(r"[^a-z]+", name))), "")


def _left_out(tags: list[str], parents: list[int], marks: list[str], worth: list[float]) -> list[bool]:
    """Whether each element lies in marked boilerplate, from the points of the text directly in it.

    A mark doesn't count where the elements of its name hold most of the points, or where an
    article with a good part of them lies inside. Replies don't weigh against the text they are
    about, and are kept only where there is hardly anything else.
    """
    held, depth, by_name = list(worth), [0] * len(tags), Counter()
    for element in range(len(tags) - 1, 0, -1):  # children come after their parents
        held[parents[element]] += held[element]
    for element in range(1, len(tags)):
        depth[element] = depth[parents[element]] + bool(marks[element])
        if marks[element]:
            by_name[marks[element], depth[element]] += held[element]
    replies = {key for key, points in by_name.items() if points < 0.9 * held[0] and not REPLIES.isdisjoint(re.split(r"[^a-z]+", key[0]))}
    in_replies, total = [False] * len(tags), held[0]
    for element in range(1, len(tags)):
        starts = bool(marks[element]) and (marks[element], depth[element]) in replies
        in_replies[element] = in_replies[parents[element]] or starts
        if starts and not in_replies[parents[element]]:
            total -= held[element]
    holds_article = [tag in WHOLE and points > 0 and points >= total / 4 for tag, points in zip(tags, held, strict=True)]
    for element in range(len(tags) - 1, 0, -1):
        holds_article[parents[element]] |= holds_article[element]
    out = list(in_replies)
    for element in range(1, len(tags)):
        wraps = holds_article[element] or by_name[marks[element], depth[element]] > total / 2
        out[element] |= out[parents[element]] or bool(marks[element]) and not wraps
    return out


def main_text(page: str) -> str:
    """The main text of one page, its blocks joined by a space. Empty where there is none."""
    # Per element: tag, parent, whether it is boilerplate, its mark, and the article it lies in.
    tags, parents, dropped, marks, whole = ["html"], [-1], [False], [""], [-1]
    open_elements, blocks = [0], []  # blocks: element, text, characters in links
    pieces: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((open_elements[-1], text, min(linked, len(text))))
            pieces.clear()
        linked = 0

    at, size = 0, len(page)
    while at < size:
        match = TAG.search(page, at)
        end = match.start() if match else size
        if end > at and not dropped[open_elements[-1]]:
            pieces.append(page[at:end])
            if links:
                linked += end - at
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        flush()
        if closing:
            for depth in range(len(open_elements) - 1, 0, -1):
                if tags[open_elements[depth]] == tag:
                    del open_elements[depth:]
                    links = 0
                    break
            continue
        if tag in RAW:
            ending = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = ending.end() if ending else size
            continue
        if tag in VOID:
            continue
        if tags[open_elements[-1]] == "p":
            open_elements.pop()
        for depth in range(len(open_elements) - 1, 0, -1):
            if tags[open_elements[depth]] in ENDS.get(tag, ()):
                del open_elements[depth:]
                break
            if tags[open_elements[depth]] in BOUNDS:
                break
        parent, element = open_elements[-1], len(tags)
        tags.append(tag)
        parents.append(parent)
        whole.append(element if tag in WHOLE and whole[parent] < 0 else whole[parent])
        dropped.append(dropped[parent] or tag in BOILERPLATE or tag == "header" and whole[parent] < 0)
        marks.append(_mark(tag, attributes))
        open_elements.append(element)
    flush()
    worths = [(1 + text.count(",") + min(len(text) / 100, 3)) * (1 - link / len(text)) for _, text, link in blocks]
    if any(marks):
        own = [0.0] * len(tags)
        for (element, _, _), worth in zip(blocks, worths, strict=True):
            own[element] += worth
        out = _left_out(tags, parents, marks, own)
        worths = [worth for (element, _, _), worth in zip(blocks, worths, strict=True) if not out[element]]
        blocks = [block for block in blocks if not out[block[0]]]
    if not blocks:
        return ""

    points, chars, in_links = [0.0] * len(tags), [0] * len(tags), [0] * len(tags)
    for (element, text, link), worth in zip(blocks, worths, strict=True):
        chars[element] += len(text)
        in_links[element] += link
        container = parents[element] if tags[element] in ("p", "pre", "li", "h1", "h2", "h3", "h4", "h5", "h6") else element
        share = 1.0
        while container >= 0 and share > 0.2:
            points[container] += worth * share
            container, share = parents[container], share / 2
    for element in range(len(tags) - 1, 0, -1):  # children come after their parents
        chars[parents[element]] += chars[element]
        in_links[parents[element]] += in_links[element]
    for element in range(len(tags)):
        points[element] *= 1 - in_links[element] / max(chars[element], 1)
        if tags[element] in WHOLE and chars[element]:
            points[element] += 25
    best = max(range(len(tags)), key=points.__getitem__)
    best = whole[best] if whole[best] >= 0 else best
    written = [tag in TEXTUAL for tag in tags]
    for element in range(len(tags) - 1, 0, -1):
        written[parents[element]] |= written[element] and chars[element] > 0
    children: dict[int, list[int]] = {}
    for element in range(1, len(tags)):
        children.setdefault(parents[element], []).append(element)
    # An article may lie in several sections, so what belongs to it is looked for beside each container around it.
    kept, node = {best}, best
    while parents[node] >= 0 and tags[node] not in ("body", "html") and tags[best] not in WHOLE:
        for element in children[parents[node]]:
            density = in_links[element] / max(chars[element], 1)
            if element != node and chars[element] and (points[element] >= max(3.0, 0.2 * points[best]) or written[element] and density < 0.25):
                kept.add(element)
        node = parents[node]
    inside = [False] * len(tags)
    for element in range(len(tags)):
        inside[element] = element in kept or element > 0 and inside[parents[element]]
    return " ".join(text for element, text, _ in blocks if inside[element])


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per row of `pages`: its id, url and `text`, the main text of the whole page.

    Null html and pages without text give an empty text. Repeated rows, null ids and null urls
    stay; other columns are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(page) for page in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], names=["id", "url", "text"])

    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), text_or_empty(html_column).alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(extract, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text")
