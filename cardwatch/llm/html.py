"""Main text of web pages: boosted trees over DOM nodes, decoded from the root down."""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import byte_slices
from cardwatch.llm.trees import Trees, boost

#: Attributes end at the next < outside quotes, so that an unclosed tag costs its own length only.
_INSIDE = r"(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)(?=[\s/>]){_INSIDE}(?:>.*?(?:</\1\s*>|\Z)|(?=<)|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_INSIDE})[\"']?(?:>|(?=<)|\Z)|<[!?][^<>]*(?:>|(?=<)|\Z)|([^<]+|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Which open elements a new one ends by itself.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PARAGRAPH_ENDS = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_HOLDS = set("html body div article section main aside nav header footer table ul ol dl form td th blockquote".split())
#: Whole words of class names, ids and roles, which are cut at other characters and before capitals.
_GOOD = set("article articles content main post story entry body text prose maincontent articlebody".split())
_BAD = set("nav navbar navigation menu foot footer head header masthead topbar side sidebar aside ad ads advert adverts advertisement banner cookie cookies notice consent "
           "promo promotion share sharing social related recommended subscribe newsletter modal popup breadcrumb breadcrumbs widget sponsor sponsored login search form toolbar".split())
_COMMENTS = set("comment comments reply replies discussion discussions disqus respond responses feedback".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WALLS = ("article", "main", "body")
_GROUPS = ["article main", "nav menu", "header", "footer", "aside", "form button fieldset input", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "li ul ol dl", "table tr td th", "div section", "head"]
_GROUP = {tag: k for k, tags in enumerate(_GROUPS) for tag in tags.split()}


class Node:
    """A block of a page, or a run of loose text between blocks."""

    __slots__ = ("tag", "names", "parent", "place", "children", "text", "links", "depth", "truth")

    def __init__(self, tag: str, names: str, parent: int, depth: int, place: int):
        self.tag, self.names, self.parent, self.depth, self.place = tag, {x.lower() for x in _NAME.findall(names)}, parent, depth, place
        self.children, self.text, self.links, self.truth = [], [], 0, False


def parse(page: str) -> list[Node]:
    """The blocks of a page in document order, parents before children."""
    nodes, opened, link = [Node("html", "", -1, 0, 0)], [("html", 0)], False
    #: Where each tag is open, innermost last, so that a stray end tag costs no search.
    places: dict[str, list[int]] = {}
    loose = None

    def add(tag: str, names: str) -> int:
        above = nodes[opened[-1][1]]
        above.children.append(len(nodes))
        nodes.append(Node(tag, names, opened[-1][1], above.depth + 1, len(above.children) - 1))
        return len(nodes) - 1

    def close(first: int) -> None:
        while len(opened) > first:
            places[opened.pop()[0]].pop()

    for m in _TOKEN.finditer(page):
        raw, closing, tag, attributes, text = m.groups()
        if text is not None:
            if loose is None:
                if text.isspace():
                    continue
                loose = add("#text", "")
            nodes[loose].text.append(text)
            nodes[loose].links += len(text) * link
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            link = not closing if tag == "a" else link
            if loose is not None and tag in ("br", "img"):
                nodes[loose].text.append(" ")
            continue
        loose, link = None, False
        if closing:
            at = places.get(tag)
            # An end tag reaches no further than the article around it, and that of a paragraph closes only the innermost block.
            walls = 0 if tag in _WALLS or tag == "html" else max((places[wall][-1] for wall in _WALLS if places.get(wall)), default=0)
            if at and at[-1] > walls and (tag != "p" or at[-1] == len(opened) - 1):
                close(at[-1])
            continue
        ends = _ENDS.get(tag, ())
        while len(opened) > 1 and (opened[-1][0] == "p" and tag in _PARAGRAPH_ENDS or opened[-1][0] in ends):
            close(len(opened) - 1)
        if tag in ("html", "hr") or tag in _VOID:
            continue
        places.setdefault(tag, []).append(len(opened))
        opened.append((tag, add(tag, " ".join(x.strip("\"'") for x in _ATTRIBUTE.findall(attributes)) if attributes else "")))
    return nodes


def _clean(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def features(nodes: list[Node]) -> np.ndarray:
    """Inputs of the trees: the node, its subtree's density, its names, its siblings and what stands above it."""
    n = len(nodes)
    size, links, blocks, stops = (np.zeros(n) for _ in range(4))
    for i in range(n - 1, -1, -1):
        node = nodes[i]
        blocks[i] += 1
        if node.text:
            size[i] += sum(map(len, node.text))
            links[i] += node.links
            stops[i] += sum(t.count(".") + t.count(",") for t in node.text)
        if node.parent >= 0:
            for values in (size, links, blocks, stops):
                values[node.parent] += values[i]
    rows = np.zeros((n, 22 + len(_GROUPS)))
    above = np.zeros((n, 5))
    for i, node in enumerate(nodes):
        own = [not _GOOD.isdisjoint(node.names), not _BAD.isdisjoint(node.names), not _COMMENTS.isdisjoint(node.names),
               node.tag in ("nav", "footer", "aside", "form", "head", "header", "button"), node.tag in ("article", "main")]
        siblings = nodes[node.parent].children if i else [0]
        up = above[node.parent] if i else np.zeros(5)
        above[i] = np.maximum(up, own)
        around = (size[node.parent] - size[i]) / max(len(siblings) - 1, 1) if i else 0
        rows[i, :22] = [np.log1p(size[i]), links[i] / max(size[i], 1), size[i] / blocks[i], stops[i] / max(size[i], 1) * 100, np.log1p(blocks[i]), node.depth,
                        len(siblings), node.place / len(siblings), np.log1p(around), size[i] / max(size[0], 1), len(node.children), node.tag == "#text", *own, *up]
        if node.tag in _GROUP:
            rows[i, 22 + _GROUP[node.tag]] = 1
    return rows


def decode(nodes: list[Node], chance: np.ndarray) -> np.ndarray:
    """The most likely choice of nodes in which nothing is kept below a dropped node."""
    keep, drop = np.log(np.clip(chance, 1e-6, 1)), np.log(np.clip(1 - chance, 1e-6, 1))
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        kept[i] = keep[i] > drop[i] and (i == 0 or kept[node.parent])
    return kept


def example_page(draw: random.Random) -> tuple[str, set[str]]:
    """A made-up page in one of many common layouts, with the texts that belong to its article."""
    count, main = [0], set()

    def say(low: int, high: int, good: bool = False) -> str:
        count[0] += 1
        words = " ".join("".join(draw.choice("the on er an re at en ti es or".split()) for _ in range(draw.randint(1, 3))) for _ in range(draw.randint(low, high)))
        text = f"{words.capitalize()} {count[0]}."
        if good:
            main.add(text)
        return text

    plain = draw.random() < 0.35

    def box(tag: str, names: list[str], inner: str) -> str:
        named = f' {draw.choice(["class", "id"])}="{draw.choice(names)}"' if draw.random() < 0.85 else ""
        return f"<{tag}>{inner}</{tag}>" if tag != "div" and not plain else f"<div{named}>{inner}</div>"

    def remarks() -> str:
        names = ["comments", "comment-list", "replies", "discussion", "reader-comments", "commentSection", "responses"]
        each = lambda: draw.choice([f'<div class="comment"><p>{say(4, 50)}</p></div>', f"<p>{say(4, 50)}</p>", f"<div>{say(4, 50)}</div>", f"<li>{say(4, 50)}</li>"])
        lead = draw.choice(["", f"<h2>{say(1, 3)}</h2>", f"<h3>{say(1, 3)}</h3>"])
        return f'<{(tag := draw.choice(["div", "section", "ul", "ol"]))} {draw.choice(["class", "id"])}="{draw.choice(names)}">{lead}{"".join(each() for _ in range(draw.randint(1, 6)))}</{tag}>'

    linked = lambda n: "<ul>" + "".join(f'<li><a href="/">{say(1, 3)}</a></li>' for _ in range(n)) + "</ul>"
    body = "".join(draw.choice([
        lambda: f"<p>{say(8, 90, True)}</p>", lambda: f"<p>{say(8, 90, True)}</p>", lambda: f"<p>{say(1, 8, True)}</p>", lambda: f"<h2>{say(2, 6, True)}</h2>",
        lambda: f"<ul><li>{say(2, 20, True)}</li><li>{say(2, 20, True)}</li></ul>", lambda: f"<blockquote>{say(5, 30, True)}</blockquote>",
        lambda: f"<table><tr><td>{say(1, 4, True)}</td><td>{say(1, 4, True)}</td></tr></table>", lambda: f"<div>{say(10, 60, True)}</div>",
        lambda: box("aside", ["ad", "promo", "related", "newsletter"], say(3, 20)) if draw.random() < 0.4 else f"<p>{say(8, 60, True)}</p>",
    ])() for _ in range(draw.choice([draw.randint(1, 14), draw.randint(1, 14), draw.randint(15, 90)])))
    head = f"<h1>{say(3, 12, True)}</h1>" if draw.random() < 0.9 else ""
    kind = draw.random()
    if kind < 0.04:  # text without any markup
        return draw.choice(["{}", "<html><body>{}</body></html>"]).format(say(1, 200, True)), main
    if draw.random() < 0.3:
        body += remarks()
    plain_name = "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 8)))
    if kind < 0.25:  # names that say nothing
        article = f'<div class="{plain_name}">{head}{body}</div>'
    elif kind < 0.32:  # no container at all
        article = head + body
    else:
        article = box("article", ["article", "post-content", "story", "entry", "main-text", "content", f"{plain_name}-content", f"{plain_name}Story"], head + body)
    if draw.random() < 0.4:
        article = box("main", ["main", "content", "page"], article)
    before = [lambda: box("header", ["header", "site-header", "masthead head"], f"<p>{say(2, 8)}</p>" + linked(draw.randint(0, 5))), lambda: box("nav", ["nav", "menu", "breadcrumb"], linked(draw.randint(2, 9))),
              lambda: box("div", ["ad", "ads", "banner", "advert", "sponsor"], say(3, 25)), lambda: box("div", ["cookie-notice", "notice", "consent"], f"<p>{say(5, 30)}</p>")]
    after = [lambda: box("aside", ["sidebar", "side", "widget"], f"<h3>{say(1, 4)}</h3>" + draw.choice([linked(4), f"<p>{say(5, 40)}</p>"])), lambda: box("footer", ["footer", "site-footer", "foot"], draw.choice(["", "<p>"]) + "&copy; " + say(3, 25)),
             remarks,
             lambda: box("form", ["subscribe", "search-form", "login"], f"<label>{say(1, 5)}</label><input><button>{say(1, 2)}</button>"), before[2]]
    pick = lambda parts: "".join(part() for part in draw.sample(parts, draw.randint(0, len(parts))))
    return f"<html><head><meta charset=utf-8></head><body>{pick(before)}{article}{pick(after)}</body></html>", main


def train(pages: int = 700, seed: int = 3) -> Trees:
    """Fit on made-up pages whose article is known: a node is right if it holds article text."""
    draw, inputs, labels = random.Random(seed), [], []
    for _ in range(pages):
        page, main = example_page(draw)
        nodes = parse(page)
        for i in range(len(nodes) - 1, -1, -1):
            nodes[i].truth |= bool(nodes[i].text) and _clean(nodes[i].text) in main
            if i:
                nodes[nodes[i].parent].truth |= nodes[i].truth
        inputs.append(features(nodes))
        labels += [float(node.truth) for node in nodes]
    return boost(np.concatenate(inputs), np.array(labels), trees=60, depth=5)


def main_texts(pages: list[str], model: Trees) -> list[str]:
    parsed = [parse(page) for page in pages]
    if not parsed:
        return []
    chance = model.probability(np.concatenate([features(nodes) for nodes in parsed]))
    out, at = [], 0
    for nodes in parsed:
        kept = decode(nodes, chance[at:at + len(nodes)])
        at += len(nodes)
        blocks = [_clean(node.text) for node, good in zip(nodes, kept, strict=True) if good and node.text]
        out.append("\n".join(b for b in blocks if b))
    return out


def extract(pages: DataFrame, model: Trees) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, its code points.

    White space and line breaks inside a block become one space, and blocks follow each
    other in page order, one per line. A null or empty page, or one without an article, has
    an empty text. Other columns are ignored, and repeated rows are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(2)):
                part = batch.slice(a, b - a)
                texts = main_texts([t or "" for t in part.column(2).to_pylist()], model)
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
