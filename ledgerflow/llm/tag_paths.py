"""The main text of web pages, found by tag-path ratios.

Every block of text has a path of tags from the root. Text length and punctuation are
aggregated per path, smoothed over the page order, and fused into one weight. The content is all paths
whose weight passes a threshold and the text between them, within the article that holds most of the
weight, or on pages without one together with the element that does.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from statistics import fmean, pstdev

from pyspark.sql import DataFrame

from ledgerflow.llm.texts import map_texts

SCHEMA = "text string, n_chars long"

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|select|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-zA-Z/!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
# Elements that flow within a block and so neither end it nor belong to its path.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that belong to the content if they stand between parts of it.
_PROSE = _HEADINGS | {"p", "li", "dt", "dd", "td", "th", "caption", "figcaption", "blockquote", "pre"}
_MAIN = {"article", "main"}
# Elements and names of page furniture.
_FURNITURE = {"nav", "footer", "aside", "button", "dialog", "menu", "head"}
_NAMED = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"|')?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notices?"""
    r"""|comments?|replies|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|share|sharing|social|related|newsletter|subscribe"""
    r"""|popup|modal|complementary|contentinfo)(?![a-z])""",
    re.IGNORECASE,
)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，]")


class Page:
    """A page's elements and its blocks of text in order.

    Elements and paths are numbered as they open, so each follows its parent. ``blocks`` has (element, text).
    """

    def __init__(self, page: str):
        self.parent, self.path, self.furniture, self.certain = [-1], [0], [False], [False]
        self.above, self.name = [0], [""]  # of each path
        self.mains: list[int] = []
        self.blocks: list[tuple[int, str]] = []
        paths: dict[tuple[int, str], int] = {}
        open_names: Counter[str] = Counter()
        stack, parts, at = [0], [], 0

        def close() -> None:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                self.blocks.append((stack[-1], text))

        for m in _MARKUP.finditer(page):
            if m.start() > at:
                parts.append(html.unescape(page[at : m.start()]))
            at = m.end()
            if not m[3]:
                continue
            name = m[3].lower()
            if name == "br":
                parts.append(" ")
            innermost = self.name[self.path[stack[-1]]]
            if name in _INLINE and not (m[4] and _NAMED.search(m[4])) and not (name == innermost and self.furniture[stack[-1]]):
                continue
            close()
            if m[2]:
                while open_names[name]:
                    closed = self.name[self.path[stack.pop()]]
                    open_names[closed] -= 1
                    if closed == name:
                        break
            elif name not in _VOID:
                if innermost in _ENDS.get(name, ()) or (innermost == "p" and name not in _INLINE):
                    open_names[self.name[self.path[stack.pop()]]] -= 1
                within = stack[-1]
                path = paths.setdefault((self.path[within], name), len(self.name))
                if path == len(self.name):
                    self.above.append(self.path[within])
                    self.name.append(name)
                certain = name in _FURNITURE
                header = name == "header" and not any(open_names[n] for n in _MAIN)
                named = bool(m[4]) and name not in ("html", "body") and bool(_NAMED.search(m[4]))
                if name in _MAIN:
                    self.mains.append(len(self.parent))
                stack.append(len(self.parent))
                open_names[name] += 1
                self.parent.append(within)
                self.path.append(path)
                self.certain.append(certain)
                self.furniture.append(certain or header or named or name == "form")
        parts.append(html.unescape(page[at:]))
        close()

    def without_furniture(self) -> list[tuple[int, str]]:
        """The blocks outside page furniture, each with its path.

        Tags and names only suggest what is furniture. What surrounds the page's longest article is none, whatever it
        is called, nor is what holds most of a page that has little text elsewhere.
        """

        def spread(furniture: list[bool]) -> list[bool]:
            for element in range(1, len(furniture)):
                furniture[element] |= furniture[self.parent[element]]
            return furniture

        size = [0] * len(self.parent)
        for element, text in self.blocks:
            size[element] += len(text)
        for element in range(len(size) - 1, 0, -1):
            size[self.parent[element]] += size[element]
        furniture = self.furniture.copy()
        main = max(self.mains, key=size.__getitem__, default=0)
        outside = spread(furniture.copy())
        left = sum(len(text) for element, text in self.blocks if not outside[element])
        if main and 4 * size[main] >= size[0]:
            while main > 0:
                furniture[main] = False
                main = self.parent[main]
        elif 5 * left < size[0]:
            furniture = [f and (sure or 2 * n < size[0]) for f, sure, n in zip(furniture, self.certain, size, strict=True)]
        furniture = spread(furniture)
        return [(self.path[element], text) for element, text in self.blocks if not furniture[element]]


def block_weights(blocks: list[tuple[int, str]]) -> list[float]:
    """The ratio of each block's path, smoothed over the page order."""
    length, marks, nodes = Counter(), Counter(), Counter()
    for path, text in blocks:
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        nodes[path] += 1
    ratio = [length[p] / nodes[p] * (1 + marks[p] / nodes[p]) for p, _ in blocks]
    return [sum(ratio[max(0, i - 1) : i + 2]) / len(ratio[max(0, i - 1) : i + 2]) for i in range(len(ratio))]


def content_path(page: Page, blocks: list[tuple[int, str]], smooth: list[float], share: float = 0.6) -> int:
    """The path that holds most of the weight."""
    n = len(page.name)
    within, texts, depth, main = [0.0] * n, [0] * n, [0] * n, [0] * n
    for (path, _), w in zip(blocks, smooth, strict=True):
        within[path] += w
        texts[path] += page.name[path] not in _HEADINGS
    own = within.copy()
    for path in range(n - 1, 0, -1):
        within[page.above[path]] += within[path]
        texts[page.above[path]] += texts[path]
    for path in range(1, n):
        above = page.above[path]
        depth[path] = depth[above] + 1
        main[path] = main[above] or (path if page.name[path] in _MAIN else 0)
    below = [a - b for a, b in zip(within, own, strict=True)]
    best = max((p for p in range(n) if below[p] >= share * within[0]), key=lambda p: (depth[p], below[p]), default=0)
    if main[best]:
        return main[best]
    # A heading may stand beside the element that holds the rest of its article.
    while best and texts[page.above[best]] == texts[best]:
        best = page.above[best]
    return best


def content_blocks(page: Page) -> list[str]:
    """The texts of the blocks that belong to the content, in page order."""
    blocks = page.without_furniture()
    if not blocks:
        return []
    smooth = block_weights(blocks)
    element = content_path(page, blocks, smooth)
    inside, prose, article = ([False] * len(page.name) for _ in range(3))
    for path, name in enumerate(page.name):
        above = page.above[path]
        inside[path] = path == element or (path > 0 and inside[above])
        prose[path] = name in _PROSE or prose[above]
        article[path] = name in _MAIN or article[above]
    if article[element]:
        blocks, smooth = zip(*[(b, w) for b, w in zip(blocks, smooth, strict=True) if inside[b[0]]], strict=True)
    weights: dict[int, list[float]] = {}
    for (path, _), w in zip(blocks, smooth, strict=True):
        weights.setdefault(path, []).append(w)
    # As usual for such ratios, the threshold is their standard deviation.
    threshold = pstdev(smooth)
    passing = {path for path, w in weights.items() if fmean(w) >= threshold}
    if article[element]:
        # An article is kept from its first to its last heavy path, and all of its prose.
        known = [path in passing or prose[path] for path, _ in blocks]
    else:
        known = [path in passing or inside[path] for path, _ in blocks]
    if not any(known):
        return [text for _, text in blocks]
    first, last = known.index(True), len(known) - 1 - known[::-1].index(True)
    while first and page.name[blocks[first - 1][0]] in _HEADINGS:
        first -= 1
    return [text for i, (path, text) in enumerate(blocks) if known[i] or (first <= i <= last and (prose[path] or article[element]))]


def main_text(page: str | None) -> str:
    """The main text of a page: its content blocks in page order, joined by one blank."""
    return " ".join(content_blocks(Page(page))) if page else ""


def extract_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Returns the columns of ``pages`` but for the markup, then ``text`` (empty if the page is null or
    has none) and ``n_chars``, its code points.
    """

    def extract(markup: list) -> dict[str, list]:
        texts = [main_text(m) for m in markup]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return map_texts(pages, extract, SCHEMA, text=html)
