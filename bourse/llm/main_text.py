"""The main text of web pages, found by composite text density.

Every node of a page's tree gets a density: its characters per tag, lowered by
the share of them that are links.  A node's density sum adds up its children's
densities, so it is largest where many dense blocks meet: at the article.  From
there the choice widens towards the body for as long as nodes are at least as
dense as the body itself, the least dense place on the way.  An article may lie
in several places, so what stands beside the chosen part and is dense too, or is
its title, belongs to it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
LEFT_OUT = frozenset("script style noscript template head title button select textarea iframe svg canvas audio video object".split())
#: Elements that leave a head open; any other one, or text, ends it.
IN_HEAD = frozenset("title meta link script style base noscript template".split())
#: Elements around an article.
AROUND = frozenset("nav header footer aside menu dialog form".split())
#: A style that hides an element.
HIDDEN = regex.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)")
_WORDS = (r"(?:ads?|adsbygoogle|adverts?|advertisements?|banners?|promos?|sponsor(?:ed|s)?|sidebars?|menus?|nav(?:bar|igation)?|breadcrumbs?|"
          r"cookies?|consent|notices?|newsletter|popups?|modals?|comments?|replies|disqus|share|sharing|social|related|footer|header|masthead|login|signup|subscribe)\d*")
_PARTS = r"(?:site|list|box|bar|block|section|area|body|links?|buttons?|widget|form|posts|articles|container|wrapper|inner|content|user|reader|top|bottom|left|right|\d+)"
#: Classes, ids and roles of menus, notices, adverts and comments.  Names such as has-sidebar, which tell of a layout, are none.
NOISE = regex.compile(rf"(?:{_PARTS}[-_]+)*{_WORDS}(?:[-_]+(?:{_WORDS}|{_PARTS}))*")
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: An element that opens ends an open one of these, unless the latter's container comes first.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


#: How dense, against the body, a part must be to belong to an article that lies beside it.
BESIDE = 0.5


class _Page(HTMLParser):
    """The tree of a page, with marks on the parts that are no main text unless the article lies in them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.chars, self.links, self.link_tags = [-1], [0], [0], [0], [0]
        self.names, self.marked = [""], [False]
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # name, node, left out
        self.names_open: dict[str, int] = defaultdict(int)
        self.pieces: list[tuple[int, int, str]] = []  # node, block, text
        self.block, self.body = 0, 0

    def handle_starttag(self, name: str, attrs: list) -> None:
        if self.names_open["head"] and name not in IN_HEAD:
            self._end({"head"}, set())
        if name in BLOCKS:
            self.block += 1
            self._end({"p"}, {"article", "section", "div", "td", "li", "blockquote", "body", "main"})
        elif name == "br":
            self.handle_data(" ")
        if name in ENDS:
            self._end(*ENDS[name])
        if name == "body" and self.body:
            return
        _, above, skipped = self.open[-1]
        skipped = skipped and name != "body" or name in LEFT_OUT or name == "label" and self._within("form")
        skipped = skipped or name not in ("html", "body") and any(k == "hidden" or k == "style" and v and HIDDEN.search(v) for k, v in attrs)
        node = above
        if not skipped:
            node = len(self.parent)
            self.parent.append(above)
            for held in (self.tags, self.chars, self.links, self.link_tags):
                held.append(0)
            self.names.append(name)
            self.marked.append(self._is_around(name, attrs))
            if name == "body":
                self.body = node
        if name not in EMPTY:
            self.open.append((name, node, skipped))
            self.names_open[name] += 1

    def _within(self, *names: str) -> bool:
        for name in names:
            if self.names_open[name]:
                return True
        return False

    def _is_around(self, name: str, attrs: list) -> bool:
        """Whether an element's name, class, id or role says that it is no part of an article."""
        if name in ("body", "html", "main"):
            return False
        found = [name] if name in AROUND else []
        found += [x for k, v in attrs if k in ("class", "id", "role") and v for x in v.lower().split() if NOISE.fullmatch(x)]
        # The header of an article holds its title.
        return any("header" not in x for x in found) or bool(found) and not self._within("article", "main")

    def handle_startendtag(self, name: str, attrs: list) -> None:
        self.handle_starttag(name, attrs)

    def handle_endtag(self, name: str) -> None:
        if name in BLOCKS:
            self.block += 1
        if name not in ("body", "html"):
            self._end({name}, set())

    def _end(self, names: set[str], within: set[str]) -> None:
        if not self._within(*names):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in names:
                for name, _, _ in self.open[i:]:
                    self.names_open[name] -= 1
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end({"head"}, set())
        _, node, skipped = self.open[-1]
        if not skipped:
            self.pieces.append((node, self.block, data))
            size = len(data.strip())
            self.chars[node] += size
            if self.names_open["a"]:
                self.links[node] += size

    def leave_out(self) -> list[bool]:
        """Which nodes are no main text: marked ones with all inside, but never what encloses the page's longest article.

        An article's own marks only tell that it may be a comment, so that another one goes first,
        and it needs most of the page's text.  A form that holds so much is one around the page.
        """
        size = list(self.chars)
        for i in range(len(size) - 1, 0, -1):
            size[self.parent[i]] += size[i]
        articles = [i for i, name in enumerate(self.names) if name in ("main", "article")]
        kept = {self.body}
        if articles:
            main = max(articles, key=lambda i: (not self.marked[i], size[i], -i))
            if not self.marked[main] or 2 * size[main] > size[0]:
                kept.add(main)
        kept.update(i for i, name in enumerate(self.names) if name == "form" and 2 * size[i] > size[0])
        for node in list(kept):
            while node > 0:
                kept.add(node)
                node = self.parent[node]
        out = [False] * len(size)
        for i in range(1, len(size)):
            above = self.parent[i]
            out[i] = i not in kept and (out[above] or self.marked[i])
            if out[i]:
                self.chars[i] = self.links[i] = 0
            else:
                self.tags[above] += 1
                self.link_tags[above] += self.names[i] == "a"
        return out

    def sums(self) -> list[float]:
        """The density of every node; counts become those of whole subtrees."""
        for held in (self.tags, self.chars, self.links, self.link_tags):
            for i in range(len(held) - 1, 0, -1):
                held[self.parent[i]] += held[i]
        body = self.body
        share = self.links[body] / max(1, self.chars[body])
        found = []
        for c, t, lc, lt in zip(self.chars, self.tags, self.links, self.link_tags):
            base = math.log(c * lc / max(1, c - lc) + share * c + math.e)
            inner = c / max(1, lc) * max(1, t) / max(1, lt)
            found.append(c / max(1, t) * math.log(max(1.0, inner) + 1) / max(1.0, math.log(base + 1)) if c else 0.0)
        return found


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in order, joined by one space; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    out = page.leave_out()
    density = page.sums()
    total = [0.0] * len(density)
    for i in range(1, len(density)):
        total[page.parent[i]] += density[i]
    best = max(range(len(total)), key=lambda i: (total[i], density[i], -i))
    threshold, chosen, node = density[page.body], best, best
    while node > 0 and node != page.body:
        if density[node] >= threshold:
            chosen = node
        node = page.parent[node]
    # Where all of the body is chosen, its parts are still looked at one by one, and lists of links go.
    whole = chosen <= page.body
    around, node = set(), chosen if whole else page.parent[chosen]
    while node >= 0:
        around.add(node)
        node = page.parent[node]
    inside = [False] * len(density)
    for i in range(len(density)):
        above = page.parent[i]
        if i != chosen and above in around and i not in around:
            dense = whole or density[i] >= threshold * BESIDE or page.names[i] == "h1"
            inside[i] = not out[i] and dense and 3 * page.links[i] <= (2 if whole else 1) * page.chars[i]
        else:
            inside[i] = not out[i] and (i == chosen or i > 0 and inside[above])
    found: list[str] = []
    last = None
    for node, block, text in page.pieces:
        if inside[node]:
            if block == last:
                found[-1] += text
            else:
                found.append(text)
                last = block
    return " ".join(" ".join(found).split())


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) for every row of pages (page_id, url, html).

    Null and empty pages, and those without any text, give an empty text.
    Repeated rows stay, as do null ids and urls; other columns are ignored.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at:at + 500]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": [main_text(x) for x in part["html"]]})

    kinds = pages.select("page_id", "url").schema
    return (pages.select("page_id", "url", "html").mapInPandas(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds) + ", text string")
            .withColumn("n_chars", F.length("text").cast("long")))
