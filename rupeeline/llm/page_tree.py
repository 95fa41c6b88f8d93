"""HTML pages as trees of block elements, with numbers that describe each."""

from __future__ import annotations

import re
from html import unescape

import numpy as np

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

BLOCKS = frozenset("address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table "
                   "tbody td tfoot th thead tr ul".split())
# An element that ends when one of the same group begins, and what it can lie in at most.
_CLOSES = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "option": ("option", ("select",)),
           "tr": ("tr td th", ("table", "tbody", "thead", "tfoot")), "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table"))}
# What class, id and role words tell about an element's part in the page.
PARTS = {
    "main": "article content main post entry story body text page",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs topbar tabs pagination pager toc",
    "head": "header masthead banner logo branding hero top",
    "foot": "footer foot copyright legal colophon bottom",
    "side": "sidebar side aside widget rail secondary complementary related recommended popular trending archive tags",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay newsletter subscribe signup toast warning privacy",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner-ad affiliate adsbygoogle",
    "form": "form search login contact input field",
    "comment": "comment comments commentlist reply replies respond discussion disqus feedback reviews",
    "share": "share sharing social follow buttons",
}
_PART_OF = {word: i for i, words in enumerate(PARTS.values()) for word in words.split()}
_TAGS = ["article main", "nav menu", "header", "footer", "aside", "form fieldset label button select option legend", "p pre blockquote",
         "h1", "h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody tr td th", "div section center", "html body"]
_TAG_OF = {tag: i for i, tags in enumerate(_TAGS) for tag in tags.split()}


class Page:
    """``tags``, ``names`` (class, id and role text), ``parents`` of the block elements in page order, and ``runs``:
    (element, text, characters in links) for each stretch of text between the borders of blocks."""

    def __init__(self, html: str):
        self.tags, self.names, self.parents, self.runs = ["html"], [""], [-1], []
        stack, text, linked, in_link, at = [0], [], 0, False, 0

        def flush():
            nonlocal linked
            if text and (words := " ".join(unescape("".join(text)).split())):
                self.runs.append((stack[-1], words, min(linked, len(words))))
            text.clear()
            linked = 0

        for found in _MARKUP.finditer(html):
            if found.start() > at:
                piece = html[at:found.start()]
                text.append(piece)
                linked += len(piece) * in_link
            at = found.end()
            closing, tag = found[2], found[3]
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                text.append(" ")
            if tag not in BLOCKS:
                continue
            flush()
            in_link = False
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[depth]] == tag:
                        del stack[depth:]
                        break
                continue
            if tag in ("html", "hr"):
                continue
            ends, limits = _CLOSES.get(tag, ("", ()))
            for depth in range(len(stack) - 1, 0, -1):
                name = self.tags[stack[depth]]
                if name == "p" or name in ends.split():
                    del stack[depth:]
                elif name in limits or not ends:
                    break
            self.parents.append(stack[-1])
            self.tags.append(tag)
            self.names.append(" ".join(_NAMES.findall(found[4])) if found[4] else "")
            stack.append(len(self.tags) - 1)
        text.append(html[at:])
        flush()

    def features(self) -> np.ndarray:
        """One row for each element: its tag, words of its names and of those around it, density of text and links, place and siblings."""
        n = len(self.tags)
        own = np.zeros((n, 5))  # characters, characters in links, runs, marks, words
        for node, words, linked in self.runs:
            own[node] += len(words), linked, 1, sum(map(words.count, ".,;")), words.count(" ") + 1
        parents = self.parents
        total = np.column_stack([own, np.ones(n)]).tolist()
        children = [0] * n
        for i in range(n - 1, 0, -1):
            p = parents[i]
            children[p] += 1
            total[p] = [a + b for a, b in zip(total[p], total[i])]
        total = np.array(total)
        kinds = [_TAG_OF.get(tag, len(_TAGS)) for tag in self.tags]
        parts, above = np.zeros((n, len(PARTS))), np.zeros((n, len(PARTS) + len(_TAGS) + 1))
        depth, alike = np.zeros(n), {}
        for i in range(n):
            if i:
                p = parents[i]
                above[i] = above[p]
                depth[i] = depth[p] + 1
                alike[p, kinds[i]] = alike.get((p, kinds[i]), 0) + 1
            if self.names[i]:
                for word in re.split(r"[^a-z]+", self.names[i].lower()):
                    if (part := _PART_OF.get(word)) is not None:
                        parts[i, part] = 1
            above[i, :len(PARTS)] = np.maximum(above[i, :len(PARTS)], parts[i])
            above[i, len(PARTS) + kinds[i]] = 1
        up = np.maximum(parents, 0)
        siblings = np.array(children)[up]
        chars = np.maximum(total[:, 0], 1)
        link_share = total[:, 1] / chars
        return np.column_stack([
            kinds, parts, above[:, :len(PARTS) + 6], depth, siblings, [alike.get((p, k), 1) for p, k in zip(parents, kinds)], children,
            np.log1p(own[:, 0]), np.log1p(total[:, 0]), link_share, link_share[up], total[:, 3] / chars, total[:, 5] / chars,
            total[:, 4] / np.maximum(total[:, 2], 1), total[:, 0] / max(total[0, 0], 1), np.arange(n) / n])
