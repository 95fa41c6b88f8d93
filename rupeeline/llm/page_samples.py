"""Labelled pages to learn from: common page layouts, filled with words of the crawl at hand."""

from __future__ import annotations

import random

from rupeeline.llm.page_tree import PARTS

IN = "data-in"  # marks the elements of the main text


def sample_page(draw: random.Random, words: list[str]) -> str:
    """A page whose main text lies in elements marked with ``IN``."""
    def prose(low: int, high: int) -> str:
        out = []
        for _ in range(draw.randint(low, high)):
            sentence = [draw.choice(words) for _ in range(draw.randint(4, 16))]
            out.append(" ".join(sentence).capitalize() + ".")
        return " ".join(out)

    def few() -> str:
        return " ".join(draw.choice(words) for _ in range(draw.randint(1, 3)))

    def links(low: int, high: int) -> str:
        items = [f'<a href="/{i}">{few()}</a>' for i in range(draw.randint(low, high))]
        return draw.choice([lambda: "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>",
                            lambda: " | ".join(items), lambda: "".join(f"<div>{i}</div>" for i in items)])()

    def element(tag: str, part: str, inner: str, named: float = 0.9) -> str:
        name = draw.choice(PARTS[part].split())
        name = draw.choice([name, f"site-{name}", f"{name}-wrap", f"block {name}"])
        return f'<{tag} {draw.choice(["class", "id"])}="{name}">{inner}</{tag}>' if draw.random() < named else f"<{tag}>{inner}</{tag}>"

    def comments() -> str:
        one = lambda: draw.choice([f'<li class="comment"><p>{prose(1, 4)}</p></li>', f'<div class="comment"><b>{few()}</b><p>{prose(1, 3)}</p></div>'])
        return f"<h3>{few()}</h3>" + "".join(one() for _ in range(draw.randint(1, 6)))

    def form() -> str:
        return f'<form action="/"><label>{few()}</label><input name="q"><select><option>{few()}</option></select><button>{few()}</button></form>'

    def extra() -> str:
        return draw.choice([
            lambda: element(draw.choice(["nav", "div", "ul"]), "menu", links(3, 10)),
            lambda: element(draw.choice(["aside", "div"]), "side", f"<h3>{few()}</h3>" + draw.choice([links(2, 8), f"<p>{prose(1, 3)}</p>"]), 1),
            lambda: element("div", "notice", f"<p>{prose(1, 3)}</p><button>{few()}</button>", 1),
            lambda: element("div", "notice", prose(1, 2), 1),
            lambda: element(draw.choice(["div", "aside", "section"]), "advert", draw.choice([prose(1, 3), f"<p>{prose(1, 4)}</p>", links(1, 2)]), 1),
            lambda: draw.choice([form(), element("div", "form", form())]),
            lambda: element("div", "share", links(2, 5)),
            lambda: element(draw.choice(["section", "div", "ol"]), "comment", comments(), 1)])()

    def piece() -> str:
        return draw.choices([
            lambda: f"<p {IN}>{prose(1, 7)}</p>", lambda: f"<p {IN}>{few()}</p>", lambda: f"<h2 {IN}>{few()}</h2>",
            lambda: f'<p {IN}>{prose(1, 2)} <a href="/x">{few()}</a> {prose(1, 2)}</p>',
            lambda: f"<ul {IN}>" + "".join(f"<li {IN}>{prose(1, 1)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>",
            lambda: f"<blockquote {IN}>{prose(1, 3)}</blockquote>", lambda: f"<div {IN}>{prose(1, 4)}</div>",
            lambda: f"<table {IN}><tr {IN}><td {IN}>{few()}</td><td {IN}>{few()}</td></tr></table>"],
            [10, 2, 2, 2, 1, 1, 1, 0.5])[0]()

    title = draw.choice([f"<h1 {IN}>{few()} {few()}</h1>", f"<header {IN}><h1 {IN}>{few()}</h1></header>", ""])
    body = [piece() for _ in range(draw.choice([1, 1, 2, 4, 8, 15]))]
    if draw.random() < 0.3:
        body.insert(draw.randint(0, len(body)), extra())
    kind = draw.choice(["article", "article", "main", "div", "section", "td"])
    name = f'class="{draw.choice(PARTS["main"].split())}"' if draw.random() < 0.6 or kind == "td" else ""
    main = f"<{kind} {IN} {name}>{title}{''.join(body)}</{kind}>"
    if kind == "td":
        main = f"<table {IN}><tr {IN}>{main}<td>{links(2, 6)}</td></tr></table>"
    elif draw.random() < 0.4:
        around = [extra() if draw.random() < 0.5 else "", main, extra() if draw.random() < 0.5 else ""]
        main = f'<div {IN} id="{draw.choice(["wrapper", "container", "content", "page"])}">{"".join(around)}</div>'
    head = draw.choice([lambda: element("header", "head", f"<div>{few()}</div>{links(2, 6)}", 0.5), lambda: element("div", "head", few()),
                        lambda: f"<nav>{links(3, 9)}</nav>", lambda: ""])()
    foot = draw.choice([lambda: element("footer", "foot", f"&copy; {few()} {prose(1, 2)}", 0.5), lambda: element("div", "foot", f"&copy; {few()}" + links(2, 5)), lambda: ""])()
    parts = [head, *(extra() for _ in range(draw.randint(0, 2))), main, *(extra() for _ in range(draw.randint(0, 3))), foot]
    return f"<html><body {IN}>{''.join(parts)}</body></html>"
