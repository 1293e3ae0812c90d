"""Labelled example pages: common layouts by hand, filled with made-up words.

``data-main`` marks the article and ``data-rest`` what is within it but not
part of it. ``{{a|b}}`` stands for one of its choices, drawn anew each time.
Single letters in braces are filled with text: T a title, P some paragraphs,
W a few words, S one sentence, L a list of links, N several sentences.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    # A news article between menus, adverts and a footer.
    """<header class="{{site-header|masthead|top}}"><a href="/">{W}</a></header><nav>{L}</nav><div class="{{ad|ads|advert|banner|sponsored}}">{S}</div>
    <article data-main><h1>{T}</h1>{P}<h2>{W}</h2>{P}</article><footer>{S}</footer>""",
    """<nav><ul>{L}</ul></nav><article data-main><h1>{T}</h1><p>{N}<br>{S}</p>{P}<ul><li>{S}</li><li>{W}</li></ul></article><aside>{N}</aside><footer>{N}</footer>""",
    # The same with hardly any text.
    """<nav>{L}</nav><div class="{{ad|ads|advert|banner}}">{S}</div><article data-main><h1>{W}</h1><p>{W}</p></article><footer>{N}</footer>""",
    """<nav>{L}</nav><aside>{N}</aside><article data-main>{W}</article><footer>{S}</footer>""",
    # Comments, share buttons and related links inside the article element.
    """<header>{W}<nav>{L}</nav></header><main><article data-main><h1>{T}</h1>{P}<div data-rest class="{{share|social|sharing tools}}">{L}</div>{P}
    <aside data-rest class="{{related|read more|newsletter|promo}}"><h3>{W}</h3>{L}</aside>{P}
    <section data-rest class="{{comments|user comments|discussion|responses}}"><h3>{W}</h3><div class="comment"><b>{W}</b><p>{N}</p></div><div class="comment"><p>{N}</p></div></section></article></main><footer>{L}{S}</footer>""",
    # Blocks told apart by class names alone.
    """<div id="{{header|top|branding}}">{W}</div><div id="{{menu|navigation|navbar|nav|breadcrumb}}">{L}</div><div id="{{wrapper|container|page|layout}}">
    <div class="{{content|post|entry-content|article-body|post-content|story|main-text}}" data-main><h1>{T}</h1>{P}</div>
    <div class="{{sidebar|side|widget|rail|widgets}}"><h3>{W}</h3>{L}<p>{N}</p></div></div><div id="{{footer|bottom|copyright|site-info}}">{N}</div>""",
    """<div class="{{cookie notice|cookie-banner|consent|notice|alert|privacy-notice|gdpr}}"><p>{N}</p><a href="#">{W}</a></div><div class="{{topbar|header}}">{L}</div>
    <div class="{{main|page|wrap}}"><div class="{{text|body|content|article|story}}" data-main>{P}{P}</div><div class="{{comments|comment-list|replies|disqus}}"><p>{N}</p><p>{N}</p><p>{S}</p></div></div>
    <div class="{{legal|footer}}"><p>{N}</p></div>""",
    # A form for letters of news or comments beside the text.
    """<nav>{L}</nav><main data-main><h1>{T}</h1>{P}<form data-rest class="{{subscribe|signup|search|newsletter}}"><p>{N}</p><label>{W}</label><input></form>{P}</main><form><label>{S}</label></form><footer>{L}</footer>""",
    # A wide main element with the article in it.
    """<header><h1>{W}</h1><p>{S}</p></header><main><div class="{{ad|advertisement|sponsor}}"><p>{N}</p></div><article data-main><header><h1>{T}</h1></header><section>{P}</section><section><h2>{W}</h2>{P}</section>
    <table><tr><th>{W}</th><td>{S}</td></tr><tr><th>{W}</th><td>{W}</td></tr></table></article><div class="{{recommended|related|popular|trending}}">{L}</div></main><aside><p>{N}</p><p>{N}</p></aside><footer>{N}</footer>""",
    # Old pages without any telling names.
    """<table><tr><td>{L}</td><td data-main><h1>{T}</h1>{P}{P}</td></tr></table><p><a href="/">{W}</a> <a href="/">{W}</a></p>""",
    """<div>{L}</div><div data-main><h1>{T}</h1>{P}{P}</div><div>{L}</div>""",
    # Nothing but text.
    """<div data-main><h1>{T}</h1>{P}</div>""",
    """<article data-main><p>{N}</p><blockquote><p>{N}</p></blockquote><pre>{S}</pre><figure><figcaption>{S}</figcaption></figure>{P}</article>""",
    # Pages without an article.
    """<header>{W}</header><nav>{L}</nav><div class="{{login|search|contact}}"><form><label>{W}</label><p>{S}</p></form></div><footer>{S}</footer>""",
    """<nav>{L}</nav><div class="{{popup|modal|overlay|notice}}"><p>{N}</p></div><div class="{{ad|ads}}">{S}</div><ul class="{{tags|categories|pagination|pager}}">{L}</ul><footer>{N}</footer>""",
]

_SLOT = re.compile(r"\{\{(.*?)\}\}|\{([A-Z])\}")


def labelled_pages(copies: int = 12, seed: int = 5) -> list[str]:
    """``copies`` pages of every layout, each with names and text of its own."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(1, 9))) for _ in range(draw.randint(least, most)))

    def sentences(most: int) -> str:
        return " ".join(words(1, 20).capitalize() + draw.choice([".", ".", ".", "", " |"]) for _ in range(draw.randint(1, most)))

    def filled(slot: re.Match) -> str:
        choices, kind = slot.groups()
        if choices:
            return draw.choice(choices.split("|"))
        if kind == "L":
            return "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(draw.randint(2, 9)))
        if kind == "P":
            return "".join(f"<p>{sentences(draw.choice([1, 4, 12]))}</p>" for _ in range(draw.randint(1, 6)))
        return {"T": words(2, 12), "W": words(1, 4), "S": words(3, 15) + ".", "N": sentences(5)}[kind]

    return [f"<html><body>{_SLOT.sub(filled, layout)}</body></html>" for layout in LAYOUTS for _ in range(copies)]
