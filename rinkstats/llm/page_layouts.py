"""Labelled pages that train the main-text model.

Each layout is a page whose elements with a ``data-main`` attribute hold the main
text. ``{S}``, ``{M}`` and ``{L}`` stand for a short, a medium and a long run of
words, ``{A}`` for a link. The pages and words are made up. Two thirds of the
filled pages have ``div`` in place of semantic elements, so that the model learns from
class names and text as well.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    # A news page in semantic elements.
    """<html><head><title>{S}</title></head><body><header><a href="/">{S}</a><p>{S}</p></header>
    <nav><ul><li>{A}</li><li>{A}</li><li>{A}</li></ul></nav>
    <main><article data-main><h1>{S}</h1><p>{L}</p><p>{S}</p><p>{L} {A} {M}</p><h2>{S}</h2><p>{M}</p><ul><li>{M}</li><li>{S}</li></ul></article></main>
    <aside><h3>{S}</h3><p>{M}</p><ul><li>{A}</li><li>{A}</li></ul></aside><footer><p>&copy; {S}</p>{M}</footer></body></html>""",
    # A plain article between a menu, an advert and a footer.
    """<html><body><nav><ul><li><a href="/x">{S}</a></li><li>{A}</li><li>{A}</li><li>{A}</li></ul></nav>
    <div class="ad">{M}</div><article data-main><h1>{S}</h1><p><b>{L}<br><p>{L}</p><p>{S}</p><p>{M}</p></article>
    <footer>&copy; {S} &middot; {M}</footer></body></html>""",
    # A blog built of div elements, with reader comments.
    """<html><body><div id="header"><div class="logo">{S}</div><div class="menu">{A} {A} {A}</div></div>
    <div id="content"><div class="post"><div class="entry-content" data-main><h1>{S}</h1><p>{L}</p><p>{M}</p><blockquote>{M}</blockquote><p>{L}</p></div>
    <div class="share">{A} {A}</div></div><div id="comments"><h3>{S}</h3><div class="comment"><p>{M}</p></div><div class="comment"><p>{L}</p></div></div></div>
    <div id="sidebar"><p>{M}</p>{A}{A}</div><div id="footer">{S} {A}</div></body></html>""",
    # Comments, a notice and a form inside the article element.
    """<html><body><div class="cookie-notice"><p>{M}</p><button>{S}</button></div><header><h2>{S}</h2></header>
    <article><header data-main><h1>{S}</h1></header><div data-main><p>{M}</p><p>{L}</p><pre>{M}</pre><p>{S}</p></div>
    <div class="advert">{M}</div><div data-main><p>{L}</p></div><form><label>{S}</label><p>{S}</p></form>
    <section class="comments"><p>{L}</p><p>{S}</p></section></article><footer>{M}</footer></body></html>""",
    # Paragraphs without end tags in the body itself.
    """<html><body><div class="banner">{S}</div><ul class="nav"><li>{A}<li>{A}<li>{A}</ul>
    <div data-main><h1>{S}</h1><p>{L}<p>{M}<p>{L}<p>{S}</div><div class="related"><h4>{S}</h4>{A}{A}{A}</div>
    <div class="newsletter"><p>{M}</p></div><div class="footer"><p>{S}</p><p>{M}</p></div></body></html>""",
    # A main element with a table and a promotion.
    """<html><body><div role="navigation">{A}{A}{A}{A}</div><main><div class="breadcrumbs">{A} {A}</div>
    <div class="article-body" data-main><h1>{S}</h1><p>{M}</p><table><tr><td>{S}</td><td>{S}</td></tr></table><p>{L}</p></div>
    <div class="promo">{M}</div><div class="reader-comments"><p>{M}</p><p>{L}</p></div></main>
    <aside class="sidebar"><p>{L}</p></aside><footer><ul><li>{A}</li><li>{A}</li></ul></footer></body></html>""",
    # A page laid out with tables, its copyright line in the last row.
    """<html><body><table width="100%"><tr><td colspan="2"><b>{S}</b></td></tr><tr><td width="150">{A}<br>{A}<br>{A}</td>
    <td data-main><h1>{S}</h1><p>{L}</p><p>{M}</p><p>{L}</p></td></tr><tr><td colspan="2">Copyright {S}</td></tr></table></body></html>""",
    # Nested tables without headings or classes, with an advert column.
    """<html><body><center><table><tr><td>{A} | {A} | {A}</td></tr></table><table><tr><td data-main><font size="4">{S}</font><p>{L}<p>{L}<p>{M}</td>
    <td><table><tr><td>{S}</td></tr><tr><td>{A}</td></tr><tr><td>{A}</td></tr></table></td></tr></table>
    <table><tr><td>&copy; {S}</td><td>{A}</td></tr></table></center></body></html>""",
    # An encyclopedia entry with a table of contents and categories.
    """<html><body><div id="head"><a href="/">{S}</a><div id="search"><form>{S}</form></div></div><div id="toc"><h2>{S}</h2><ul><li>{A}</li><li>{A}</li></ul></div>
    <div id="bodyContent" data-main><h1>{S}</h1><p>{L}</p><h2>{S}</h2><p>{L}</p><ul><li>{M}</li><li>{M}</li></ul><h2>{S}</h2><p>{M}</p></div>
    <div id="catlinks">{A} {A}</div><div id="foot"><ul><li>{M}</li><li>{A}</li><li>Copyright {S}</li></ul></div></body></html>""",
    # A page of sections, with a notice above and a subscription box below.
    """<html><body><section class="alert"><p>{M}</p></section><section class="top"><h2>{S}</h2>{A} {A}</section>
    <section class="story" data-main><h1>{S}</h1><p>{M}</p><p>{L}</p><figure><figcaption>{S}</figcaption></figure><p>{L}</p></section>
    <section class="subscribe"><h3>{S}</h3><p>{M}</p></section><section class="discussion"><h3>{S}</h3><p>{M}</p><p>{M}</p></section>
    <section class="bottom"><p>&copy; {S}</p>{A} {A}</section></body></html>""",
    # A bare page: text in the body between two lists of links.
    """<html><body><ul><li>{A}</li><li>{A}</li><li>{A}</li></ul><div data-main><h1>{S}</h1><p>{M}</p><p>{L}</p><p>{L}</p><p>{S}</p></div>
    <ul><li>{A}</li><li>{A}</li></ul><p>Copyright {S}</p></body></html>""",
    # Divisions with class names that say nothing.
    """<html><body><div class="a"><div class="b">{S}</div><div class="c">{A}</div><div class="c">{A}</div></div><div class="d"><div class="e" data-main>
    <h1>{S}</h1><div>{L}</div><div>{M}</div><div>{L}</div></div><div class="f"><div>{A}</div><div>{A}</div></div></div><div class="g">&copy; {S}</div></body></html>""",
]
WORDS = "the of and lake was river in that town is with old for game from winter it season a by team".split()
SEMANTIC = re.compile(r"(</?)(?:article|section|main|aside|header|footer|nav)\b")


def labelled_pages(copies: int = 12, seed: int = 5, plain: bool = True) -> list[str]:
    """Every layout filled with words ``copies`` times; with ``plain``, two thirds lack semantic elements."""
    chance = random.Random(seed)

    def words(low: int, high: int) -> str:
        found = " ".join(chance.choice(WORDS) for _ in range(chance.randint(low, high)))
        return found.capitalize() + chance.choice([".", ".", ""])

    def fill(match: re.Match) -> str:
        return {"S": lambda: words(1, 6), "M": lambda: words(5, 30), "L": lambda: words(30, 120),
                "A": lambda: f'<a href="/p">{words(1, 3)}</a>'}[match[1]]()

    pages = [re.sub(r"\{([SMLA])\}", fill, layout) for _ in range(copies) for layout in LAYOUTS]
    return [SEMANTIC.sub(r"\1div", page) if plain and i // len(LAYOUTS) % 3 else page for i, page in enumerate(pages)]
