"""Generated web pages whose main text is known, for training an extractor."""

from __future__ import annotations

import html

import numpy as np

#: Attribute that says whether an element and what is in it belong to the main text.
MARK = "data-main"
#: Texts to fill pages with where no others are at hand, each a list of paragraphs.
PARAGRAPHS = [
    [
        "The river rises in the hills north of the town and runs for some forty miles before it meets the sea.",
        "In spring, when the snow melts, it floods the meadows on both banks. Farmers have long built their barns on "
        "higher ground, and the old road follows the edge of the valley, well above the water.",
        "A stone bridge was finished in the last century. It has three arches, of which the middle one is the widest.",
    ],
    [
        "Bread needs only flour, water, salt and time. Most loaves that fail were hurried, not badly mixed.",
        "Leave the dough in a cool place overnight. By morning it should have doubled, and its surface should be full of "
        "small bubbles. Fold it a few times, shape it, and let it rest again while the oven gets hot. A heavy pot with a lid "
        "keeps the steam in, which gives a thin and crisp crust.",
        "Wait until the loaf is cold before you cut it.",
    ],
    [
        "The committee met on Tuesday to discuss the new timetable, which had drawn many complaints.",
        "Trains will run every twenty minutes on weekdays, the chair said, but the last one will leave earlier than before.",
        "Several members asked for a later service on Saturdays. A decision is expected next month.",
        "Until then, tickets that were bought in advance stay valid on all lines.",
    ],
    [
        "Most birds that spend the summer here leave in September. They travel at night, find their way by the stars, and "
        "rest during the day in reeds and hedges. Some of them cross the desert without a stop, a flight of two days.",
        "Those that stay live on seeds and berries, and gather in large flocks when it gets cold.",
    ],
]


def labelled_page(texts: list[list[str]], rng: np.random.Generator) -> str:
    """A page in a random layout: an article and, around and inside it, the usual menus,
    headers, footers, sidebars, adverts, notices, forms and reader comments. ``texts`` are
    lists of paragraphs to fill it with."""
    pick = lambda *options: options[rng.integers(len(options))]
    chance = lambda p: rng.random() < p
    other = lambda: html.escape(str(pick(*pick(*texts))))
    words = lambda low, high: " ".join(other().split()[: rng.integers(low, high)])
    links = lambda n: "".join(f'<li><a href="/{i}">{words(1, 4)}</a></li>' for i in range(n))

    def part(options: list[str], body: str) -> str:
        """``body`` in one of several elements, given as a tag and its attributes."""
        option = str(pick(*options))
        return f'<{option} {MARK}="0">{body}</{option.split()[0]}>'

    menu = lambda: part(
        ["nav", 'div class="menu"', 'div id="navigation"', 'ul class="breadcrumbs"', 'div class="nav-bar"', "nav"],
        f"<ul>{links(rng.integers(3, 12))}</ul>",
    )
    advert = lambda: part(
        ['div class="ad"', 'aside class="promo"', 'div class="sponsored-box"', 'div id="ads-top"', 'div class="ad"'],
        words(3, 40) if chance(0.7) else f'<a href="#">{words(3, 12)}</a>',
    )
    notice = lambda: part(
        ['div class="cookie-notice"', 'div id="consent"', 'section class="newsletter"', 'div role="alert" class="popup"'],
        f"<p>{words(8, 40)}</p>" + ("<button>OK</button>" if chance(0.5) else ""),
    )
    form = lambda: part(["form", 'form class="subscribe"', 'form id="search"'], f"<label>{words(2, 9)}</label><input type=text>")
    sidebar = lambda: part(
        ["aside", 'div class="sidebar"', 'div id="related"', 'div class="widget"'],
        f"<h3>{words(1, 5)}</h3><ul>{links(rng.integers(2, 9))}</ul>" + (f"<p>{words(5, 40)}</p>" if chance(0.5) else ""),
    )
    comments = lambda: part(
        ['section id="comments"', 'div class="comments"', 'ol class="comment-list"', 'div id="disqus-replies"'],
        "".join(f'<div class="comment"><b>{words(1, 3)}</b><p>{words(4, 90)}</p></div>' for _ in range(rng.integers(1, 7))),
    )
    header = lambda: part(["header", 'div id="header"', 'div class="masthead"'], f"<a href=/>{words(1, 5)}</a> {words(0, 9)}" + (menu() if chance(0.5) else ""))
    footer = lambda: part(
        ["footer", 'div id="footer"', 'div class="copyright"', "footer"],
        f"&copy; www.example.com &middot; {words(2, 30)}" if chance(0.6) else f"<p>{words(2, 30)}</p><ul>{links(rng.integers(2, 6))}</ul>",
    )

    paragraphs = [html.escape(t) for t in pick(*texts)]
    if chance(0.5):
        paragraphs = paragraphs[: rng.integers(0, 6)]
    body = []
    for text in paragraphs:
        if chance(0.05):
            body.append(f"<h2>{words(2, 9)}</h2>")
        if chance(0.06):
            body.append(pick(advert, sidebar, form, notice)())
        if chance(0.05):
            short = " ".join(text.split()[:20])
            body.append(f"<ul><li>{short}</li><li>{words(2, 20)}</li></ul>")
        else:
            body.append(str(pick("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<blockquote>{}</blockquote>")).format(text))
    title = f"<h1>{words(3, 12)}</h1>"
    article = str(
        pick("article", "article", "main", 'div class="content"', 'div class="post-body"', 'div id="story"', 'section class="entry"', "div")
    )
    main = f'<{article} {MARK}="1">{title}{"".join(body)}</{article.split()[0]}>'
    before = "".join(f() for f, p in ((header, 0.5), (menu, 0.7), (notice, 0.3), (advert, 0.6), (sidebar, 0.2), (form, 0.2)) if chance(p))
    after = "".join(f() for f, p in ((advert, 0.3), (comments, 0.4), (sidebar, 0.4), (form, 0.2), (notice, 0.1), (footer, 0.9)) if chance(p))
    page = before + main + after
    if chance(0.3):
        page = f'<div class="{pick("wrapper", "page", "container")}">{page}</div>'
    return f"<html><head><title>{words(2, 9)}</title></head><body>{page}</body></html>"
