"""Labelled pages to train the main-text model on: common layouts filled with invented words.

In a layout, ``main`` marks an element whose text is the article and ``not`` marks one inside it that is
none of it. ``{p}`` is a paragraph of text, ``{s}`` a short phrase and ``{a}`` a link.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    """<body><nav><ul><li>{a}</li><li>{a}</li><li>{a}</li><li>{a}</li></ul></nav><div class="ad">{p}</div>
    <article main><h1>{s}</h1><p>{p}</p><p>{s}.</p><p>{p}</p><p>{p}</p></article><footer>&copy; {s}</footer></body>""",
    """<body><header class="site-header"><div class="logo">{s}</div><nav class="menu">{a}{a}{a}</nav></header>
    <main><article class="post" main><h1 class="title">{s}</h1><p>{p}</p><h2>{s}</h2><p>{p}</p><ul><li>{s}</li><li>{p}</li></ul>
    <div class="ads" not>{p}</div><p>{p}</p><blockquote><p>{p}</p></blockquote></article>
    <section class="comments" id="comments"><h3>{s}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{p}</p></div></section></main>
    <aside class="sidebar"><h3>{s}</h3><ul><li>{a}</li><li>{a}</li></ul><p>{p}</p></aside><footer class="footer"><p>{p}</p>{a}{a}</footer></body>""",
    """<body><div id="cookie-notice" class="cookie consent"><p>{p}</p><button>{s}</button></div><div id="header">{s}{a}{a}</div>
    <div id="wrapper"><div id="content" class="content" main><h1>{s}</h1><p>{p}</p><p>{s}.</p><table><tr><td>{s}</td><td>{s}</td></tr></table><p>{p}</p></div>
    <div id="sidebar"><div class="widget">{p}</div><div class="widget related">{a}{a}</div></div></div><div id="footer"><p>{p}</p></div></body>""",
    """<body><div class="navbar nav"><ul><li>{a}</li><li>{a}</li><li>{a}</li></ul></div><div class="banner notice" role="alert"><p>{p}</p></div>
    <div class="container"><div class="entry main" main><h2>{s}</h2><p>{p}</p><p>{p}</p><form class="newsletter subscribe" not><label>{s}</label><p>{p}</p></form><p>{s}</p><pre>{p}</pre></div>
    <div class="share social">{a}{a}{a}</div><div class="advert sponsor promo"><p>{p}</p></div></div>
    <div class="discussion comments"><ol><li><p>{p}</p></li><li><p>{s}.</p></li></ol></div><div class="copyright legal"><p>{s}</p></div></body>""",
    """<body><header><h2>{s}</h2><p>{p}</p></header><nav>{a}{a}{a}</nav><article main><h1>{s}</h1><section><h2>{s}</h2><p>{p}</p><p>{s}.</p></section>
    <section><p>{p}</p><aside not><p>{p}</p></aside><figure><figcaption>{s}</figcaption></figure><p>{p}</p></section></article>
    <aside><p>{p}</p><p>{p}</p></aside><form><p>{p}</p></form><footer><p>{p}</p><p>{s}</p></footer></body>""",
    """<body><table><tr><td class="menu">{a}{a}{a}{a}</td><td class="story text" main><h1>{s}</h1><p>{p}</p><p>{p}</p><p>{s}</p></td></tr></table><p class="footer">{s}{a}</p></body>""",
    """<body><div><a>{s}</a>{a}{a}{a}</div><div main><h1>{s}</h1><p>{p}</p><p>{p}</p><p>{s}.</p><p>{p}</p></div><div>{a}{a}</div><div class="popup modal"><p>{p}</p></div></body>""",
    """<body><main class="page" main><h1>{s}</h1><p>{p}</p><div class="ad" not><p>{s}</p></div><p>{p}</p><nav class="breadcrumb" not>{a}{a}</nav><dl><dt>{s}</dt><dd>{p}</dd></dl>
    <div class="responses reviews comments" not><article><p>{p}</p></article><article><p>{p}</p></article></div></main><div class="related recommended">{a}{a}<p>{s}</p></div><footer>{p}</footer></body>""",
]


def _words(rng: random.Random, least: int, most: int) -> str:
    word = lambda: "".join(rng.choices(["an", "ke", "lo", "mi", "ra", "so", "tu", "ver", "el", "st"], k=rng.randint(1, 4)))
    return " ".join(word() + rng.choices([",", ""], [1, 9])[0] for _ in range(rng.randint(least, most))).rstrip(",")


def labelled_pages(copies: int = 12, seed: int = 1) -> list[str]:
    """``copies`` fillings of each layout. In every other one classes and ids are left out at random, so
    that the model learns to go by structure and text as well. Paragraphs occur up to six times or not at all."""
    rng, pages = random.Random(seed), []
    fill = {"p": lambda: _words(rng, 6, 90).capitalize() + ".", "s": lambda: _words(rng, 1, 7).capitalize(), "a": lambda: f'<a href="/x">{_words(rng, 1, 3)}</a> '}
    for copy in range(copies):
        for layout in LAYOUTS:
            if copy % 2 and ("<article" in layout or "<main" in layout):
                layout = re.sub(r' (class|id)="(?!comment|ad|cookie|notice|banner|popup|responses|discussion)[^"]*"', lambda m: m[0] if rng.random() < 0.5 else "", layout)
            layout = re.sub(r"<p>\{p\}</p>", lambda m: m[0] * rng.choice([0, 1, 1, 1, 2, 6]), layout)
            pages.append(re.sub(r"\{(\w)\}", lambda m: fill[m[1]](), layout))
    return pages
