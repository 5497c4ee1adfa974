"""Labelled pages for training: common page layouts, filled with made-up words.

``MAIN`` and the lists after it hold the parts that pages are put together
from.  ``~`` stands for a few words, ``%`` for a sentence and ``#`` for a paragraph.
"""

from __future__ import annotations

import random

#: Ways to hold an article, and what an article consists of.
HOLDERS = ["<article>@</article>", "<main><article class='post'>@</article></main>", "<main>@</main>",
           "<div id='content'>@</div>", "<div class='article-body'>@</div>", "<div class='entry-content'>@</div>",
           "<div class='wrap'><div class='story text'>@</div></div>", "<article><div>@</div></article>", "<div><div>@</div></div>"]
MAIN = ["<h1>~</h1>", "<h2>~</h2>", "<h3>%</h3>", "<p>#</p>", "<p>#", "<p>#</p>", "<p>%</p>", "<p>~</p>", "<p><b>#<br>", "<div>#</div>",
        "<ul><li>%</li><li>%</li><li>~</li></ul>", "<ol><li>#</li><li>%</li></ol>", "<blockquote><p>#</p></blockquote>",
        "<blockquote>%</blockquote>", "<pre>~ ~</pre>", "<table><tr><th>~</th><th>~</th></tr><tr><td>~</td><td>%</td></tr></table>",
        "<figure><figcaption>%</figcaption></figure>", "<p>% <a href='#'>~</a> %</p>", "<p><a href='#'>~</a></p>",
        "<section><h2>~</h2><p>#</p></section>", "<dl><dt>~</dt><dd>%</dd></dl>"]
#: What surrounds an article: before it, beside or after it, and inside of it.
BEFORE = ["<nav><ul><li><a href='#'>~</a></li><li><a href='#'>~</a></li><li><a href='#'>~</a></li></ul></nav>",
          "<header><h1><a href='#'>~</a></h1><p>%</p></header>", "<header><div class='logo'>~</div></header>",
          "<div class='menu'><a href='#'>~</a> <a href='#'>~</a></div>", "<div id='nav'><ul><li><a href='#'>~</a></li></ul></div>",
          "<div class='navbar navigation'><a href='#'>~</a></div>", "<div class='header'><p>%</p></div>",
          "<div class='breadcrumb breadcrumbs'><a href='#'>~</a> ~</div>", "<div class='topbar masthead banner'>%</div>",
          "<div role='banner'>%</div>", "<div role='navigation'><a href='#'>~</a></div>"]
ANYWHERE = ["<div class='ad'>#</div>", "<div class='ad'>%</div>", "<div class='ads advert'>%</div>",
            "<div class='advertisement'><p>#</p></div>", "<div class='sponsored promo promotion'><p>%</p></div>",
            "<aside><h3>~</h3><p>#</p></aside>", "<aside><p>%</p></aside>", "<aside><ul><li><a href='#'>%</a></li></ul></aside>",
            "<div class='sidebar'><h3>~</h3><p>#</p></div>", "<div id='sidebar' class='widget'><p>%</p></div>",
            "<div class='cookie cookies consent notice'><p>#</p><button>~</button></div>", "<div class='notice'>%</div>",
            "<div class='alert warning popup modal overlay'><p>%</p></div>", "<div role='alert'>%</div>", "<dialog><p>%</p></dialog>",
            "<form><label>~</label><input><select><option>~<option>~</select><button>~</button></form>", "<form><p>#</p></form>",
            "<div class='newsletter subscribe signup'><p>%</p></div>", "<div class='share social sharing'><a href='#'>~</a></div>",
            "<div class='related recommended more'><h3>~</h3><ul><li><a href='#'>%</a></li></ul></div>", "<button>~</button>",
            "<div role='complementary'><p>#</p></div>", "<div class='privacy gdpr disclaimer'>#</div>", "<div class='login search'>~</div>"]
AFTER = ["<footer>&copy; ~ &middot; %</footer>", "<footer><p>#</p></footer>", "<footer>%</footer>", "<div class='footer'><p>%</p></div>",
         "<div id='footer'>&copy; ~</div>", "<div role='contentinfo'>%</div>", "<div class='copyright legal'>~</div>",
         "<section class='comments'><h2>~</h2><div class='comment'><p>#</p></div><div class='comment'><p>%</p></div></section>",
         "<div id='comments'><ol class='commentlist'><li><p>#</p></li><li><p>%</p></li></ol></div>",
         "<div class='comment reply'><b>~</b><p>#</p></div>", "<ul class='discussion replies responses'><li>#</li></ul>",
         "<article class='comment'><p>#</p><p>%</p></article>", "<div class='reviews feedback disqus'><p>#</p></div>",
         "<div class='tags pagination pager'><a href='#'>~</a></div>"]


def _fill(part: str, draw: random.Random) -> str:
    def words(n: int) -> str:
        made = ["".join(draw.choices("aeinorstulmdc", k=draw.randint(1, 9))) for _ in range(n)]
        return " ".join(made).capitalize()

    sizes = {"~": (1, 5), "%": (6, 18), "#": (20, 90)}
    ends = {"~": ["", "", "."], "%": [".", ".", "?", "!", ""], "#": ["."]}
    return "".join(words(draw.randint(*sizes[c])) + draw.choice(ends[c]) if c in sizes else c
                   for c in part.replace("'#'", "'/'"))


def labelled_pages(n: int = 600, seed: int = 7) -> list[str]:
    """Pages whose ``data-label`` attributes tell the article (``main``) from the rest (``other``)."""
    draw = random.Random(seed)
    other = lambda parts, most: [f"<div data-label='other'>{p}</div>" for p in draw.choices(parts, k=draw.randint(0, most))]
    pages = []
    for _ in range(n):
        parts = [f"<div data-label='main'>{p}</div>" for p in draw.choices(MAIN, k=draw.choice([0, 1, 2, 3, 5, 8, 12]))]
        for extra in other(ANYWHERE + AFTER[7:], 2) * (draw.random() < 0.4):
            parts.insert(draw.randint(0, len(parts)), extra)
        around = other(BEFORE + ANYWHERE, 4), other(ANYWHERE + AFTER, 4)
        page = "".join([*around[0], draw.choice(HOLDERS).replace("@", "".join(parts)), *around[1]])
        pages.append(_fill(f"<html><body>{page}</body></html>", draw))
    return pages
