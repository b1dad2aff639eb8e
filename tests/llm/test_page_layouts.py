"""Main text of pages in common layouts. All pages are made up for the test."""

import time

import pytest

from transitloom.llm import extraction
from transitloom.llm.blocks import blocks_of

TITLE = "Night trains return to the northern line"
TEXT = [
    "After years without them, travellers can once more sleep their way to the coast.",
    "The first train left the capital on Friday evening with every berth taken, and it arrived eleven minutes early.",
    "Operators say that bookings for the summer are well ahead of what they had hoped for.",
    "A second pair of trains will follow in autumn if the carriages are ready by then.",
]
PARAGRAPHS = "".join(f"<p>{t}</p>" for t in TEXT)
ARTICLE = " ".join([TITLE, *TEXT])
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li><li><a href=/c>Contact</a></li></ul>"

PAGES = {
    "blog": f"""<html><head><title>x</title></head><body class="post-template single single-post postid-12 wp-custom"><div id="page" class="hfeed site">
        <header id="masthead" class="site-header"><p class="site-title"><a href=/>My travels</a></p></header><nav class="main-navigation">{MENU}</nav>
        <article id="post-12" class="post type-post hentry category-news"><h1 class="entry-title">{TITLE}</h1><div class="entry-content">{PARAGRAPHS}</div></article>
        <div id="comments" class="comments-area"><h2>Two replies</h2><ol class="comment-list"><li>I took it last week and slept very well.</li><li>Me too!</li></ol></div>
        <aside id="secondary" class="widget-area"><h3>Archives</h3>{MENU}</aside><footer class="site-footer">Proudly powered by nothing</footer></div></body></html>""",
    "news": f"""<body><div class="cookie-banner"><p>We use cookies to improve this site.</p><button>Accept</button></div><header>{MENU}</header>
        <main><article class="css-1x2y3z"><h1>{TITLE}</h1>{PARAGRAPHS}</article></main><section class="related"><h2>More stories</h2>{MENU}</section>
        <footer><p>Copyright, all rights reserved.</p></footer></body>""",
    "adverts inside": f"""<body><nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{TEXT[0]}</p><div class="advert">Buy new shoes today, half price.</div><p>{TEXT[1]}</p>
        <aside>Read also: ten places to see</aside><p>{TEXT[2]}</p><p>{TEXT[3]}</p></article><footer>Imprint</footer></body>""",
    "table": f"""<body><table width=100%><tr><td class=menu>{MENU}</td><td class=content><h1>{TITLE}</h1>{PARAGRAPHS}</td></tr>
        <tr><td colspan=2 class=footer>Last changed in May</td></tr></table></body>""",
    "unnamed": f"""<body><div class="x1 yz"><ul class="q7">{MENU}</ul></div><div class="k9"><h1 class="t">{TITLE}</h1>{PARAGRAPHS}</div>
        <div class="footer-k2"><a href=/i>Imprint</a></div></body>""",
    "plain": f"<body><h1>{TITLE}</h1>{PARAGRAPHS}</body>",
    "shop": f"""<body><div class="navbar">{MENU}</div><div class="product"><div class="description"><h1>{TITLE}</h1>{PARAGRAPHS}</div></div>
        <form action=/buy><label>How many</label><button>Add to basket</button></form><div class="reviews"><p>Five stars, would read again and again.</p></div><div class=footer>Terms</div></body>""",
    "forum": f"""<body><div class="breadcrumb"><a href=/>Board</a></div><div class="message"><div class="body"><h1>{TITLE}</h1>{PARAGRAPHS}</div></div>
        <div class="replies"><p>Thanks for sharing this with us, I had no idea at all.</p><p>So did I.</p></div><div class="footer">Powered by a board</div></body>""",
    "manual": f"""<body><div class="container"><div class="sidebar toc">{MENU}</div><main class="content"><h1>{TITLE}</h1>{PARAGRAPHS}<ul><li>Bring a pillow.</li><li>Bring earplugs.</li></ul></main></div>
        <footer>Built with a tool</footer></body>""",
    "newsletter": f"""<body><div class="wrapper"><header class="top-bar"><a href=/>The Daily</a></header><div class="story"><h1>{TITLE}</h1>{PARAGRAPHS}</div>
        <div class="newsletter-signup"><p>Get our best stories by mail every morning.</p><form><label>Mail</label></form></div><footer><ul><li>Help</li></ul></footer></div></body>""",
}


@pytest.fixture(scope="module")
def network():
    return extraction.train([w for t in TEXT for w in t.split()[:6]] + "other words of some pages at hand".split())


@pytest.mark.parametrize("name", PAGES)
def test_page_gives_exactly_its_article(network, name):
    want = ARTICLE + (" Bring a pillow. Bring earplugs." if name == "manual" else "")
    assert extraction.main_texts([PAGES[name]], network) == [want]


def test_unclosed_elements_cost_little():
    start = time.process_time()
    blocks = blocks_of("<body>" + "<div class=menu><b>a</i>" * 100_000, extraction._KNOWN)
    assert len(blocks) == 100_000 and blocks[-1].path == blocks[1].path and time.process_time() - start < 20
