"""Main text of pages. All pages here are made up for the tests."""

from __future__ import annotations

import html
import random

import pytest
from pyspark.sql import functions as F

from spindex.llm import main_text

STORY = ["A first paragraph, long enough to read; it says what happened.", "The second one goes on, and then it ends.", "Short."]
BODY = "".join(f"<p>{p}</p>" for p in STORY)
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About us, and more.</a></li></ul></nav>"
FOOT = "<footer>&copy; 2024 example.org &middot; All rights reserved, of course.</footer>"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Title</title><style>p{{margin:0}}</style><script>var t='</p>';</script></head><body>{body}</body></html>"


@pytest.mark.parametrize("body", [
    f"{MENU}<article>{BODY}</article>{FOOT}",
    f"{MENU}<main><div>{BODY}</div></main><aside>Read this too, it is good, we think.</aside>{FOOT}",
    f"<header>Site name</header>{MENU}<div class='content'>{BODY}</div><div class='sidebar'><p>News, news, and more news, every day.</p></div>",
    f"<div id='cookie-notice'>We use cookies, as all do.</div><article>{BODY}<div class='comments'><p>First! I was here, before all others.</p></div></article>",
    f"<article>{BODY}<form><label>Your name, please:</label><input><button>Send</button></form><div class='ad'>Buy this, now, it is cheap.</div></article>",
    f"<article><!-- <p>not shown, at all.</p> -->{BODY}<script>document.write('<p>x, y.</p>')</script><noscript><p>No script, no fun.</p></noscript></article>",
    f"<ARTICLE>{BODY.replace('</p>', '')}</ARTICLE>{FOOT}",
])
def test_only_the_article_is_kept(body):
    assert main_text.main_blocks(page(body)) == STORY


def test_inline_markup_references_and_white_space():
    body = "<article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n  word&nbsp;and &lt;tag&gt; &#8211; caf&eacute;,<br>next line.</p><ul><li>item one<li>item two</ul><table><tr><td>cell<td>other</table></article>"
    assert main_text.main_blocks(page(body)) == ["A & B", "One bold word and <tag> – café, next line.", "item one", "item two", "cell", "other"]


@pytest.mark.parametrize("body, blocks", [
    (f"<article><header class='entry-header'><h1>Headline</h1></header>{BODY}</article>", ["Headline", *STORY]),
    (f"<article>{BODY}<div class='share-price'><h2>Price</h2><p>The share fell again, by a tenth, and then it rose.</p></div></article>",
     [*STORY, "Price", "The share fell again, by a tenth, and then it rose."]),
    (f"<article>{BODY}<div class='share-tools-v2'><span>Tell</span></div></article>", STORY),
    (f"<article><p title=it's>It is so, isn't it?</p>{BODY}</article>", ["It is so, isn't it?", *STORY]),
    (f"<article class='teaser'><p>Read on, there is more.</p></article><article>{BODY}</article><article class='teaser'><p>And more, of course.</p></article>", STORY),
    (f"<article>{BODY}<a class='share-button' href='/s'>Share <b>this</b></a></article>", STORY),
    (f"<article>{BODY}<section class='commentList'><article class='comment'><p>{'Me too, I say. ' * 50}</p></article></section></article>", STORY),
    (f"<div class='post'><div class='post-header'><h1>Headline</h1></div>{BODY}</div><div class='siteFooter'>Address, and so on.</div>", ["Headline", *STORY]),
])
def test_other_layouts(body, blocks):
    assert main_text.main_blocks(page(body)) == blocks


def test_written_articles_are_read_back():
    """Random articles, escaped and marked up, come back whole from among random furniture."""
    draw = random.Random(5)
    around = [MENU, FOOT, "<aside><p>News, and more news.</p></aside>", "<div id=cookie-notice><p>We use cookies, as all do.</p></div>",
              "<form><p>Your name, please:</p></form>", "<!-- <p>x, y.</p> -->", "<script>if (a < b) c('<p>d</p>')</script>"]
    for _ in range(300):
        blocks = [" ".join(draw.choices(["a", "<b>", "&amp;", "it's", '"so",', "end.", "längere", "words"], k=draw.randint(1, 60))) for _ in range(draw.randint(1, 12))]
        body = ""
        for text in blocks:
            tag = draw.choice(["p", "h2", "div", "blockquote", "pre"])
            body += f"<{tag} title=\"a>b\">{html.escape(text).replace(' ', draw.choice([' ', '\n  ', '<i> </i>']))}</{tag}>" + draw.choice(["", "", *around])
        holder = draw.choice(["article", "main"])
        source = page("".join(draw.choices(around, k=3)) + f"<{holder}>{body}</{holder}>" + "".join(draw.choices(around, k=3)))
        assert main_text.main_blocks(source) == blocks


def test_deep_pages_take_linear_time():
    """Paths are numbered, not copied: an element's cost doesn't grow with its depth."""
    deep = main_text.Page("<div>a, b." * 20_000)
    assert len(deep.blocks) == 20_000 and len(deep.above) == 20_001


def test_odd_pages(spark):
    rows = [None, "", "   ", "<", "plain text only, no markup.", "<p>" * 3000 + "deep, deep text.", page(""), "<article><p>cut off, in the mid", "a < b, and b > c.", "<p title='a>b'>quoted, well.</p>"]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "html string").select(main_text.main_text(F.col("html"))).collect()]
    assert got == ["", "", "", "<", "plain text only, no markup.", "deep, deep text.", "", "cut off, in the mid", "a < b, and b > c.", "quoted, well."]


def test_long_pages_are_whole():
    body = "".join(f"<p>Paragraph {k}, and so on.</p>" for k in range(30_000))
    assert len(main_text.main_blocks(page(f"<article>{body}</article>"))) == 30_000
