"""Hand-written synthetic HTML pages with layouts held out from the labeller's training data."""

from collections.abc import Iterator
from itertools import product

TITLE = "River otters return to the valley"
FIRST_PARAGRAPH = "After forty years of absence, otters have been seen again along the upper river, wardens reported on Monday."
SECOND_PARAGRAPH = "Cleaner water and a ban on trapping are thought to explain the recovery, though the numbers remain small."
THIRD_PARAGRAPH = "A survey of the banks is planned for the spring."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"

MENU_HTML = '<ul><li><a href="/">Front page</a><li><a href="/sport">Sport</a><li><a href="/weather">Weather</a></ul>'
READER_COMMENT = "I walked there every day as a child and never saw a single one, so this is wonderful to hear."
SITE_DESCRIPTION = "The Valley Courier has covered the towns along the river since 1921 and is owned by its readers."

PAGES = {
    "semantic": (
        f"<header><h1>Valley Courier</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f'<section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article>'
        "<article><p>Lovely.</p></article>"
        f"</section></main><aside><h3>About</h3><p>{SITE_DESCRIPTION}</p></aside><footer><p>{SITE_DESCRIPTION}</p></footer>",
        ARTICLE_TEXT,
    ),
    "named divs": (
        '<div id="cookieBar">We store cookies on your device.</div>'
        f'<div class="topNav">{MENU_HTML}</div><div class="wrapper">'
        f'<div class="left-sidebar"><p>{SITE_DESCRIPTION}</p></div><div class="post-content">{ARTICLE_HTML}</div>'
        f'<div class="comments"><div class="comment"><p>{READER_COMMENT}</p></div></div></div><div id="footer">{SITE_DESCRIPTION}</div>',
        ARTICLE_TEXT,
    ),
    "nameless divs": (
        f'<div class="x1">{MENU_HTML}</div><div class="x2">{ARTICLE_HTML}</div>'
        '<div class="x3">Copyright 2021 Valley Courier</div>',
        ARTICLE_TEXT,
    ),
    "table": (
        f"<table><tr><td>{MENU_HTML}</td><td>{ARTICLE_HTML}</td></tr></table><div>&copy; 1999. All rights reserved.</div>",
        ARTICLE_TEXT,
    ),
    "interrupted": (
        f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">Walking boots at half price this week only</div>'
        f"<p>{SECOND_PARAGRAPH}</p><aside>{MENU_HTML}</aside><p>{THIRD_PARAGRAPH}</p><form><label>Get the daily digest</label><input>"
        "<button>Go</button></form></article>",
        ARTICLE_TEXT,
    ),
    "lists and quotes": (
        f"<nav>{MENU_HTML}</nav><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>What they eat</h2><ul><li>Eels<li>Trout</ul>"
        f"<blockquote>{READER_COMMENT}</blockquote><p>Yes.</p></article><footer>Valley Courier</footer>",
        f"{TITLE} {FIRST_PARAGRAPH} What they eat Eels Trout {READER_COMMENT} Yes.",
    ),
    "broken": (
        f'<title>{SITE_DESCRIPTION}</title><script>let end = "</p>";</script><nav>{MENU_HTML}</nav><article><h1>{TITLE}</h1>'
        f"<p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i><!-- <p>draft</p> --><p hidden>{SITE_DESCRIPTION}<p>{THIRD_PARAGRAPH}",
        ARTICLE_TEXT,
    ),
    "fragment": (
        "<p>Fish &amp; chips\n cost &pound;5&nbsp;at the caf&#233; by the <b>b</b>ridge.</p>",
        "Fish & chips cost £5 at the café by the bridge.",
    ),
    "no article": (f"<nav>{MENU_HTML}</nav><footer>{SITE_DESCRIPTION}</footer>", ""),
}


def generate_unmarked_comment_pages() -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) for articles whose comments have no identifying tag, class or boilerplate phrase."""
    articles = [
        (f"<div>{ARTICLE_HTML}</div>", ARTICLE_TEXT),
        (f"<article>{ARTICLE_HTML}</article>", ARTICLE_TEXT),
        (
            f"<div><h1>{TITLE}</h1><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div><h2>{TITLE}</h2><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>",
            f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
        (
            f"<div><h1>{TITLE}</h1><p>{THIRD_PARAGRAPH}</p></div>",
            f"{TITLE} {THIRD_PARAGRAPH}",
        ),
    ]
    comments = [
        f"<p>{READER_COMMENT}</p>",
        f"<div>{READER_COMMENT}</div>",
        f"<div><p>{READER_COMMENT}</p></div>",
        f"<div><b>Robin</b><p>{READER_COMMENT}</p></div>",
        f"<div><div>Robin</div><div><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></div>",
    ]
    templates = [
        "{}",
        f"<div>{MENU_HTML}</div>{{}}<div>{SITE_DESCRIPTION}</div>",
        f"<div><div>{MENU_HTML}</div><div>{{}}</div></div>",
    ]
    for (article, text), comment, count, template in product(
        articles, comments, (1, 3, 12), templates
    ):
        yield template.format(f"{article}<div>{comment * count}</div>"), text
