"""Generate labelled synthetic pages for an unlabelled crawl by filling random layouts with the crawl's own text.

Articles and boilerplate sample text from the same source, so the classifier cannot learn the crawl's topics and must
rely on structure, class names and stock phrases. A page uses semantic tags, descriptive class names, or neither.
"""

from __future__ import annotations

import html
import random
import re
import string
from collections.abc import Sequence

from gradtrail.llm.html_blocks import LABEL_ATTRIBUTE

# Maps each page part to its semantic tag and commonly used class names.
PAGE_PARTS = {
    "page": (
        "div",
        "page wrapper container site layout row grid inner wrap outer col-md-8 has-sidebar site-content",
    ),
    "main": ("main", "main content primary main-content column center page-content"),
    "article": (
        "article",
        "article post entry story content main text blog-post news-article",
    ),
    "body": (
        "section",
        "entry-content article-body post-body story-text text body copy prose section",
    ),
    "title": ("header", "entry-header article-header post-title headline title"),
    "header": (
        "header",
        "header site-header masthead top topbar banner branding logo head",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumb breadcrumbs pagination pager links toolbar tabs",
    ),
    "notice": (
        "dialog",
        "cookie-notice cookie-banner cookies consent notice alert popup modal gdpr overlay dialog",
    ),
    "advert": (
        "aside",
        "ad ad ads advert advertisement ad-slot sponsor sponsored promo banner adsbygoogle",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget widgets rail secondary complementary",
    ),
    "related": (
        "aside",
        "related related-posts recommended more-stories popular trending teaser tags",
    ),
    "share": (
        "footer",
        "share social sharing share-buttons post-meta entry-footer byline author-bio",
    ),
    "form": (
        "form",
        "newsletter subscribe signup search login form comment-form respond",
    ),
    "comments": (
        "section",
        "comments comment-list comments-area discussion responses replies reader-comments thread",
    ),
    "comment": (
        "article",
        "comment comment-body comment-content comment-text reply user-comment",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
}

QUALIFIERS = "left right top bottom main content text box block bar area inner wrapper container".split()

# Common boilerplate phrases by page part.
PHRASES = {
    "menu": "Home|About us|Contact|News|Blog|Products|Log in|Sign up|Search|Help|Skip to content|Next|Previous",
    "notice": "We use cookies to improve your experience.|This website uses cookies.|Accept all cookies|"
    "By continuing to use this site you agree to our privacy policy.|Please enable JavaScript in your browser.|"
    "Diese Website verwendet Cookies.|Ce site utilise des cookies.|Este sitio utiliza cookies.",
    "advert": "Advertisement|Sponsored|Sponsored content|Buy now and save 50%!|Special offer, click here|"
    "Anzeige|Publicité",
    "related": "Related articles|Related posts|You may also like|Read more|Most popular|Recent posts|Categories|"
    "Archives|Tags",
    "share": "Share this article|Share on Facebook|Tweet|Follow us|Print|Email|Posted by admin",
    "form": "Subscribe to our newsletter|Your email address|Sign up for updates|Leave a reply|Name|Password|Search",
    "comments": "Comments|3 comments|12 Comments|Reader comments|Responses|Join the discussion|"
    "Kommentare|Commentaires|Comentarios",
    "comment": "says:|wrote:|said:|Reply|2 days ago|commented|Anonymous",
    "footer": "© 2024|©|Copyright|All rights reserved.|Privacy policy|Terms of use|Powered by|Contact us|Impressum",
}

# Some frameworks wrap the whole page in one form, with an id like these.
PAGE_FORM_IDS = ("", "form1", "aspnetForm", "mainForm", "page-form")

# Mixed into filler text so that common English words in the stock phrases do not signal boilerplate on their own.
COMMON_WORDS = (
    "the of and to a in is that it for on was with as by at this from or an be are we you your our us they he she not "
    "but all more most also may now up use new about like read here have has had will can one time people days site "
    "article experience content home next help news said policy"
).split()

# Split long runs without whitespace (e.g. Chinese text) into chunks to bound the size of a generated page.
_FILLER_WORD = re.compile(r"\S{1,40}")


def generate_synthetic_pages(
    paragraphs: Sequence[str], num_pages: int, seed: int = 0
) -> list[str]:
    """Generate ``num_pages`` labelled pages with text from ``paragraphs``, common words and random letters."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(30_000)
    ]
    pseudo_english = [
        rng.choice(COMMON_WORDS) if rng.random() < 0.5 else word
        for word in random_words
    ]
    corpus_words = [
        html.escape(word)
        for paragraph in paragraphs
        for word in _FILLER_WORD.findall(paragraph)
    ]
    return [
        _RandomLayout(
            rng, rng.choice([pseudo_english, corpus_words or pseudo_english])
        ).page()
        for _ in range(num_pages)
    ]


class _RandomLayout:
    """Random layout generator for a single page."""

    def __init__(self, rng: random.Random, words: Sequence[str]):
        self.dice, self.words = rng, words
        styles = [
            (1, 0),
            (0.9, 0.3),
            (0.7, 0.8),
            (0, 1),
            (0.1, 0.8),
            (0, 0),
            (0, 0),
            (0, 0),
        ]
        self.semantic_share, self.named_share = rng.choice(styles)
        self.stock_share = rng.choice([0, 0.5, 0.9])
        # Once a titled article has a container, any part outside it is identifiable as boilerplate by position alone.
        self.is_outside = False

    def page(self) -> str:
        if self.chance(0.06):
            return (
                f'<div {LABEL_ATTRIBUTE}="1">{self.body()}</div>'
                if self.chance(0.3)
                else self.bare(self.body())
            )
        article = self.article() if self.chance(0.96) else ""
        after_article = [
            self.some(0.25, self.related),
            article and self.some(0.6, self.comments),
            self.some(0.2, self.form),
        ]
        content = (
            self.some(0.1, self.menu)
            + article
            + "".join(self.dice.sample(after_article, 3))
        )
        content = self.part("main", content) if self.chance(0.4) else content
        if self.chance(0.25):
            return self.some(0.4, self.menu) + content + self.some(0.5, self.footer)
        columns = [content, self.some(0.45, self.sidebar), self.some(0.3, self.advert)]
        self.dice.shuffle(columns)
        if not self.semantic_share and self.chance(0.25):
            rows = (
                [self.prose(1, 8) * self.chance(0.6)],
                columns,
                [self.some(0.6, self.footer)],
            )
            columns = [
                "<table>",
                *(f"<tr>{''.join(map(self.cell, row))}</tr>" for row in rows),
                "</table>",
            ]
        content = (
            self.part("page", "".join(columns))
            if self.chance(0.3)
            else "".join(columns)
        )
        top = self.some(0.2, self.notice) + self.some(0.6, self.header, self.menu)
        top += self.some(0.2, self.advert, self.notice)
        page = (
            top + content + self.some(0.85, self.footer) + self.some(0.15, self.notice)
        )
        page = self.part("page", page) if self.chance(0.3) else page
        return (
            f'<form id="{self.dice.choice(PAGE_FORM_IDS)}">{page}</form>'
            if self.chance(0.15)
            else page
        )

    def article(self) -> str:
        level = self.dice.choice("112")
        title = f"<h{level}>{self.prose(1, 16)}</h{level}>" * self.chance(0.88)
        title = self.part("title", title) if self.chance(0.15) else title
        sections = [
            self.part("body", self.body())
            for _ in range(self.dice.choice([0, 0, 0, 1, 1, 3]))
        ]
        boilerplate_builders = self.dice.sample(
            [self.share, self.related, self.comments, self.sidebar, self.advert], 5
        )
        inner = (
            title
            + ("".join(sections) or self.body())
            + self.some(self.dice.choice([0, 0.05, 0.4]), *boilerplate_builders)
        )
        if self.chance(0.08):
            return self.bare(inner)
        self.is_outside = "<h" in title or inner.count("<p>") > 3
        return self.part("article", inner, label=1)

    def body(self) -> str:
        tag = self.dice.choice(["p"] * 7 + ["div"])
        feature_prob = self.dice.choice([0, 0.15, 0.4])
        boilerplate_prob = self.dice.choice([0, 0, 0.04])
        max_words = self.dice.choice([8, 30, 80, 80])
        return "".join(
            (
                self.feature()
                if self.chance(feature_prob)
                else f"<{tag}>{self.linked_prose(max_words)}</{tag}>"
            )
            + self.some(0.06 * (tag == "p"), self.quoted_phrase)
            + self.some(
                boilerplate_prob,
                self.advert,
                self.advert,
                self.related,
                self.share,
                self.form,
                self.notice,
            )
            for _ in range(self.number(1, 24))
        ) + self.some(0.25 * (tag == "p"), self.quoted_phrase)

    def quoted_phrase(self) -> str:
        """Generate a paragraph that reads like boilerplate but counts as main content because of its position."""
        kind = self.dice.choice([*PHRASES, "footer", "footer", "footer"])
        return f"<p>{self.phrase(kind)} {self.prose(1, 20) * self.chance(0.6)}</p>"

    def feature(self) -> str:
        """Generate main content other than a plain paragraph, such as a heading, list or table."""
        outer, inner, max_items = self.dice.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<h3>{}</h3>", 1),
                ("{}", "<h4>{}</h4>", 1),
                ("{}", "<pre>{}</pre>", 1),
                ("{}", "<blockquote>{}</blockquote>", 1),
                ("{}", "{}<br>", 3),
                ("<ul>{}</ul>", "<li>{}</li>", 6),
                ("<ol>{}</ol>", "<li>{}</li>", 6),
                ("<dl>{}</dl>", "<dt>{0}</dt><dd>{0}</dd>", 2),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2),
                ("<div>{}</div>", "<p>{}</p>", 3),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1),
                ("<table>{}</table>", "<tr><th>{0}</th><td>{0}</td></tr>", 3),
                (
                    "<table><tbody>{}</tbody></table>",
                    "<tr><td>{0}</td><td>{0}</td></tr>",
                    3,
                ),
            ]
        )
        max_words = 8 if "<h" in inner else 30
        return outer.format(
            "".join(
                inner.format(self.linked_prose(max_words))
                for _ in range(self.dice.randint(1, max_items))
            )
        )

    def header(self) -> str:
        template = self.dice.choice(
            ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "<div>{}</div>", "{}"]
        )
        site_name = template.format(self.prose(1, 5))
        return self.part(
            "header",
            site_name
            + f"<p>{self.prose(3, 15)}</p>" * self.chance(0.3)
            + self.some(0.3, self.menu, self.form),
            0,
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2, "menu"), 0)

    def notice(self) -> str:
        return self.remark("notice", 30)

    def advert(self) -> str:
        return self.remark("advert", 25)

    def share(self) -> str:
        return (
            self.part("share", self.links(2, "share"), 0)
            if self.chance(0.4)
            else self.remark("share", 25)
        )

    def related(self) -> str:
        return self.part(
            "related", self.heading("related") * self.chance(0.7) + self.links(12), 0
        )

    def sidebar(self) -> str:
        paragraphs = "".join(
            f"<p>{self.prose(5, 60)}</p>" for _ in range(self.dice.choice([0, 1, 1, 3]))
        )
        widgets = [
            self.heading("related") * self.chance(0.5) + paragraphs,
            self.some(0.4, self.related, self.advert, self.form),
        ]
        if self.chance(0.3):
            return self.part(
                "sidebar", paragraphs or self.prose(3, 60), 0, is_evident=False
            )
        links = self.links(6) * self.chance(0.6)
        return self.part(
            "sidebar",
            "".join(self.dice.sample([*widgets, links], 3)),
            0,
            is_evident=bool(links),
        )

    def form(self) -> str:
        tag = self.dice.choice(["p", "label", "h3", "div"])
        text = self.phrase("form") if self.chance(0.6) else self.prose(1, 25)
        form = f'<form {LABEL_ATTRIBUTE}="0"><{tag}>{text}</{tag}><input></form>'
        return (
            self.part("form", self.heading("form") + form, 0)
            if self.chance(0.4)
            else form
        )

    def comments(self) -> str:
        has_byline, has_heading, is_list, use_stock_phrase = map(
            self.chance, (0.5, 0.5, 0.2, self.stock_share)
        )
        byline_templates = [
            "<div>{} {}</div>",
            "<p><a>{}</a> {}</p>",
            "<h4>{} {}</h4>",
            "<b>{}</b> {}",
        ]
        byline_template = self.dice.choice(byline_templates) * has_byline
        body_template = self.dice.choice(
            ["<p>{}</p>"] * 3
            + ["<div>{}</div>", "<div><p>{0}</p><p>{0}</p></div>", " {}"]
        )
        entries = [
            byline_template.format(
                self.prose(1, 2), self.phrase("comment") * use_stock_phrase
            )
            + body_template.format(self.prose(3, 70))
            for _ in range(self.number(1, 14))
        ]
        if self.chance(0.65):
            entries = [self.part("comment", entry) for entry in entries]
        inner = f"<ol><li>{'<li>'.join(entries)}</ol>" if is_list else "".join(entries)
        return self.part(
            "comments",
            self.heading("comments") * has_heading + inner,
            0,
            is_evident=has_byline and use_stock_phrase,
        )

    def footer(self) -> str:
        if self.chance(0.5):
            return self.remark("footer", 25)
        line = self.dice.choice(["<p>{} {}</p>", "{} {}"]).format(
            self.phrase("footer"), self.prose(1, 30)
        )
        return self.part("footer", self.links(3, "footer") * self.chance(0.5) + line, 0)

    def remark(self, kind: str, max_words: int) -> str:
        """Generate a boilerplate block identifiable by a stock phrase or, failing that, by its container."""
        use_stock_phrase = self.chance(self.stock_share)
        text = (
            f"{self.phrase(kind)} {self.prose(1, 10) * self.chance(0.6)}"
            if use_stock_phrase
            else self.prose(1, max_words)
        )
        return self.part(
            kind,
            self.dice.choice(["{}", "<p>{}</p>"] * 2 + ["<a>{}</a>"]).format(text),
            0,
            use_stock_phrase,
        )

    def part(
        self, kind: str, inner: str, label: int | None = None, is_evident: bool = True
    ) -> str:
        """Wrap ``inner`` in a container. Unless the content ``is_evident``, the tag or class must identify its kind."""
        semantic_tag, class_names = PAGE_PARTS[kind]
        semantic_prob = self.semantic_share * (
            0.3 if kind in ("advert", "notice", "comment") else 1
        )
        tag = semantic_tag if self.chance(semantic_prob) else "div"
        if self.chance(self.named_share) or not (
            is_evident or self.is_outside or tag in ("aside", "dialog", "footer")
        ):
            class_name = self.dice.choice(
                class_names.split()
            ) + f"-{self.dice.choice(QUALIFIERS)}" * self.chance(0.2)
        else:
            class_name = ""
        if self.chance(0.3):
            class_name += " " + "".join(
                self.dice.choices(string.ascii_lowercase, k=self.dice.randint(1, 6))
            )
        label_attr = "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        return f'<{tag} class="{class_name}"{label_attr}>{inner}</{tag}>'

    def cell(self, inner: str) -> str:
        """Wrap ``inner`` in a table cell, replacing its outer div if that is its only div."""
        if (
            inner.startswith("<div")
            and inner.endswith("</div>")
            and inner.count("<div") == 1
        ):
            return f"<td{inner.removeprefix('<div').removesuffix('</div>')}</td>"
        return f"<td>{inner}</td>"

    def bare(self, inner: str) -> str:
        """Label ``inner`` as main content without giving it a block-level container."""
        return f'<hr><span {LABEL_ATTRIBUTE}="1">{inner}<hr></span>'

    def links(self, max_words: int, kind: str | None = None) -> str:
        list_templates = [("<ul>{}</ul>", "<li><a>{}</a></li>")] * 4
        flat_templates = [
            ("{}", "<a>{}</a> | "),
            ("{}", "<a>{}</a><br>"),
            ("{}", "<p><a>{}</a></p>"),
        ]
        outer, inner = self.dice.choice(list_templates + flat_templates)
        use_stock_phrase = kind and self.chance(self.stock_share)
        texts = (
            self.phrase(kind) if use_stock_phrase else self.prose(1, max_words)
            for _ in range(self.number(2, 8))
        )
        return outer.format("".join(map(inner.format, texts)))

    def heading(self, kind: str) -> str:
        level = self.dice.choice("234")
        text = self.phrase(kind) if self.chance(self.stock_share) else self.prose(1, 4)
        return f"<h{level}>{text}</h{level}>"

    def linked_prose(self, max_words: int) -> str:
        return self.prose(1, max_words) + (
            f" <a>{self.prose(1, 4)}</a> {self.prose(1, 10)}"
            if self.chance(0.15)
            else ""
        )

    def prose(self, min_words: int, max_words: int) -> str:
        start = self.dice.randrange(len(self.words))
        return " ".join(self.words[start : start + self.number(min_words, max_words)])

    def phrase(self, kind: str) -> str:
        return self.dice.choice(PHRASES[kind].split("|"))

    def some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def number(self, low: int, high: int) -> int:
        """Sample a log-uniform integer between ``low`` and ``high``, inclusive."""
        return int(low * ((high + 1) / low) ** self.dice.random())

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability
