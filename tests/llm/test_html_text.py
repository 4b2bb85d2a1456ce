import math
import random
from xml.etree import ElementTree

import pytest

from tests.llm.support import random_text
from tests.support import assert_same_rows
from tripflow.llm.html_text import composite_density, extract_main_text, main_text
from tripflow.llm.html_tree import parse_page

PARAGRAPHS = [random_text(seed, 40) for seed in range(3)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = "\n".join(PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(9))
COMMENT_PARAGRAPHS = "".join(
    f"<p>{random_text(('chatter', i), 80)}</p>" for i in range(5)
)
COMMENT_THREAD = "".join(
    f"<div><b>Reader {i}</b><p>{random_text(('post', i), 50)}</p></div>"
    for i in range(8)
)
COPYRIGHT = "Copyright 2024 Made Up Media. All rights reserved."
COOKIE_NOTICE = (
    "We use cookies to improve your visit. By staying on this site you agree to that, and to much else. "
    * 2
)

CASES = {
    "an article tagged like furniture": (
        f'<main><article class="post tag-cookies"><header><h1>Head</h1></header>{BODY}</article></main>',
        f"Head\n{ARTICLE}",
    ),
    "a wrapper named after the layout": (
        f'<div class="content-sidebar-wrap"><div><h2>Head</h2>{BODY}</div><div class="sidebar">{COMMENT_PARAGRAPHS}</div></div>',
        f"Head\n{ARTICLE}",
    ),
    "an article named like furniture": (
        f'<ul>{LINKS}</ul><div id="newsletter">{BODY}</div>',
        ARTICLE,
    ),
    "an h2 inside a form": (
        f"<form><ul>{LINKS}</ul><div><h2>Head</h2>{BODY}</div></form>",
        f"Head\n{ARTICLE}",
    ),
    "a date and a byline before the headline": (
        f"<form><div><div>1 May</div><div>By A. Quill</div><h1>Head</h1>{BODY}</div></form><div>Imprint</div>",
        f"1 May\nBy A. Quill\nHead\n{ARTICLE}",
    ),
    "sections named after their subject": (
        f'<article>{BODY}<h2 id="related-work">Work</h2><section id="social-impact"><h2>Impact</h2><p>None.</section>',
        f"{ARTICLE}\nWork\nImpact\nNone.",
    ),
    "unnamed notices and comments": (
        f"<div>{COOKIE_NOTICE}</div><ul>{LINKS * 9}</ul><div>{BODY}</div><div>{COMMENT_THREAD}</div><div>{COPYRIGHT}</div>",
        ARTICLE,
    ),
    "comments under their heading": (
        f"<div>{BODY}</div><div><h3>5 Comments</h3>{COMMENT_PARAGRAPHS}</div>",
        ARTICLE,
    ),
    "a longer comment in its own article": (
        f"<article><h1>Head</h1>{BODY}</article><section><article>{COMMENT_PARAGRAPHS}</article></section>",
        f"Head\n{ARTICLE}",
    ),
    "a longer comment inside the story": (
        f"<article><h2>Head</h2>{BODY}<article>{COMMENT_PARAGRAPHS}</article></article>",
        f"Head\n{ARTICLE}",
    ),
    "a label of any length": (
        f"<div>{BODY}</div><ul>{LINKS * 9}</ul><div>{random_text('label', 12)}</div>",
        ARTICLE,
    ),
    "highlighted code": (
        f'<div>{BODY}<pre>x <span class="comment"># one</span></pre></div>',
        f"{ARTICLE}\nx # one",
    ),
    "semantic markup": (
        f"<title>T</title><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>"
        "<article><header><h1>Head</h1></header>"
        f"{BODY}<aside>See also</aside><form>Sign up <input></form></article><footer>{PARAGRAPHS[0]}</footer>",
        f"Head\n{ARTICLE}",
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div>Buy two, get one free</div><div><div>{BODY}</div></div>"
        "<div>Imprint <a>Terms</a> <a>Privacy</a></div>",
        ARTICLE,
    ),
    "a table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
        ARTICLE,
    ),
    "longer comments": (
        f'<div>{BODY}</div><section id="readerComments">{COMMENT_PARAGRAPHS}</section>',
        ARTICLE,
    ),
    "notices inside": (
        f'<div>{BODY}<div class="ad-slot">Buy</div><p hidden>x</p><p style="display: none">y</p><ul>{LINKS}</ul></div>',
        ARTICLE,
    ),
    "an article in two parts": (
        f"<div>{BODY}</div><div><ul>{LINKS}</ul></div><div>{BODY}</div>",
        f"{ARTICLE}\n{ARTICLE}",
    ),
    "an article in unequal parts": (
        f"<div>{BODY * 4}</div><div><ul>{LINKS}</ul></div><div><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>",
        "\n".join(PARAGRAPHS * 4 + PARAGRAPHS[:2]),
    ),
    "parts of one paragraph": (
        f"<div>{PARAGRAPHS[2]}</div><div>{BODY}</div><div><ul>{LINKS}</ul></div><div><p>{PARAGRAPHS[0]}</div>",
        f"{PARAGRAPHS[2]}\n{ARTICLE}\n{PARAGRAPHS[0]}",
    ),
    "one paragraph after a long part": (
        f"<div>{BODY * 4}</div><div><ul>{LINKS}</ul></div><div><p>{PARAGRAPHS[0]}</div>",
        "\n".join(PARAGRAPHS * 4 + PARAGRAPHS[:1]),
    ),
    "several parts in one branch": (
        f"<div>{BODY * 4}</div><ul>{LINKS}</ul><div><div>{BODY}</div><ul>{LINKS}</ul><div>{BODY}</div></div>",
        "\n".join(PARAGRAPHS * 6),
    ),
    "a short closing sentence": (
        f"<div>{BODY}</div><div><ul>{LINKS}</ul></div><div>And that was the end of the matter.</div>",
        f"{ARTICLE}\nAnd that was the end of the matter.",
    ),
    "a headline beside the text": (
        f"<div><h1>Head</h1><div>{BODY}</div></div><div>Imprint</div>",
        f"Head\n{ARTICLE}",
    ),
    "a wrapper named after its sidebar": (
        f'<div class="sidebar-left"><main>{BODY}</main></div>',
        ARTICLE,
    ),
    "a page inside a form": (
        f"<form><article><h1>Head</h1>{BODY}</article></form>",
        f"Head\n{ARTICLE}",
    ),
    "scripts, styles and remarks": (
        '<article><script>var end = "</p>";</script><style>p {}</style><p>a<!-- <p>b</p> -->c</p></article>',
        "ac",
    ),
    "references and white space": (
        "<p> a &amp;\n\t b&#33; <i>c</i><b>d</b> &lt;e&gt; </p>",
        "a & b! cd <e>",
    ),
    "unclosed and stray tags": (
        "<article><p><b>one<br><p>two</i></div><ul><li>three<li>four</article>",
        "one\ntwo\nthree\nfour",
    ),
    "line breaks": ("<div>one<br>two<br> <br>three</div>", "one two\nthree"),
    "links in a sentence": (
        "<p><a>one</a> and <a>two more</a></p>",
        "one and two more",
    ),
    "repeated paragraphs": ("<article><p>same</p><p>same</p></article>", "same\nsame"),
    "tied articles": (
        f"<article>{BODY}</article><article>{BODY.upper()}</article>",
        ARTICLE,
    ),
    "only menus": (f"<nav>Home</nav><ul>{LINKS}</ul>", ""),
    "no markup": ("just text", "just text"),
    "an odd declaration": ("<![weird]><p>text", "text"),
    "deep nesting": ("<div>" * 20_000 + BODY, ARTICLE),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    html, expected = CASES[name]
    assert main_text(html) == expected


def generate_page(rng: random.Random) -> tuple[str, str]:
    """Return well-formed HTML and its article text. Sections use semantic tags, descriptive classes or neither."""

    def wrap_section(tag: str, class_name: str, content: str) -> str:
        variants = [
            f"<{tag}>{content}</{tag}>",
            f'<div class="{class_name}">{content}</div>',
            f"<div>{content}</div>",
        ]
        return rng.choice(variants)

    lines = [
        random_text(rng.random(), 5),
        *(
            random_text(rng.random(), rng.randint(30, 90))
            for _ in range(rng.randint(3, 9))
        ),
    ]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    menu = "<ul>" + '<li><a href="/">Section</a></li>' * rng.randint(3, 60) + "</ul>"
    before = [
        wrap_section("nav", "menu", menu),
        wrap_section("dialog", "cookie-notice", COOKIE_NOTICE),
        wrap_section("aside", "ad", "Buy one now"),
    ]
    after = [
        wrap_section("section", "comments", COMMENT_THREAD),
        wrap_section("aside", "sidebar", menu),
        wrap_section("footer", "footer", COPYRIGHT),
    ]
    page = wrap_section("article", "post", article)
    for _ in range(rng.randint(1, 3)):
        prefix, suffix = (
            "".join(rng.sample(sections, rng.randint(0, 2)))
            for sections in (before, after)
        )
        page = f"<div>{prefix}{page}{suffix}</div>"
    return page, "\n".join(lines)


def test_extracts_exact_article_from_generated_layouts():
    pages = [generate_page(random.Random(seed)) for seed in range(500)]
    assert [
        seed for seed, (html, article) in enumerate(pages) if main_text(html) != article
    ] == []


def test_composite_density_matches_reference_formula():
    def count_chars_and_tags(element) -> tuple[int, int, int, int]:
        links = list(element.iter("a"))
        char_counts = [
            sum(len(text.strip()) for node in nodes for text in node.itertext())
            for nodes in ([element], links)
        ]
        return *char_counts, len(list(element.iter())) - 1, len(links)

    def reference_density(element, page_root) -> float:
        (chars, link_chars, tags, links), (total_chars, total_link_chars, *_) = (
            count_chars_and_tags(element),
            count_chars_and_tags(page_root),
        )
        link_penalty = (
            chars / max(chars - link_chars, 1) * max(link_chars, 1)
            + total_link_chars / total_chars * chars
        )
        ratio = chars / max(link_chars, 1) * max(tags, 1) / max(links, 1)
        return (
            chars
            / max(tags, 1)
            * max(math.log(ratio, math.log(link_penalty + math.e)), 0.01)
        )

    for seed in range(30):
        html, _ = generate_page(random.Random(seed))
        body, root = parse_page(html), ElementTree.fromstring(html)
        if not {element.tag for element in root.iter()} & {
            "nav",
            "dialog",
            "aside",
            "footer",
        }:
            actual = [
                composite_density(node, body)
                for node in body.in_page_order()[1:]
                if node.tag
            ]
            assert actual == pytest.approx(
                [
                    reference_density(element, root)
                    for element in root.iter()
                    if element.tag not in ("a", "b")
                ]
            )


def test_extract_main_text_handles_edge_case_rows(spark):
    schema = "page_id long, html string, text string"
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (None, BODY, "x"),
        (3, BODY * 2_000, "x"),
        (4, BODY, "x"),
        (4, BODY, "x"),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE),
        (3, "\n".join([ARTICLE] * 2_000)),
        (4, ARTICLE),
        (4, ARTICLE),
    ]
    assert_same_rows(
        extract_main_text(spark.createDataFrame(rows, schema)).drop("html"), expected
    )
    assert_same_rows(extract_main_text(spark.createDataFrame([], schema)), [])
