"""Tests for main text extraction from HTML pages. All sites and articles are synthetic."""

import html

import pytest
from pyspark.sql import functions as F

from rxledger.llm.queries import page_texts, read_corpus_table
from rxledger.llm.site_templates import extract_main_text
from rxledger.runtime import records_to_dataframe
from tests.compare import index_by, rows
from tests.llm.corpus import LONG_TEXT, prose

SCHEMA = "page_id bigint, url string, html string, expected string"
SHARED_SENTENCE = "A sentence that a few articles of the site share."


def make_unmarked_page(page_no: int, article_html: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    return (
        f"<div class='a{page_no}'>Daily Example<script>visit({page_no})</script></div><div>Offer no. {page_no % 4}</div>"
        f"<div>{article_html}</div><p>All  rights\n{' ' * page_no}reserved</p>"
    )


def make_site(host: str, pages: list[tuple[str, str]]) -> list[tuple]:
    return [
        (f"https://{host}/{page_no}", page, expected)
        for page_no, (page, expected) in enumerate(pages)
    ]


def make_article(seed: int) -> list[str]:
    return [prose(seed, 4), prose(seed + 100, 30), *[SHARED_SENTENCE] * (seed % 4 == 0)]


def to_html_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def make_site_with_notice(host: str, layout: str, notice: str) -> list[tuple]:
    """Build a site with ``notice`` on half of its pages."""
    pages = [
        layout.format(
            story=to_html_paragraphs(make_article(n)), notice=notice * (n % 2)
        )
        for n in range(16)
    ]
    return make_site(
        host, [(page, "\n".join(make_article(n))) for n, page in enumerate(pages)]
    )


CASES = {
    "prose in the template of one section": [
        *make_site_with_notice(
            "p.example", "<div>{story}</div>{notice}", "<p>Closed on Sundays</p>"
        ),
        *make_site_with_notice(
            "h2.example",
            "<body>{notice}<div>{story}</div></body>",
            "<h2>Sports desk</h2>",
        ),
    ],
    "a section's template in the main region": make_site_with_notice(
        "main.example",
        "<main><div>{story}</div>{notice}</main>",
        "<div>Open late</div><p>Closed on Sundays</p>",
    ),
    "what some marked articles share is text": [
        *make_site_with_notice("tag.example", "<article>{story}</article>", ""),
        *make_site(
            "role.example",
            [
                (f"<div role=article>{n}<div>{n % 4}</div></div>", f"{n}\n{n % 4}")
                for n in range(16)
            ],
        ),
    ],
    "one article with different remarks": make_site(
        "remarks.example",
        [
            (
                f"<main><div class=a><h1>Title</h1><p>{SHARED_SENTENCE}</div><div>No. {n}</div>",
                f"Title\n{SHARED_SENTENCE}",
            )
            for n in range(4)
        ],
    ),
    "a template that only counting reveals": make_site(
        "Plain.example:80",
        [
            (
                make_unmarked_page(n, to_html_paragraphs(make_article(n))),
                "\n".join(make_article(n)),
            )
            for n in range(16)
        ],
    ),
    "a template inside the article": make_site(
        "inner.example",
        [
            (
                f"<article>{to_html_paragraphs(make_article(n))}<p>Tell a friend</article>",
                "\n".join(make_article(n)),
            )
            for n in range(6)
        ],
    ),
    "another host's template is text": make_site(
        "lone.example", [("<p>All rights reserved</p>", "All rights reserved")]
    ),
    "one article at many addresses": make_site(
        "copies.example",
        [
            (f"<nav>{n}</nav><main><p>The same story.</p></main>", "The same story.")
            for n in range(9)
        ],
    ),
    "marked furniture": make_site(
        "marked.example",
        [
            (
                "<title>T</title><style>p{}</style><script>var t='</p><p>x';</script><body class='has-sidebar'>"
                "<header><h1>Site</h1></header><div id='cookieNotice'>Cookies</div><form><main><article>"
                "<header><h1>Title</h1></header><p>One<span class='ad'>Buy</span> two</p><aside>Also</aside>"
                "<p hidden>No</p><section class='comments'><article><p>First!</p></article></section></article>"
                "</main></form><footer>End</footer>",
                "Title\nOne two",
            ),
            (
                "<ul><li><a>Home</a><li><a>Blog</a></ul><p>See <a>this</a> and <a>that</a>",
                "See this and that",
            ),
            (
                "<form><div class='page-sidebar-left'><h1>Title</h1><p>One two</p></div></form>",
                "Title\nOne two",
            ),
        ],
    ),
    "unmarked boxes that differ on every page": make_site(
        "boxes.example",
        [
            (
                f"<div class=a><h1>Title</h1><p>{SHARED_SENTENCE}</div><div class=b><p>Nice post!</div>",
                f"Title\n{SHARED_SENTENCE}",
            ),
            (
                f"<main><div class=a><h1>Main</h1><p>{SHARED_SENTENCE}</div><div>Well said</div></main>",
                f"Main\n{SHARED_SENTENCE}",
            ),
            (
                "<main><article><h2>No headline</h2><p>Text</article><div>Agreed</div></main>",
                "No headline\nText",
            ),
            (
                f"<div class=a><h1>Parts</h1><p>{SHARED_SENTENCE}</div><div class=a><p>More</div>",
                f"Parts\n{SHARED_SENTENCE}\nMore",
            ),
            (
                f"<div class=a><h1>Lead</h1><p>By me</div><div class=b><p>{SHARED_SENTENCE}</div>",
                f"Lead\nBy me\n{SHARED_SENTENCE}",
            ),
        ],
    ),
    "references, white space and blocks": make_site(
        "text.example",
        [
            (
                "<p>\n a&amp;amp;b&nbsp; <b>c</b>d &#x1F600;&lt;<br>e<p><i>f<li>g<li>h",
                "a&amp;b cd 😀<\ne\nf\ng\nh",
            ),
            (
                "<table><tr><td>a<td>b<tr><td>c</table>x<!-- no --><![odd[ no ]]>y</span></div>",
                "a\nb\nc\nxy",
            ),
        ],
    ),
    "odd pages": [
        (None, "<p>No address</p>", "No address"),
        ("not an address", "plain text", "plain text"),
        ("https://odd.example/null", None, ""),
        ("https://odd.example/empty", "", ""),
        ("https://odd.example/deep", "<div>" * 20_000 + "deep", "deep"),
        ("https://odd.example/long", f"<p>{LONG_TEXT}", LONG_TEXT),
        *[("https://odd.example/again", "<p>Again</p>", "Again")] * 6,
    ],
}


@pytest.fixture(scope="module")
def extracted(at_scale):
    cases = [
        (case_idx, *page)
        for case_idx, pages in enumerate(CASES.values())
        for page in pages
    ]
    pages_df = records_to_dataframe(
        at_scale,
        [dict(zip(("page_id", "url", "html", "expected"), case)) for case in cases],
        SCHEMA,
    )
    clashing_columns = dict.fromkeys(["text", "host", "_result"], F.lit("mine"))
    return rows(extract_main_text(pages_df.coalesce(3).withColumns(clashing_columns)))


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(extracted, case):
    pages = [page for page in extracted if page["page_id"] == list(CASES).index(case)]
    assert len(pages) == len(CASES[case])
    for page in pages:
        assert (page["text"], page["n_chars"]) == (
            page["expected"],
            len(page["expected"]),
        )
        assert page["host"] == page["_result"] == "mine"


def test_blocks_on_1000_pages_are_boilerplate_regardless_of_host_size(at_scale):
    banner = "<div>Open late</div>"
    notice = "<p>Closed on Sundays</p>"
    section_pages = [
        (f"{banner}<div><p>Story {n}</p>{notice}</div>", f"Story {n}")
        for n in range(1_000)
    ]
    plain_pages = [
        (f"<div><p>Story {n}</p></div>", f"Story {n}") for n in range(1_000, 11_000)
    ]
    quoting_page = (
        f"<article><p>We quote</p>{notice}</article>",
        "We quote\nClosed on Sundays",
    )
    other_host_page = section_pages[0][0], "Open late\nStory 0\nClosed on Sundays"
    cases = make_site(
        "large.example", [*section_pages, *plain_pages, quoting_page, section_pages[0]]
    ) + make_site("small.example", [other_host_page])
    pages_df = records_to_dataframe(
        at_scale,
        [dict(zip(("url", "html", "expected"), case)) for case in cases],
        SCHEMA,
    )
    actual = rows(extract_main_text(pages_df.coalesce(3)))
    assert len(actual) == len(cases)
    assert sum(page["text"] != page["expected"] for page in actual) == 0


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_dir):
    extracted_by_id = index_by("page_id", rows(page_texts(spark, corpus_dir)))
    for page in rows(read_corpus_table(spark, corpus_dir, "pages")):
        article_html = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part.rpartition(">")[2]).split())
            for part in article_html.split("<")
        )
        assert extracted_by_id[page["page_id"]]["text"] == "\n".join(
            filter(None, blocks)
        )
