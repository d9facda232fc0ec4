"""Test main text extraction and site boilerplate removal. All pages are synthetic."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import generate_text, table
from wakeline.llm.extraction import extract_main_text
from wakeline.llm.markup import extract_page_text


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain &amp; simple < 3 &#x41;&nbsp;&am", "plain & simple < 3 A &am"),
        (
            "<P>One\n <B>t</B>wo<br>three<p>Four</p>five",
            "One two three\n\nFour\n\nfive",
        ),
        (
            '<title>T</title><script>a="</p><p>x"</script><style>p{}</style><!-- <p>x --><p title="a>b">Kept',
            "Kept",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1></header><p>Body text</p></article>",
            "Head\n\nBody text",
        ),
        (
            "<nav>Menu</nav><main><p>Body</p><form>Name</form><aside>More</aside></main><footer>End</footer>",
            "Body",
        ),
        (
            '<article><p>Body</p><div class="ad-slot">Buy</div><p hidden>No</p><p class="thread">Yes</p></article>',
            "Body\n\nYes",
        ),
        (
            '<article>Short</article><div id="comments"><article>A much longer remark by a reader</article></div>',
            "Short",
        ),
        (
            '<form><div class="has-sidebar"><h1>Head</h1><p>Body text</p><div class="sidebar">x</div></div>',
            "Head\n\nBody text",
        ),
        (
            "<ul><li><a href=/>Home</a></ul><div><h1>Head</h1><ul><li>One<li>Two</ul></div>",
            "Head\n\nOne\n\nTwo",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p><p>d<a href='",
            "a\n\nb\n\nc\n\nd",
        ),
        ("<div>" * 30_000 + "deep", "deep"),
        ("<p>a" + '<a b="' * 30_000, "a"),
        (
            '<article><p id="related-work">A</p><div id="market-share">B</div><p id="social-history">C</p></article>',
            "A\n\nB\n\nC",
        ),
        (
            '<div class="post has-comments"><p>Body</p></div><div class="comment-list">Remark</div>',
            "Body",
        ),
        (
            '<article><p>Body text</p><div class="share-this"><a href=/>Tell</a></div></article>',
            "Body text",
        ),
        (
            "<main><h1>Head</h1><p>By us</p><div><article><p>Body</p></article></div></main>",
            "Head\n\nBody",
        ),
        (
            "<header><h1>Site</h1></header><article><p>Body text</p></article>",
            "Body text",
        ),
    ],
    ids=range(18),
)
def test_extracts_text_using_markup_only(html, text):
    assert extract_page_text(html, {}) == text


def test_removes_per_host_boilerplate_without_markup_hints(spark):
    rng, pages, expected = Random(8), [], []
    blurbs = [generate_text(rng, 12) for _ in range(3)]
    quote = generate_text(rng, 20)
    duplicate_article = [generate_text(rng, 60)]

    def add_page(
        host: str | None, paragraphs: list[str], blurb: str, expected_blocks: list[str]
    ) -> None:
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        html = f"<div><div>{blurb}</div><div>{body}</div><p>Tell a friend.</p></div>"
        pages.append(
            {
                "page_id": len(pages),
                "url": host and f"http://{host}/{len(pages)}",
                "html": html,
            }
        )
        expected.append("\n\n".join(expected_blocks))

    for i in range(30):
        # A third of the articles share a paragraph, and some are exact duplicates.
        article = (
            duplicate_article
            if i >= 25
            else [generate_text(rng, 40), *[quote] * (i % 3 == 0)]
        )
        add_page("site.test", article, blurbs[i % 3], article)
    for host in ["other.test", *["mirror.test"] * 8, *[None] * 8]:
        article = duplicate_article if host else [generate_text(rng, 40)]
        add_page(host, article, blurbs[0], [blurbs[0], *article, "Tell a friend."])
    long_text = generate_text(rng, 300_000)
    for html, text in ((None, ""), (f"<p>{long_text}", long_text)):
        pages.append({"page_id": len(pages), "url": "http://site.test/", "html": html})
        expected.append(text)

    extracted_df = extract_main_text(
        table(spark, "pages", pages + pages[:1], clashing=True).selectExpr(
            "*", "1 AS text"
        )
    )
    rows = sorted(extracted_df.select("page_id", "text", "host").collect())
    assert [row.text for row in rows] == expected[:1] + expected and {
        row.host for row in rows
    } == {"own"}


def test_removes_infrequent_boilerplate_on_large_host(spark):
    rng = Random(9)
    articles = [generate_text(rng, 40) for _ in range(1000)]
    boilerplate = f"<div>{generate_text(rng, 8)}</div>"
    pages = [
        {
            "page_id": n,
            "url": f"http://site.test/{n}",
            "html": f"<div>{boilerplate * (n < 4)}<p>{article}</p></div>",
        }
        for n, article in enumerate(articles)
    ]
    assert [
        row.text
        for row in sorted(extract_main_text(table(spark, "pages", pages)).collect())
    ] == articles


def test_preserves_body_shared_by_article_revisions(spark):
    rng, pages, expected = Random(10), [], []
    promotion = f'<div class="x1">{generate_text(rng, 8)}</div>'
    for i in range(300):
        num_revisions, open_tag = (
            [(3, '<p class="body">'), (3, "<div>")][i] if i < 2 else (1, "<p>")
        )
        paragraphs = [generate_text(rng, 10) for _ in range(10)]
        for revision in range(num_revisions):
            body = "".join(
                f"{open_tag}{paragraph}</{open_tag[1:].split()[0].strip('>')}>"
                for paragraph in paragraphs
            )
            html = f"<article><h1>Story {i}.{revision}</h1>{body}{promotion * (i % 50 < 2)}</article>"
            pages.append(
                {
                    "page_id": len(pages),
                    "url": f"http://site.test/{len(pages)}",
                    "html": html,
                }
            )
            expected.append("\n\n".join([f"Story {i}.{revision}", *paragraphs]))
    assert [
        row.text
        for row in sorted(extract_main_text(table(spark, "pages", pages)).collect())
    ] == expected


def test_frequency_only_removal_matches_reference_counts(spark):
    rng = Random(11)
    block_pool = [
        (rng.choice(["nav", "footer", "div", "aside"]), generate_text(rng, 4))
        for _ in range(60)
    ]
    pages = [
        (
            f"site{rng.randrange(3)}.test",
            rng.sample(block_pool, 4),
            generate_text(rng, 60),
        )
        for _ in range(100)
    ]
    counts = Counter((host, block) for host, blocks, _ in pages for block in blocks)
    rows = [
        {
            "page_id": page_id,
            "url": f"http://{host}/{page_id}",
            "html": "".join(
                f"<{tag}>{text}</{tag}>" for tag, text in [*blocks, ("p", article)]
            ),
        }
        for page_id, (host, blocks, article) in enumerate(pages)
    ]
    actual = sorted(
        extract_main_text(table(spark, "pages", rows), trust_markup=False).collect()
    )
    expected = [
        [*(block[1] for block in blocks if counts[host, block] < 3), article]
        for host, blocks, article in pages
    ]
    assert [row.text for row in actual] == ["\n\n".join(blocks) for blocks in expected]


@pytest.mark.parametrize(("trust_markup", "min_share"), [(False, 0.005), (True, 0.9)])
def test_removes_template_slots_with_varying_text_and_opaque_class_names(
    spark, trust_markup, min_share
):
    rng, htmls, expected = Random(12), [], []
    for i in range(40):
        # The first two articles are too short for single-page extraction to distinguish them from the comments.
        sizes = (2, 1, 1, 80) if i < 2 else (4, 20, 90, 30)
        headline, lead, body, comments = (generate_text(rng, size) for size in sizes)
        article_html = f'<h1>{headline}</h1><div class="x4">{lead}</div><div class="x5"><p>{body}</p></div>'
        comments_html = f'<div class="x3"><p>{comments}</p></div>' * (i < 20)
        # The last page has its article in the slot that the other pages use for an ad.
        prefix_html = (
            f'<div class="x1">{generate_text(rng, 8)}</div><div class="x2">'
            if i < 39
            else '<div class="x1">'
        )
        htmls.append(f"{prefix_html}{article_html}</div>{comments_html}")
        expected.append("\n\n".join([headline, lead, body]))
    assert extract_page_text(htmls[0], {}) != expected[0]

    pages = [
        {"page_id": n, "url": f"http://site.test/{n}", "html": html}
        for n, html in enumerate(htmls)
    ]
    extracted_df = extract_main_text(
        table(spark, "pages", pages), trust_markup=trust_markup, min_share=min_share
    )
    assert [row.text for row in sorted(extracted_df.collect())] == expected
