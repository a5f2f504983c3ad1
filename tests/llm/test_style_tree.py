"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import re
from random import Random

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples

from loglocus.llm import queries
from loglocus.llm.branches import BranchScores, NodeImportance
from loglocus.llm.outline import parse_outline
from loglocus.llm.style_tree import extract_main_text
from tests.llm.support import generate_words, query_rows, with_conflicting_columns
from tests.support import to_multiset, create_df, collect_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"
LEGAL_BOILERPLATE = "All of this is provided as it is and without any warranty. " * 30
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About")
)

# {title} and {body} form the article. {noise} is non-article text that also varies from page to page.
TEMPLATES = {
    "declared": (
        f"<header><h1>Site</h1><nav><ul>{NAV_LINKS}</ul></nav></header><div class='ad'>{{noise}}</div>"
        "<main><article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside></article>"
        "<section id='comments'><article><p>{noise}</p></article></section></main><p>{noise}</p><footer>c</footer>"
    ),
    "named": (
        "<form id='page'><div class='wrap has-sidebar'><div id='topMenu'>{noise}</div><div class='post post-{id}'>"
        "<h1 class='t'><a href='/'>{title}</a></h1><div class='entry-content'>{body}</div></div>"
        "<div class='comment-list'><p>{noise}</p><p>{noise}</p></div></div></form>"
    ),
    "unnamed": (
        f"<div class='q'><ul>{NAV_LINKS}</ul></div><div class='x'><h1>{{title}}</h1><div class='y'>Share this</div>"
        f"{{body}}</div><div class='z'><p>{LEGAL_BOILERPLATE}</p></div><div class='k'><a href='/r'>{{noise}}</a></div>"
        "<div class='v'><div class='u'><p>{noise}</p></div><div class='u'><p>{noise}</p></div></div>"
    ),
    "table": (
        f"<table><tr><td colspan=2>Welcome to our site<tr><td><ul>{NAV_LINKS}</ul><td><h1>{{title}}</h1>{{body}}"
        f"<tr><td colspan=2>{LEGAL_BOILERPLATE}</table>"
    ),
    "flat": "<p>We use cookies.</p><h1>{title}</h1>{body}<p>Thanks for reading.</p>",
    "sections": "<div><h1>{title}</h1><section>{first}</section><section>{rest}</section></div><div>Imprint</div>",
}


def generate_site_pages(template_name, num_pages):
    """Yield (url, html, expected text) for each page of a synthetic site."""
    rng = Random(template_name)
    for i in range(num_pages):
        title, *paragraphs = (
            " ".join(generate_words(rng, num_words))
            for num_words in (5, 12, 40, 50)[: 3 + i % 2]
        )
        first, *rest = (f"<p>{paragraph}</p>\n" for paragraph in paragraphs)
        parts = {"first": first, "rest": "".join(rest), "body": "".join([first, *rest])}
        page = TEMPLATES[template_name].format(
            id=1000 + i, title=title, noise=" ".join(generate_words(rng, 14)), **parts
        )
        yield f"https://{template_name}.example/{i}", page, "\n".join(
            [title, *paragraphs]
        )


def extract_page_texts(spark, pages):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(pages)],
    ).repartition(3)
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def test_extracts_article_from_every_template(spark, either_scale):
    pages = [
        page
        for name in TEMPLATES
        for page in generate_site_pages(name, 40 if name == "unnamed" else 6)
    ]
    assert extract_page_texts(spark, pages) == [text for _, _, text in pages]


def test_template_detection_requires_distinct_pages_from_same_host(spark):
    (url, page, expected), (_, sibling_page, _) = generate_site_pages("unnamed", 2)
    pages = [
        (url, page, ""),
        ("HTTP://me@Unnamed.example?x", sibling_page, ""),
        *[("http://b.example/", page, "")] * 9,
    ]
    text_with_sibling, _, text_without_sibling, *_ = extract_page_texts(spark, pages)
    assert text_with_sibling == expected
    assert "warranty" in text_without_sibling


def test_article_keeps_repeated_table_headers_and_headings_with_boilerplate_ids(spark):
    page = (
        "<article><p>Report number {0}</p><h2 id='related-work'>Work {0}</h2>"
        "<table><tr><th>Name<th>Value<tr><td>size<td>{0}</table><div class='k'>Print this page</div></article>"
    )
    pages = [("http://a.example/", page.format(i), "") for i in range(8)]
    assert extract_page_texts(spark, pages) == [
        f"Report number {n}\nWork {n}\nName\nValue\nsize\n{n}" for n in range(8)
    ]


def test_keeps_article_when_site_pages_are_near_duplicates(spark):
    page = (
        "<div><h1>Title</h1><p>" + LEGAL_BOILERPLATE + "</p></div><div>Visitor {}</div>"
    )
    pages = [("http://a.example/", page.format(i), "") for i in range(30)]
    assert set(extract_page_texts(spark, pages)) == {
        f"Title\n{LEGAL_BOILERPLATE.strip()}"
    }


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;amp; b&#33;&#x3f; &eacute;&nbsp;&nope;</p>",
            ["a &amp; b!? é &nope;"],
        ),
        (
            "<P> one\n\t<B>tw</B>o<br>three<br> <br>four<p>five<hr>six",
            ["one two three", "four", "five", "six"],
        ),
        (
            "<script>x = '</p><p>'</script>a<!-- <p>b --><style>p {}</style>b<title>t</title>",
            ["ab"],
        ),
        ("<p title='a > b'>1 < 2 <3</p><![CDATA[x]]><?php ?>", ["1 < 2 <3"]),
        (
            "<p>a <button>no</button>b<span hidden>c<span>d</span>e</span><svg/> f</p>",
            ["a b f"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></li>d<!-- open",
            ["a", "b", "c", "d"],
        ),
        (f"<p>&#{'9' * 5000};</p>", ["�"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks_from_edge_case_markup(page, blocks):
    assert parse_outline(page).texts == blocks


@pytest.mark.parametrize(
    "page",
    [
        "<div class='k'><div>Title</div><div>{0}</div><div>{1}</div></div><div>Imprint</div>",
        "<table><tr><td>Offer</td><td><b>Title</b><br><br>{0}<br><br>{1}</td></tr><tr><td>Imprint</table>",
        "<main><article><h1>Title</h1><p>{0}<p>{1}</article><div><h3>Responses</h3><p>{1}</div></main>",
        "<div class='post'><header><h1>Title</h1></header><p>{0}<p>{1}</div><div><article>Teaser</article></div>",
        "<div class='sidebar-left'><div><h2>Title</h2><p>{0}<p>{1}</div><div class='sidebar'>Offer</div></div>",
    ],
    ids=[
        "boxes as paragraphs",
        "layout table",
        "beside the article",
        "teaser",
        "misleading wrapper",
    ],
)
def test_extracts_article_from_single_page(page):
    outline = parse_outline(page.format("Short.", LEGAL_BOILERPLATE))
    keep_mask = BranchScores(outline, [NodeImportance()] * len(outline.parents)).kept(
        0.5
    )
    article_blocks = [
        text
        for node, text in zip(outline.holders, outline.texts, strict=True)
        if keep_mask[node]
    ]
    assert article_blocks == ["Title", "Short.", LEGAL_BOILERPLATE.strip()]


HTML_FRAGMENTS = "<p> </p> <div class=ad> </div> <a> </a> <td> <tr> <li> <h1> <br> <svg> </svg> <b role=main> </b> x & < <!--"


@examples(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(HTML_FRAGMENTS.split()), max_size=25).map(
        " ".join
    )
)
def test_branch_scoring_handles_malformed_html(page):
    outline = parse_outline(page)
    assert len(
        BranchScores(outline, [NodeImportance()] * len(outline.parents)).kept(0.5)
    ) == len(outline.parents)


def test_extracts_full_text_from_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    expected = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "no url", "just text", "just text"),
        (3, "http://a.example/", "<nav>only a menu</nav>", ""),
        *[(4, "http://a.example/", "<p>twice</p>", "twice")] * 2,
        (4, None, "<div>" * 5000 + "deep", "deep"),
        (5, "http://a.example/", "<p>" + long_text.replace("\n", "<p>"), long_text),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [row[:3] for row in expected])
    )
    assert collect_multiset(extract_main_text(pages_df)) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_returns_article_element_text_for_sample_pages(spark, sample_tables):
    expected = []
    for page_id, url, page in query_rows(
        sample_tables, "SELECT page_id, url, html FROM pages"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_multiset(
        queries.page_main_text(spark, sample_tables)
    ) == to_multiset(expected)
