import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm.dom import align_trees, parse_html
from stockflow.llm.html_extraction import (
    extract_main_text,
    induce_wrappers,
    page_structures,
)
from stockflow.llm.queries import page_texts
from stockflow.llm.templates import (
    Template,
    outline,
    parse_without_boilerplate,
    serialize_tree,
    deserialize_tree,
)
from tests.llm.support import to_multiset, pages, prose

# Synthetic layouts. In the first, boilerplate can only be detected by comparing multiple pages.
NON_SEMANTIC_LAYOUT = """<div><div><a href=/>Home</a> <a href=/n>{teaser}</a></div><div>{fixed}</div></div>
<div class=c1>{teaser}</div><div class=c2><h1>{title}</h1>{body}<p>Follow us for more.</div>
<div class=c3><div><p>{comment}</div><div><p>{teaser}</div></div><div>{fixed}</div>"""
SEMANTIC_LAYOUT = """<header><h1>The Site</h1></header><div id=cookie-notice>{fixed}</div><form><main>
<article><header><h1>{title}</h1><span>by somebody</span></header><div class=text>{body}
<aside>{teaser}</aside><div class="box advert">{teaser}</div></div></article>
<section id=comments><p>{comment}</p></section></main></form><form>Search <input></form>"""
TABLE_LAYOUT = """<table><tr><td><a href=a>One</a><br><a href=b>{teaser}</a><td><h1>{title}</h1>
<div>{body}</div><td>{teaser}<tr><td>{fixed}</table>"""


def make_site_pages(layout, host, num_pages, first_id=0):
    """Yield ``(page row, expected text)`` pairs for a synthetic site."""
    for page_id in range(first_id, first_id + num_pages):
        title = prose(page_id, 5)
        paragraphs = [prose(100 * page_id + n, 60) for n in range(2 + page_id % 17)]
        page = layout.format(
            title=title,
            body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
            fixed=prose(-1, 150),
            teaser=prose(page_id + 0.1, 8),
            comment=prose(page_id + 0.2, 70),
        )
        expected_text = " ".join(" ".join([title, *paragraphs]).split())
        yield (page_id, host and f"https://{host}/{page_id}", page), expected_text


def build_template(page):
    return Template(outline(serialize_tree(parse_without_boilerplate(page))))


def extract_single_page(page):
    template = build_template("")
    return template.extract(parse_without_boilerplate(page), (), template.slot({}))


def assert_extracts(spark, cases, wrappers_df=None):
    extracted_df = extract_main_text(
        pages(spark, [row for row, _ in cases]), wrappers_df
    )
    assert to_multiset(extracted_df) == Counter((*row[:2], text) for row, text in cases)


def test_extracts_article_text_from_sample_pages(spark, sample):
    expected = Counter()
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(page_texts(spark, sample)) == expected


def test_induces_one_wrapper_per_host(spark, as_on_a_cluster):
    layouts = {
        "a.example": NON_SEMANTIC_LAYOUT,
        "b.example": SEMANTIC_LAYOUT,
        "c.example": TABLE_LAYOUT,
    }
    cases = [
        case
        for host, layout in layouts.items()
        for case in make_site_pages(layout, host, 20)
    ]
    assert "Follow us" in extract_single_page(cases[5][0][2])
    assert_extracts(spark, cases)


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    distinct_cases = list(make_site_pages(NON_SEMANTIC_LAYOUT, "a.example", 8))
    single_page_cases = list(make_site_pages(SEMANTIC_LAYOUT, "b.example", 1))
    assert_extracts(
        spark, [*distinct_cases, *distinct_cases[:1] * 40, *single_page_cases * 10]
    )


def test_wrappers_apply_to_unseen_pages_with_fallback_for_other_layouts(spark):
    wrappers_df = induce_wrappers(
        pages(
            spark,
            [row for row, _ in make_site_pages(NON_SEMANTIC_LAYOUT, "a.example", 8)],
        )
    )
    unseen_cases = [
        *make_site_pages(NON_SEMANTIC_LAYOUT, "A.example:80", 5, 50),
        *make_site_pages(SEMANTIC_LAYOUT, "a.example", 2, 60),
    ]
    assert_extracts(
        spark,
        [*unseen_cases, *make_site_pages(SEMANTIC_LAYOUT, "new.example", 1, 70)],
        wrappers_df,
    )


def test_page_structure_size_does_not_grow_with_text_length(spark):
    short_page, long_page = (
        f"<h1>Title</h1><p>{'word ' * count}" for count in (1, 10_000)
    )
    rows = [
        (1, "http://a.example", short_page),
        (2, "http://a.example", long_page),
        (3, None, long_page),
    ]
    structures = [row.shape for row in page_structures(pages(spark, rows)).collect()]
    assert len(structures) == 2 and all(
        len(structure) < 100 and "word" not in structure for structure in structures
    )


def test_handles_edge_case_pages(spark):
    large_page = "<article>" + "<p>word" * 30_000
    cases = [
        ((1, "http://a.example", None), ""),
        ((1, "http://a.example", None), ""),
        ((None, "http://a.example", ""), ""),
        ((2, "no url", "just text"), "just text"),
        ((3, "http://a.example", "<div>" * 20_000 + "deep"), "deep"),
        ((4, "http://b.example", large_page), " ".join(["word"] * 30_000)),
        (
            (5, "http://b.example", large_page.replace("word", "term")),
            " ".join(["term"] * 30_000),
        ),
        *make_site_pages(SEMANTIC_LAYOUT, None, 2, 10),
    ]
    assert_extracts(spark, cases)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600; &copy<p>1 < 2", "a &lt; b 😀 © 1 < 2"),
        ("<p>un<b>broken</b>\n <a href='x>y'>word</a><br>next", "unbroken word next"),
        ("<script>'</p>'</script><!-- <p>no --><P>yes<style>p{}</style>", "yes"),
        ("<p>a <span hidden><span>b</span> c</span>d<button>e</button>", "a d"),
        ("<p>seen<!-- never closed", "seen"),
        (
            "<article><h1>T</h1><ul><li>one<li>two</ul><p>end</article><p>after",
            "T one two end",
        ),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="overlong reference"),
    ],
)
def test_extracts_text_from_markup(page, text):
    assert extract_single_page(page) == text


def test_alignment_preserves_order_and_prefers_matching_text():
    left_tree = parse_html("<h1>a</h1><div><p>b<p>fixed</div><ul><li>c<li>d</ul>")
    right_tree = parse_html("<ul><li>x</ul><div><p>y<p>z<p>fixed</div>")
    pairs = {
        (left.text, right.text)
        for left, right in align_trees(left_tree, right_tree)
        if left.text
    }
    assert pairs == {("b", "y"), ("fixed", "fixed")}


HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <nav> </nav> <li> <h1> <article> <header> < x &".split(),
    '="',
]


@settings(deadline=None)
@given(*[st.lists(st.sampled_from([*HTML_FRAGMENTS, "<a href>"])).map("".join)] * 2)
def test_alignment_handles_arbitrary_malformed_html(seed_page, page):
    template = build_template(seed_page)
    evidence = list(template.evidence(parse_without_boilerplate(page)))
    assert (
        list(
            template.evidence(
                deserialize_tree(serialize_tree(parse_without_boilerplate(page)))
            )
        )
        == evidence
    )
    varying_chars = {node_id: num_chars for node_id, _, num_chars in evidence}
    text = template.extract(
        parse_without_boilerplate(page), (), template.slot(varying_chars)
    )
    assert text == " ".join(text.split()) and text.count("x") <= page.count("x")
