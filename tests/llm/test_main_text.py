"""Tests for main text extraction: maximum subarray search and accuracy on synthetic pages."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from handover.llm.main_text import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
)
from handover.llm.queries import html_extraction
from tests.llm.corpus import generate_prose, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"

TAGS = [
    "a",
    "article",
    "b",
    "br",
    "div",
    "h1",
    "h2",
    "li",
    "main",
    "nav",
    "p",
    "script",
    "ul",
]
HTML_FRAGMENTS = [
    "word ",
    "many words " * 8,
    "\n",
    "<",
    "&",
    "<!--",
    "-->",
    "<div class='post",
]

LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{menu}</nav></header><div>{short}</div><main>
        <article><header><h1>{title}</h1></header>{first}<aside>{short}</aside>
        <div class="ad-slot">{short}</div>{rest}<footer>{short}</footer></article>
        <section>{comments}</section></main><footer>{short}""",
    "named": """<div id="topNav">{menu}</div><div class="page has-sidebar"><div class="post">
        <div class="post-header"><h1>{title}</h1></div>{first}<form><label>{short}</label></form>
        {rest}</div><div class="sidebar"><p>{long}</p></div></div>
        <div id="comments">{comments}</div><p class='cookie-notice'>{long}""",
    "opaque": """<div class="x1">{menu}</div><div class="x2"><div>{short}</div></div>
        <div class="x3"><h1>{title}</h1>{first}{rest}</div><div class="x4">{menu}</div>
        <div class="x5">{comments}</div>""",
    "table": """<table><tr><td>{menu}</td><td><h2>{title}</h2>{first}{rest}</td></tr>
        <tr><td><a href="/">{short}</a></td><td><font>{short}</font></td></tr></table>""",
}


def generate_page(rng, layout):
    """Return the HTML of a random page and its expected main text."""
    title, *lines = [
        generate_prose(rng, rng.randint(2, 60 if i else 8))
        for i in range(rng.randint(4, 9))
    ]
    comment_template = (
        "<div><div><a href='/u'>{}</a> <span>today</span></div><p>{}</p></div>"
    )
    html = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{lines[0]}</p>",
        rest="".join(f"<p>{line}</p>\n" for line in lines[1:]),
        menu="<ul>"
        + "".join(f"<li><a href='/'>{generate_prose(rng, 2)}</a>" for _ in range(6))
        + "</ul>",
        comments="".join(
            comment_template.format(generate_prose(rng, 1), generate_prose(rng, 25))
            for _ in range(rng.randint(0, 4))
        ),
        short=generate_prose(rng, 6),
        long=generate_prose(rng, 50),
    )
    return f"<html><body>{html}</body></html>", "\n".join([title, *lines])


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[i] for i in max_sum_subarray(scores)) == max(sums)


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("<nav>only a menu</nav>", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (
            "<p> a\n\t b&nbsp;&amp;amp; &#x1F642;&eacute;&lt;i&gt; </p>",
            "a b &amp; 🙂é<i>",
        ),
        (
            "<p>un<b>bro</b>ken <a title='a>b' href=x>link</a><br>next<p>last",
            "unbroken link\nnext\nlast",
        ),
        (
            "<title>t</title><SCRIPT>'</p>x'</SCRIPT><style>p{}</style><p>a<!-- <p>b -->c",
            "ac",
        ),
        ("<p class=ad>buy<p>story<p hidden>no<p style='display: none'>no", "story"),
        ("<form><h1>Title</h1><p>All in one form</p></form>", "Title\nAll in one form"),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul></article><div>other words here</div>",
            "T\na\nb",
        ),
        (
            "<article>one<aside>no</aside>two<article>a reply</article></article>",
            "one\ntwo",
        ),
        ("<div>first</div><div>equal</div>", "first"),
        ("</div></b><p>cut off <a href='", "cut off"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
    ],
)
def test_extracts_expected_text_from_small_pages(html, text):
    assert extract_page_text(html, TokenWeights()) == text


@pytest.mark.parametrize(
    "middle",
    [
        "<ul><li>a<li>b</ul>",
        "<table><tr><td>a<td>b</table>",
        "<div>a</div><div>b</div>",
    ],
)
def test_dense_markup_does_not_split_unmarked_article(middle):
    first = generate_prose(random.Random(1), 30)
    last = generate_prose(random.Random(2), 4)
    html = f"<div>Buy now</div><div><h1>T</h1><p>{first}</p>{middle}<p>{last}</p></div><div>Bye"
    assert extract_page_text(html, TokenWeights()) == f"T\n{first}\na\nb\n{last}"


@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
            ]
        )
    )
)
def test_malformed_html_returns_whitespace_normalized_lines(fragments):
    text = extract_page_text("".join(fragments * 3), TokenWeights())
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_weights_fitted_on_markup_labels_generalize_to_other_layouts(spark, tmp_path):
    rng = random.Random(3)
    pages = [
        (layout, *generate_page(rng, layout)) for layout in LAYOUTS for _ in range(50)
    ]
    rows = [(i, layout, html) for i, (layout, html, _) in enumerate(pages)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    actual = html_extraction(spark, str(tmp_path)).collect()
    assert all(row.n_chars == len(row.text) for row in actual)
    exact_matches = Counter(
        row.url for row in actual if row.text == pages[row.page_id][2]
    )
    assert all(exact_matches[layout] >= 45 for layout in LAYOUTS), exact_matches


@pytest.fixture(scope="module")
def learnt(spark):
    rng = random.Random(3)
    rows = [(i, "", generate_page(rng, "semantic")[0]) for i in range(100)]
    return fit_weights(label_by_markup(spark.createDataFrame(rows, SCHEMA)))


@pytest.mark.parametrize(
    "layout",
    [
        "<div>Home</div>{title}<article>{one}{two}</article><div>Bye</div>",
        "<article>{title}{one}</article><div class=ad>Buy</div><article>{two}</article>",
        "{title}<article>{one}</article><article>{two}</article><article><a>Next</a> up</article>",
        "{title}<div class='layout has-sidebar'>{one}{two}<div class=sidebar>Buy</div></div>",
        "{title}<div class='text share-enabled'>{one}{two}</div><div id=comments>{more}</div>",
        "{title}{one}{two}<div id=comments>{more}</div>",
        "<article>{title}{one}{two}</article><div class=sidebar>{more}</div>",
        "<div class=post>{title}{one}{two}</div><div class=sidebar>{more}</div>",
    ],
)
def test_extracts_full_article_without_boilerplate(learnt, layout):
    first, second, boilerplate = (
        generate_prose(random.Random(n), n) for n in (30, 40, 300)
    )
    html = layout.format(
        title="<h1>The title</h1>",
        one=f"<p>{first}</p>",
        two=f"<p>{second}</p>",
        more=f"<p>{boilerplate}</p>",
    )
    for weights in (TokenWeights(), learnt):
        assert (
            extract_page_text(f"<body>{html}</body>", weights)
            == f"The title\n{first}\n{second}"
        )


def test_extracts_long_text_outside_article_tag(learnt):
    body_text = generate_prose(random.Random(1), 300)
    html = f"<body><article><h1>The title</h1><p>In brief</p></article><p>{body_text}</p></body>"
    assert body_text in extract_page_text(html, learnt)


def test_manual_labels_change_extracted_text(spark):
    rng = random.Random(3)
    lines = [[generate_prose(rng, n) for n in (20, 2, 2, 2)] for _ in range(40)]
    pages = [
        (
            i,
            f"<p>{a}</p><div>{b}</div><div>{c}</div><hr><pre>{d}</pre>",
            f"{a}\n{b}\n{c}",
        )
        for i, (a, b, c, d) in enumerate(lines)
    ]
    weights = fit_weights(
        spark.createDataFrame(pages[:30], "page_id long, html string, text string")
    )
    for _, html, text in pages[30:]:
        assert (
            extract_page_text(html, weights)
            == text
            != extract_page_text(html, TokenWeights())
        )


def test_handles_edge_case_rows_long_pages_and_conflicting_columns(spark):
    long_page = "<article>" + "<div><p>many words</p>" * 20_000
    rows = [(1, None, None), (1, None, None), (None, "u", ""), (2, "u", long_page)]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "text")
    actual = extract_main_text(
        pages_df, fit_weights(label_by_markup(pages_df))
    ).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "\n".join(["many words"] * 20_000),
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], SCHEMA)
    assert (
        extract_main_text(pages_df, fit_weights(label_by_markup(pages_df))).collect()
        == []
    )
