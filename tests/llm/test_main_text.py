"""Test article extraction across HTML page layouts. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import main_text as extraction
from candlemill.llm import queries
from candlemill.llm.main_text import (
    extract_main_text,
    extract_page_text,
    smooth_ratios,
    two_cluster_threshold,
)
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_tuples,
)
from tests.support import make_dataframe

FIRST = generate_text(120, 1)
SECOND = generate_text(90, 2)
ASIDE = generate_text(25, 3)
LIST = "<ul><li>one<li>two</ul>"
BODY = f"<h1>A title</h1><p>{FIRST}<h2>Part</h2><p>Short.{LIST}<p>{SECOND}</p><p>End."
ARTICLE = f"A title\n{FIRST}\nPart\nShort.\none\ntwo\n{SECOND}\nEnd."
LINKS = "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(6))
COMMENT = f"<div><b>A reader</b><p>{generate_text(150, 4)}</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section id='comments'><article>{COMMENT * 4}</article></section></main>"
    f"<aside><p>{ASIDE}</aside><footer>{ASIDE}</footer>",
    "named": f"<body class='sidebar'><div id=cookieNotice>{ASIDE}</div><div class='post tag-ads'>"
    f"{BODY}</div><div class='comment-list'>{COMMENT * 4}</div><div id='footer'>{ASIDE}</div>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>We use cookies.</div><div>{BODY}</div>"
    f"<div><ul>{LINKS}</ul></div><div><span>All</span> <span>rights</span> reserved</div>",
    "unnamed comments": f"<div class='x1'><p>{ASIDE}</div><div class='x2'>{BODY}</div>"
    f"<div class='x3'>{COMMENT * 6}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>Buy now<tr><td>Small print</table>",
    "inside a form": f"<form><div class='menu'>{LINKS}</div><div>{BODY}</div><input></form>",
    "interrupted": "<article>"
    + BODY.replace(
        "<h2>", f"<div class='ad'>{ASIDE}</div><form>Join<button>Go</button></form><h2>"
    )
    + f"<script>a = '<p>b'</script><ul>{LINKS}</ul><p hidden>Secret<footer>Tags</footer></article>",
    "title apart": f"<div><ul>{LINKS}</ul></div><div><div class='a'>"
    + BODY.replace("</h1>", "</h1></div><div class=b>").replace(
        "<h2>", "</div><div class=b><h2>"
    )
    + "</div></div><div class='c'>Imprint</div>",
    "own header": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}</article><p>Legal",
    "only divisions": f"<div><ul>{LINKS}</ul></div><div><div><div>"
    + ARTICLE.replace("\n", "</div><div>")
    + f"</div></div><div>{ASIDE}</div></div>",
    "named like chrome": "<div id=header><h1>Site</h1></div><div class='sidebar-left'><main>"
    f"<div class=post-header>{BODY.replace('</h1>', '</h1></div>')}</main></div>",
    "bare": BODY,
}


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=list(LAYOUTS))
def test_extracts_full_article_without_boilerplate(page):
    assert (
        extract_page_text(f"<title>Tab</title><style>p {{}}</style>{page}") == ARTICLE
    )


LEAD = f"<h1>A title</h1><p>{FIRST}</p>"
PART = f"<h2>Part</h2><p>{SECOND}</p>"
MULTI_CONTAINER_LAYOUTS = {
    "sections": f"<main><section>{LEAD}</section><section>{PART}</section></main>",
    "many sections": f"<section>{LEAD}</section>" + f"<section>{PART}</section>" * 30,
    "lead and body": f"<div class=a>{LEAD}</div><div class=b><p>{SECOND}<p>End.</div>",
    "short lead": f"<div class=a><h1>A title</h1><p>{ASIDE}</div><div class=b>{PART * 9}</div>",
    "lead apart": f"<div><h1>A title</h1></div><div class=a>{ASIDE}</div><div class=b>{PART}</div>",
    "wrapped lead": f"<div><div>{LEAD}</div><p>Today</div><div class=b>{PART}</div>",
    "wrapped sections": f"<div>{LEAD}</div><div class=b>{f'<div>{PART}</div>' * 3}</div>",
    "wrapped paragraphs": f"<div>{LEAD}</div><div class=b>{f'<div>{SECOND}</div>' * 3}</div>",
    "loose body": f"<div>{LEAD}</div><p>{SECOND}<p>End.",
    "sparse middle": f"<div>{LEAD}</div><div class=a>{LIST}</div><div class=b>{PART}</div>",
    "sparse end": f"<section>{LEAD}</section><section><h2>Part</h2>{LIST}</section>",
    "small end": f"<div>{LEAD}{f'<p>{FIRST}' * 20}</div><div class=b><p>{SECOND}</div>",
}


@pytest.mark.parametrize(
    "chrome", ["", f"<nav>{LINKS}</nav>"], ids=["alone", "between menus"]
)
@pytest.mark.parametrize(
    "page", MULTI_CONTAINER_LAYOUTS.values(), ids=list(MULTI_CONTAINER_LAYOUTS)
)
def test_extracts_article_spanning_multiple_containers(page, chrome):
    blocks = filter(None, re.split("<[^>]*>", page))
    assert extract_page_text(f"{chrome}{page}{chrome}") == "\n".join(blocks)


def test_extraction_skips_boilerplate_and_stops_before_comments():
    page = (
        f"<div class=a>{LEAD}</div><div><ul>{LINKS}</ul></div><div class=ad>{ASIDE}</div>"
        f"<div class=b>{PART}</div><div class=c>{COMMENT * 3}</div><div class=d>Imprint</div>"
    )
    assert extract_page_text(page) == f"A title\n{FIRST}\nPart\n{SECOND}"


@pytest.mark.parametrize("wrapper", ["main", "div"])
def test_tag_ratios_find_body_outside_title_only_article(wrapper):
    page = f"<article><h1>A title</h1><p>Today</article><div>{PART}</div><div>{COMMENT * 3}</div>"
    assert (
        extract_page_text(f"<{wrapper}>{page}</{wrapper}>")
        == f"A title\nToday\nPart\n{SECOND}"
    )


def test_text_dense_div_takes_precedence_over_title_only_article():
    page = f"<div>{BODY}</div><article><h1>Next</h1></article>"
    assert extract_page_text(page) == f"{ARTICLE}\nNext"


def test_prefers_article_tag_among_text_dense_containers():
    dense_div = f"<div><h1>Site</h1><p>{FIRST}</div>"
    assert (
        extract_page_text(f"{dense_div}<article>{BODY}</article>{dense_div}") == ARTICLE
    )


def test_extracts_short_article_after_long_notice():
    page = f"<div><p>{FIRST}</div><article><h1>A title</h1>{LIST}</article>"
    assert extract_page_text(page) == "A title\none\ntwo"


BOILERPLATE_INSERTS = {
    "comment property": f"<div itemprop=comment><p>{ASIDE}</div>",
    "comment type": f"<div itemscope itemtype='https://schema.org/Comment'><p>{ASIDE}</div>",
    "counted comments": f"<div><h3>6 Comments</h3>{COMMENT * 6}</div>",
    "replies": f"<section><h2>2 responses to A title</h2>{COMMENT * 2}</section>",
    "labelled advert": f"<section aria-label=Advertisement><p>{ASIDE}</section>",
    "captioned advert": f"<div><small>Sponsored content</small><p>{ASIDE}</div>",
    "advert slot": f"<ins data-ad-slot=1>{ASIDE}</ins>",
    "teasers": f"<div><h3>Related articles:</h3><p>{ASIDE}</div>",
    "hidden from readers": f"<div aria-hidden=true><p>{ASIDE}</div>",
}


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "insert", BOILERPLATE_INSERTS.values(), ids=list(BOILERPLATE_INSERTS)
)
def test_removes_embedded_boilerplate_without_class_names(wrapper, insert):
    assert (
        extract_page_text(
            f"<{wrapper}>{BODY.replace('<h2>', f'{insert}<h2>')}</{wrapper}>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "heading", ["Responses", "Comments on the law", "Advertisement in Rome"]
)
def test_keeps_section_with_boilerplate_like_heading(heading):
    section = f"<section aria-label='{heading}'><h2>{heading}</h2><p>{ASIDE}</section>"
    assert (
        extract_page_text(f"<article>{BODY}{section}</article>")
        == f"{ARTICLE}\n{heading}\n{ASIDE}"
    )


def test_keeps_article_behind_dialog_or_below_empty_ad():
    assert (
        extract_page_text(f"<div aria-hidden=true>{BODY}</div><dialog>{ASIDE}</dialog>")
        == ARTICLE
    )
    page_with_ad = f"<h1>A title</h1><div><p>Advertisement<p>{FIRST}<p>{SECOND}</div>"
    assert extract_page_text(page_with_ad) == f"A title\n{FIRST}\n{SECOND}"


def test_comment_count_above_article_is_not_treated_as_comment_section():
    page = f"<h1>A title</h1><div><p>12 comments<p>{FIRST}<p>{SECOND}</div>"
    assert extract_page_text(page).endswith(f"{FIRST}\n{SECOND}")


def test_tag_ratios_find_article_without_title_or_markers():
    page = LAYOUTS["unnamed"].replace("<h1>A title</h1>", "")
    assert extract_page_text(page) == ARTICLE.removeprefix("A title\n")


NON_BOILERPLATE_BLOCKS = [
    *(
        f"<section id={name}>{PART}</section>"
        for name in ("social-impact", "related-work")
    ),
    f"<div class='market-share wide'>{PART}</div>",
    f"<section id=cookies><h2>Cookies</h2><p>{SECOND}</p></section>",
    "<p>It closed at <span class=share-price>42 dollars</span> today.</p>",
    "<p>It was <span class=sponsored>paid for</span> in full.</p>",
    "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
    "<pre><span class=comment># only a remark</span></pre>",
    f"<header><h2>Part</h2></header><p>{SECOND}</p>",
    f"<section><header><h2>Part</h2></header><p>{SECOND}</p></section>",
    "<p>See <a href=x>the full council report</a> and <a href=y>the minority opinion</a>.</p>",
    "<h2><a href=#a>First heading</a></h2><h3><a href=#b>Second heading</a></h3>",
]


def extract_text_blocks(page):
    return "\n".join(
        filter(None, re.split("<[^>]*>", re.sub(r"</?(a|span|code)\b.*?>", "", page)))
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "insert", NON_BOILERPLATE_BLOCKS, ids=range(len(NON_BOILERPLATE_BLOCKS))
)
def test_keeps_article_text_with_boilerplate_like_markup_or_links(wrapper, insert):
    page = f"<{wrapper}>{LEAD}{insert}<p>{ASIDE}</p></{wrapper}>"
    assert extract_page_text(f"<nav>{LINKS}</nav>{page}") == extract_text_blocks(page)


@pytest.mark.parametrize("n_paragraphs", [1, 5, 6])
@pytest.mark.parametrize("wrapper", ["form", "div class=content-sidebar-wrap"])
def test_extracts_untitled_article_of_any_length_from_boilerplate_like_wrapper(
    wrapper, n_paragraphs
):
    body = "<h2>Part</h2>" + f"<p>{FIRST}</p>" * n_paragraphs
    page = f"<header><h1>Site</h1></header><{wrapper}><input type=hidden>{body}"
    assert extract_page_text(page) == extract_text_blocks(body)


def test_removes_non_wrapper_forms_regardless_of_size():
    page = f"<div><h1>A title</h1>Short.<form><p>{FIRST}</form></div>"
    assert extract_page_text(page) == "A title\nShort."
    assert (
        extract_page_text("<form><p><label>Name</label><p>Password <input></form>")
        == ""
    )


@pytest.mark.parametrize(
    "after",
    [f"<p>{ASIDE}</p><button>Fine</button>", f"<h3>Kommentare</h3>{COMMENT}"],
    ids=range(2),
)
def test_removes_unmarked_notice_or_single_comment_after_article(after):
    assert (
        extract_page_text(f"<div class=a>{BODY}</div><div class=b>{after}</div>")
        == ARTICLE
    )


def make_non_semantic_page(layout, seed):
    """Return a page with no semantic tags, classes or ids, plus its article's word counts."""
    rng = random.Random(seed)

    def random_words(prefix, min_words, max_words):
        return [
            f"{prefix}{rng.randrange(10**4)}"
            for _ in range(rng.randint(min_words, max_words))
        ]

    def make_boilerplate(tag, n_lines):
        lines = (
            "".join(f"<b>{word}</b> " for word in random_words("x", 8, 30))
            for _ in range(n_lines)
        )
        return "".join(f"<{tag}>{line}</{tag}>" for line in lines)

    blocks = (
        [f"<h1>{' '.join(random_words('w', 3, 8))}</h1>"] if rng.random() < 0.5 else []
    )
    for _ in range(rng.randint(2, 9)):
        templates = (
            "",
            "",
            "<h2>{}</h2>",
            "<ul><li>{0}<li>{0}</ul>",
            "<p><i>{}</i>.</p>",
        )
        blocks += rng.choice(templates).format(" ".join(random_words("w", 1, 5))), "<p>"
        blocks += (
            " ".join(random_words("w", 15, 110)),
            f" <a href=x>{random_words('w', 1, 1)[0]}</a></p>",
        )
    article = "".join(blocks)
    menu = f"<ul>{LINKS}</ul>"
    parts = {
        "ticker": make_boilerplate("p", rng.randint(3, 30)),
        "small": make_boilerplate("div", 3),
    }
    return layout.format(article=article, menu=menu, **parts), Counter(
        re.findall(r"w\d+", article)
    )


def precision_and_recall(layout):
    n_correct = n_extracted = n_expected = 0
    for seed in range(60):
        page, expected = make_non_semantic_page(layout, seed)
        extracted = Counter(re.findall(r"\w+", extract_page_text(page)))
        n_correct += (extracted & expected).total()
        n_extracted = n_extracted + extracted.total()
        n_expected = n_expected + expected.total()
    return n_correct / n_extracted, n_correct / n_expected


NON_SEMANTIC_LAYOUTS = {
    "columns": "<div>{menu}</div><div>{article}</div><div>{ticker}</div><div>{small}</div>",
    "sidebar first": "<div><div>{menu}{ticker}</div><div><div>{article}</div></div></div>{small}",
    "table": "<table><tr><td>{menu}<td>{article}<td>{ticker}<tr><td>{small}</table>",
    "flat": "{small}{menu}{article}{menu}{small}",
}


@pytest.mark.parametrize(
    "layout", NON_SEMANTIC_LAYOUTS.values(), ids=list(NON_SEMANTIC_LAYOUTS)
)
def test_extraction_from_non_semantic_pages_depends_on_tag_ratios(layout, monkeypatch):
    assert min(precision_and_recall(layout)) > 0.95
    monkeypatch.setattr(
        extraction, "tag_ratios", lambda page, prose: np.full(len(prose), 50.0)
    )
    assert min(precision_and_recall(layout)) < 0.9


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> a&amp;lt;b &#233;&euro;\n\t<b>c</b><i>d</i> <a href=x>e</a> f<!-- no -->g<br>h </p>"
    assert extract_page_text(page) == "a&lt;b é€ cd e fg\nh"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<nav>{LINKS}</nav><div><ul>{LINKS}</ul></div><footer>{ASIDE}</footer>"
        )
        == ""
    )


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = smooth_ratios(
        np.array([1, 1, 1, 1, 300, 400, 1, 500, 300, 1, 1, 1, 1]), 1.0
    )
    assert np.flatnonzero(ratios >= two_cluster_threshold(ratios)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


fragments = st.sampled_from(
    "<p> </p> <div> </div> <h1> </h1> <li> <td> <tr> <nav> <article> </article> <a\thref=x> </a>"
    " <br/> <svg> </svg> <script> <![x <!-- --> <? < </> & &#x110000; &#xD800; <p\thidden> word"
    " \x00".split(" ")
)


@settings(deadline=None, max_examples=500)
@given(st.lists(fragments | st.text(max_size=4), max_size=30))
def test_handles_malformed_html(parts):
    lines = extract_page_text("".join(parts)).encode().decode().splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_preserves_rows_for_edge_case_pages(spark):
    pages = {
        None: "",
        "": "",
        "no markup": "no markup",
        "<p>&#" + "9" * 5_000 + ";": "�",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{FIRST}" * 3_000: "\n".join([FIRST] * 3_000),
    }
    rows = [(None, page, "old") for page in pages] * 2
    df = make_dataframe(spark, rows, "page_id long, html string, text string").coalesce(
        2
    )
    assert collect_sorted_tuples(extract_main_text(df), "text") == sort_rows(
        zip([*pages.values()] * 2)
    )
    assert extract_main_text(df.limit(0)).isEmpty()


def test_page_texts_query_matches_reference(spark, data_dir):
    def extract_article(page):
        body = "".join(re.findall("(?s)<article>.*</article>", page or ""))
        blocks = re.split("<p>|<br>|</h1>", body)
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    texts = [
        (row, extract_article(row["html"]))
        for row in read_parquet_rows(data_dir, "pages")
    ]
    expected = [(row["page_id"], row["url"], text, len(text)) for row, text in texts]
    assert collect_sorted_tuples(queries.page_texts(spark, data_dir)) == sort_rows(
        expected
    )
