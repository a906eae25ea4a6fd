"""Test HTML main-text extraction on synthetic sites with known article text."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_by_key, make_df
from tests.llm import corpus
from tests.llm.corpus import prose, sample_dir, sample_rows
from tickerframe.llm import queries
from tickerframe.llm.html_extraction import extract_main_text, infer_wrappers
from tickerframe.llm.html_tokens import parse_page
from tickerframe.llm.wrappers import Wrapper

SCHEMA = "page_id long, url string, html string"
MENU = "<a href='/'>Home</a> | <a href='/news'>All the news</a>"
LEGAL_TEXT = prose(999, 300)

MARKED_LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{headline}{body}</article>"
    "<section id=comments>{comments}</section></main><aside><p>{other}</p></aside><footer>{legal}</footer>",
    "named": "<div class=cookie-notice><p>{legal}</div><div class='page has-sidebar'><div id=mainMenu>{menu}</div>"
    "<div class=post>{headline}<div class=ad>{other}</div>{body}<form><p>Your name<input></form></div>"
    "<div class=sidebar><p>{other}</p></div></div>",
    "article header": "<article><header>{headline}</header><div>{body}</div><footer>{other}</footer></article>",
    "inside a form": "<form id=all><div class=nav>{menu}</div><div>{headline}{body}</div></form>",
    "headline apart": "<div class=q>{menu}</div><div class=r>{headline}</div><div class=s>{body}</div>",
    "site name first": "<div class=t><h1>Site</h1><p>Since 1900</p></div><div class=u>{headline}{body}</div>",
    "flat": "{menu}{headline}{body}<p hidden>{other}</p><ul><li><a href=x>{other}</a></ul>",
}
UNMARKED_LAYOUTS = {
    "opaque": "<div class=k>{menu}</div><div class=l><p>{legal}</p></div><div class=m><div class=n>{headline}{body}"
    "<div class=o>Tell your friends</div></div><div class=p><p>{other}</p></div><div class=q>{comments}</div></div>",
    "nameless": "<div><h1>Site</h1></div><div><p>{legal}</p></div>{headline}<div>{body}</div><div><p>Imprint</p></div>",
    "table": "<table><tr><td>{menu}<td>{headline}{body}<td>{other}<tr><td><p>{legal}</table>",
    "fixed paragraph": "<div class=c>{headline}{body}<p>Thank you for reading.</p></div>",
}


def site(layout: str, n_pages: int) -> list[tuple[str, str]]:
    """Generate (HTML, article text) pairs. A page's comments are often longer than its article."""
    pages = []
    for n in range(n_pages):
        blocks = [
            prose(100 * n, 6),
            *(prose(100 * n + 1 + block, 40) for block in range(1 + n % 4)),
        ]
        comment_data = [(prose(n + k, 2), prose(n * k + 7, 25)) for k in range(n)]
        comments = "".join(
            f"<div class=z><div>{author}</div><p>{comment}</div>"
            for author, comment in comment_data
        )
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        parts = {
            "headline": f"<h1>{blocks[0]}</h1>",
            "body": body,
            "comments": comments,
            "other": prose(5000 + n, 30),
        }
        pages.append(
            (layout.format(menu=MENU, legal=LEGAL_TEXT, **parts), "\n".join(blocks))
        )
    return pages


def build_wrapper(*sources: str) -> Wrapper:
    wrapper = Wrapper()
    for source in sources:
        wrapper.align_page(parse_page(source))
    return wrapper


def assert_extracts_articles(wrapper: Wrapper, pages: list[tuple[str, str]]) -> None:
    assert [wrapper.main_text(parse_page(source)) for source, _ in pages] == [
        text for _, text in pages
    ]


def extract_single_page(source: str) -> str:
    return build_wrapper(source).main_text(parse_page(source))


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_extracts_articles_from_every_layout(spark, broadcast_bytes):
    pages = [
        (f"https://site{host}.example/{n}", *page)
        for host, layout in enumerate(
            [*MARKED_LAYOUTS.values(), *UNMARKED_LAYOUTS.values()]
        )
        for n, page in enumerate(site(layout, 8))
    ]
    pages_df = make_df(
        spark, [(n, url, source) for n, (url, source, _) in enumerate(pages)], SCHEMA
    ).repartition(5)
    extracted = extract_main_text(pages_df, broadcast_bytes=broadcast_bytes).collect()
    assert {row.url: row.text for row in extracted} == {
        url: text for url, _, text in pages
    }


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=c>{}</div>"])
@pytest.mark.parametrize(
    "inner",
    [
        "<section id=discussion><p>{own}</p></section>",
        "<section id=related-work><p>Earlier work.</p></section>",
        "<p class=share-price>{own}</p>",
        "<ul><li><a href=x>{own}</a></ul>",
        "<p class=verdict>{verdict}</p>",
        "<p>Preheat the oven.</p>",
    ],
)
def test_keeps_content_between_paragraphs_except_obvious_boilerplate(around, inner):
    boilerplate = "<div class=ad>Buy</div><form>Name</form><div class=comments>Hi</div><div class=share><a>Mail</a></div>"
    pages = []
    for n in range(10):
        inner_html = inner.format(
            own=prose(50 + n, 8), verdict=["Guilty.", "Acquitted."][n % 2]
        )
        blocks = [
            prose(n, 5),
            prose(10 + n),
            re.sub("<[^>]*>", "", inner_html),
            prose(20 + n),
        ]
        content = f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p>{inner_html}{boilerplate}<p>{blocks[3]}</p>"
        pages.append((around.format(content), "\n".join(blocks)))
    assert_extracts_articles(build_wrapper(*(source for source, _ in pages)), pages)


def test_repeated_group_in_wrapper_defines_article_boundaries():
    pages = []
    for n in range(8):
        headline, before, first, quote, second, after = (
            prose(10 * n + k, 30 if k else 5) for k in range(6)
        )
        body = f"<div class=t><p>{first}</div><div class=u>{quote}</div><div class=t><p>{second}</div>"
        source = f"<div class=x>{before}</div><h1>{headline}</h1>{body}<div class=y>{after}</div>"
        pages.append((source, "\n".join([headline, first, quote, second])))
    wrapper = build_wrapper(*(source for source, _ in pages))
    assert "((<div.t><p>#text</></>)?(<div.u>#text</>)?)+" in wrapper.expression()
    assert_extracts_articles(wrapper, pages)
    # Flattening the groups into a sequence breaks extraction, even with the same tokens and counts.
    root = wrapper.patterns[0]
    root.groups = [
        {label: pattern_id}
        for group in root.groups
        for label, pattern_id in group.items()
    ]
    assert (
        Wrapper().align_json(wrapper.to_json()).main_text(parse_page(pages[0][0]))
        != pages[0][1]
    )


@pytest.mark.parametrize("place", [0, 8])
@pytest.mark.parametrize("depth", [0, 110, 3000])
def test_wrapper_handles_deep_nesting_and_many_distinct_class_names(depth, place):
    pages = [
        ("<div>" * depth + source, text)
        for source, text in site(UNMARKED_LAYOUTS["opaque"], 8)
    ]
    sources = [source for source, _ in pages]
    sources.insert(
        place,
        "".join(
            f"<div class=x{''.join(name)}>x</div>"
            for name in product("qwxyz", repeat=5)
        ),
    )
    assert_extracts_articles(
        Wrapper().align_json(build_wrapper(*sources).to_json()), pages
    )


def test_tied_candidates_resolve_to_first_in_document_order():
    assert (
        extract_single_page("<article><p>one</article><article><p>two</article>")
        == "one"
    )


@pytest.mark.parametrize("name", MARKED_LAYOUTS)
def test_extracts_marked_layouts_from_single_page(name):
    for source, article in site(MARKED_LAYOUTS[name], 5):
        assert extract_single_page(source) == article


def test_query_extracts_article_element_from_sample_pages(spark):
    actual = collect_by_key(queries.page_texts(spark, sample_dir("sf0.01")), "page_id")
    for page in sample_rows("pages", "sf0.01"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert tuple(actual[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_mismatches_become_text_fields_and_optional_or_repeated_groups(spark):
    sources = [
        "<h1>a</h1><p>b</p><div class=x>fixed</div>",
        "<h1>c</h1><h2>d</h2><p>e<p>f<div class=x>fixed</div>",
    ]
    pages = make_df(
        spark,
        [(0, "http://A.example:80/x", sources[0]), (1, "//me@a.example?y", sources[1])],
        SCHEMA,
    )
    expression = "<h1>#text</>(<h2>#text</>)?(<p>#text</>)+<div.x>#constant</>"
    assert infer_wrappers(pages.repartition(2)).select(
        "host", "expression"
    ).collect() == [("a.example", expression)]
    assert build_wrapper(*reversed(sources)).expression() == expression
    assert (
        build_wrapper("<h2>a</h2><p>b</p><h2>c</h2><p>d</p>").expression()
        == "((<h2>#text</>)?(<p>#text</>)?)+"
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p> a\n\tb&nbsp;&amp;&#233;&lt;p&gt; </p>", "a b &é<p>"),
        (
            "<P>un<B>bro</b>ken <a title='a>b' href=x>link</a> text<br>next",
            "unbroken link text\nnext",
        ),
        (
            "<script>a='</p>'</script><style>p{}</style><!-- <p>no --><p>1 < 2</p><script>open",
            "1 < 2",
        ),
        (
            "<p>a<span style='display: none'>b<span>c</span>d</span>e<button>f</button><svg/>g",
            "aeg",
        ),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table></article></div>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<main><div class=x><h1>a</h1><p>b c d</div><div class=y><p>e</div></main>",
            "a\nb c d\ne",
        ),
        ("plain text", "plain text"),
        ("<nav>menu</nav><div class=ad>buy</div>", ""),
    ],
)
def test_extracts_text_from_markup(source, text):
    assert extract_single_page(source) == text


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_single_page("<div>" * 20_000 + "deep") == "deep"
    blocks = [f"block {n}" for n in range(20_000)]
    assert extract_single_page(
        "".join(
            f"<h2>{block}</h2>" if n % 3 else f"<p>{block}"
            for n, block in enumerate(blocks)
        )
    ) == ("\n".join(blocks))


# Fragments for generating deliberately malformed HTML.
FRAGMENTS = [
    *"<>/=\"' ax&",
    *"<p> </p> <div> </div> <h1> <a> <nav> <header> <!-- &#0; <td>".split(),
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_arbitrary_markup_yields_whitespace_normalised_blocks(sources):
    wrapper = Wrapper().align_json(build_wrapper(*sources).to_json())
    assert wrapper.expression() == build_wrapper(*sources).expression()
    for source in sources:
        text = wrapper.main_text(parse_page(source))
        assert not text or all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


def test_handles_nulls_duplicate_pages_extra_columns_and_empty_input(spark):
    duplicates = [(3, "http://b.example", "<h1>One</h1><p>article")] * 6
    pages = make_df(
        spark,
        [
            (None, None, "<p>alone"),
            (1, "http://a.example", None),
            (2, "", ""),
            *duplicates,
        ],
        SCHEMA,
    )
    extracted = extract_main_text(
        corpus.with_clashing_columns(pages, "text", "wrapper")
    )
    corpus.assert_clashing_columns_preserved(extracted)
    assert sorted(row.text for row in extracted.collect()) == [
        "",
        "",
        *["One\narticle"] * 6,
        "alone",
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
