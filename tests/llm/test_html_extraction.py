import html
import re

import pyarrow.parquet as pq
import pytest

from shelfscore.llm import html_extraction, queries
from shelfscore.llm.html_tree import parse_html
from shelfscore.llm.page_cleaning import get_main_text, compute_node_keys
from tests.llm.support import generate_text, to_sorted_tuples

SCHEMA = "page_id long, url string, html string"


def extract_single_page(markup):
    page = parse_html(markup)
    return get_main_text(
        page,
        compute_node_keys(page, "example.com"),
        {},
        html_extraction.IMPORTANCE_THRESHOLD,
    )


def make_page_without_hints(seed):
    """Build a synthetic page with no tags or class names that identify the main content."""
    return f"""<div class="k1"><p>Welcome to our little corner</p></div><div>
        <div><h2>Summary</h2><p>{generate_text(seed, 40)}</p><p>{generate_text(-seed, 20)}</p></div>
        <div><p>{generate_text(0, 25)}</p></div></div><div class="k2">Made with care</div>"""


def expected_article_text(seed):
    return f"Summary\n{generate_text(seed, 40)}\n{generate_text(-seed, 20)}"


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;&#233; <p>d<br>e", "a bc &\xe9\nd e"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            "text",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("<p hidden>a<p style='display: none'>b<p>c<button>d</button>", "c"),
        (
            "<nav>a</nav><div class='cookieNotice'>b</div><form>c</form><footer>d</footer>",
            "",
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>see <a href=/>this</a> page",
            "see this page",
        ),
        (
            "<header><h1>Site</h1></header><div>teaser</div>"
            "<article><header><h1>Title</h1></header>"
            "<p>body<div class=ad>buy</div><section id=comments><article>hi</article></section>",
            "Title\nbody",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1>body<aside>x</aside></div>",
            "Title\nbody",
        ),
        (
            "<div><h1>Title</h1><p>the full story</div><div>a remark</div>",
            "Title\nthe full story",
        ),
        ("<div><h1>A long title</h1></div><div>story</div>", "A long title\nstory"),
        ("<head><title>a <b</title></head><body>never closed", "never closed"),
        ("<div>a<br>b<br> <br><i>c</i><br><br><br>d</div>", "a b\nc\nd"),
        (
            "<p>a <span class=ad>buy<br><br></span>b<ins class=adsbygoogle>buy</ins>",
            "a b",
        ),
        (
            "<div class='page with-sidebar'><p>story<div class=sidebar>x</div></div>",
            "story",
        ),
        (
            "<article class='tag-cookies category-social'><h2>Tea</h2><p>Brew",
            "Tea\nBrew",
        ),
        ("</div></b><p>a < b <![x]> <b><p>c</b>d<", "a < b\ncd<"),
    ],
)
def test_extracts_text_without_site_statistics(markup, expected):
    assert extract_single_page(markup) == expected


# Layouts with misleading tag, class or id names. Each has placeholders for a title and two paragraphs.
MISLEADING_LAYOUTS = [
    "<div class='layout sidebar-left'><article><h2>{}</h2><p>{}<p>{}</article></div>",
    "<form id=aspnetForm><article><h2>{}</h2><p>{}<p>{}</article><div id=menu>Home</div></form>",
    "<article><h2>{}</h2><p>{}<section id=market-share><p>{}</section></article>",
    "<article><header><h3><a href=/>{}</a></h3></header><p>{}<p>{}</article>",
    "<article><h2>{}</h2><p>{}<p><span class=sponsor-name>{}</span></article>",
    "<main><h2>{}</h2><p>{}<p>{}<div id=disqus_thread><h2>Replies</h2><p>{long}</div></main>",
    "<main><div class=sidebar-right><h2>{}</h2><p>{}<p>{}</div></main>",
    "<div class=banner><h2>{}</h2><p>{}<p>{}</div><div class=js-ad-slot>{long}</div>",
    "<nav><a href=/>never closed</a><article><h2>{}</h2><p>{}<p>{}",
    "<article><h2>{}</h2><p>{}<p>{}</article><div class=sidebar><h3>More</h3><p>{long}</div>",
]


def make_misleading_page(layout, seed):
    parts = [f"Title {seed}", generate_text(seed, 40), generate_text(-seed, 10)]
    return layout.format(*parts, long=generate_text(1000 + seed, 900)), "\n".join(parts)


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_article_from_single_page_with_misleading_names(layout):
    markup, article = make_misleading_page(layout, 1)
    assert extract_single_page(markup) == article


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_keeps_articles_and_removes_boilerplate_across_site_layouts(
    spark, max_broadcast_nodes
):
    plain_layouts = [
        "<div class=widget><p>{}<p>{}<p>{}</div>",
        "<section><p>{}<p>{}<p>{}</section>",
    ]
    pages = [
        make_misleading_page(layout, n)
        for n, layout in enumerate([*MISLEADING_LAYOUTS, *plain_layouts] * 6, 1)
    ]
    boilerplate = f"<div><p>{generate_text(0, 200)}</div>"
    rows = [
        (n, "example.com", boilerplate + markup) for n, (markup, _) in enumerate(pages)
    ]
    result_df = html_extraction.extract_main_text(
        spark.createDataFrame(rows, SCHEMA), 0.35, max_broadcast_nodes
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        article for _, article in pages
    ]


def test_class_name_hint_marks_recurring_text_as_boilerplate(spark):
    template = "<article><p>{}<div class=author-share><p>{}</div><div class=fact><p>{}</div></article>"
    contents = [
        (
            generate_text(n, 60),
            generate_text(-1 - n % 8, 9),
            generate_text(-20 - n % 8, 9),
        )
        for n in range(100, 140)
    ]
    rows = [
        (n, "example.com", template.format(*paragraphs))
        for n, paragraphs in enumerate(contents)
    ]
    actual = html_extraction.extract_main_text(
        spark.createDataFrame(rows, SCHEMA)
    ).collect()
    assert [row.text for row in sorted(actual)] == [
        f"{body}\n{fact}" for body, _, fact in contents
    ]


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_single_page("<div><b>" * 20_000 + "deep") == "deep"
    assert extract_single_page("<p>line" * 50_000) == "\n".join(["line"] * 50_000)


def test_style_tree_entropies_for_small_site(spark):
    bodies = ["<p>one", "<p>two", "<h2>three</h2>", "<h2>four</h2>"]
    template = "<div id=x>{}</div><div id=y>same</div>"
    rows = [
        (n, "http://a.example/", template.format(body)) for n, body in enumerate(bodies)
    ]
    nodes_df = html_extraction.build_style_tree(spark.createDataFrame(rows, SCHEMA))
    node_stats = {
        row.node: (row.styles, row.presentation, row.content)
        for row in nodes_df.collect()
    }
    _, varying_key, constant_key = compute_node_keys(
        parse_html(rows[0][2]), "a.example"
    )
    assert node_stats[varying_key] == pytest.approx((2, 0.5, 1))
    assert node_stats[constant_key] == pytest.approx((1, 0, 0.2263), abs=1e-4)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_learns_template_per_site_despite_duplicate_pages(spark, max_broadcast_nodes):
    seeds = [*range(1, 13), *[1] * 30]
    rows = [
        (n, f"https://Example.com:80/{n}", make_page_without_hints(seed))
        for n, seed in enumerate(seeds)
    ]
    expected = [(n, expected_article_text(seed)) for n, seed in enumerate(seeds)]
    rows += [
        (90, "http://example.org", "<div class=k2>Made with care</div>"),
        (91, None, "<p>x"),
    ]
    rows += [(92, "http://[", None), (None, "", ""), *[(93, "example.net", "y")] * 2]
    expected += [
        (90, "Made with care"),
        (91, "x"),
        (92, ""),
        (None, ""),
        (93, "y"),
        (93, "y"),
    ]
    conflicting_columns = ("1 AS text", "1 AS host", "1 AS page")
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", *conflicting_columns)
    result_df = html_extraction.extract_main_text(
        pages_df, max_broadcast_nodes=max_broadcast_nodes
    )
    assert to_sorted_tuples(
        result_df.select("page_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_keeps_article_repeated_on_every_page(spark):
    template = "<div>{}</div><article><h1>Title</h1><p>The only story</p></article>"
    rows = [
        (n, "http://example.com/", template.format(generate_text(n, 9)))
        for n in range(20)
    ]
    result_df = html_extraction.extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert {row.text for row in result_df.collect()} == {"Title\nThe only story"}


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_removes_in_article_boilerplate_and_keeps_recurring_content(
    spark, max_broadcast_nodes
):
    template = "<article><h2>Recipe</h2><p>{}<p>Support our work!<ul><li>salt</ul><p>{}</article>"
    contents = [
        (generate_text(n, 40), generate_text(0 if n % 2 else -100 - n, 10))
        for n in range(1, 13)
    ]
    rows = [
        (n, "http://example.com/", template.format(*paragraphs))
        for n, paragraphs in enumerate(contents)
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA)
    actual = html_extraction.extract_main_text(
        pages_df, max_broadcast_nodes=max_broadcast_nodes
    ).collect()
    assert [row.text for row in sorted(actual)] == [
        f"Recipe\n{a}\nsalt\n{b}" for a, b in contents
    ]


def test_keeps_text_shared_between_article_versions(spark):
    contents = [(generate_text(0, 60), generate_text(n, 10)) for n in range(1, 13)]
    rows = [
        (n, "example.com", "<article><p>{}<p>{}".format(*paragraphs))
        for n, paragraphs in enumerate(contents)
    ]
    actual = html_extraction.extract_main_text(
        spark.createDataFrame(rows, SCHEMA)
    ).collect()
    assert [row.text for row in sorted(actual)] == [
        "\n".join(paragraphs) for paragraphs in contents
    ]


def test_empty_table(spark):
    assert (
        html_extraction.extract_main_text(spark.createDataFrame([], SCHEMA)).count()
        == 0
    )


def test_query_extracts_articles_from_sample_pages(spark, data_dir):
    def build_expected_row(page):
        article_html = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    expected = map(
        build_expected_row, pq.read_table(data_dir / "pages.parquet").to_pylist()
    )
    assert to_sorted_tuples(
        queries.page_texts(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
