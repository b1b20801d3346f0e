"""Test main-text extraction on the sample pages and on synthetic sites with known article text."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from ridelens.llm.corpus import read_table
from ridelens.llm.dom import Page
from ridelens.llm.main_text import extract_main_text, extract_host_texts
from ridelens.llm.queries import page_texts
from ridelens.llm.wrappers import extract_story_key, story_of
from tests.llm.texts import collect_by_id, pages, make_prose

# The first five layouts have no semantic markup, so only alignment can distinguish their blocks.
LAYOUTS = {
    "meaningless classes": """<div class=x1>{menu}</div><div class=x2>{notice}</div><div class=x3>
        <div class=x4><h1>{title}</h1>{paragraphs}</div><div class=x5>{advert}</div></div>
        <div class=x6><h3>Your say</h3>{comments}</div><div class=x7><p>{legal}</div>""",
    "no classes": """<div>{menu}</div><div><p>{legal}</p></div>
        <div><h1>{title}</h1>{paragraphs}</div><div>{comments}</div><div>{advert}</div>""",
    "headline apart": """<div id=a><h1>The Site</h1>{menu}</div><div id=b><div id=c><h1>{title}</h1>
        </div><div id=d>{paragraphs}</div><div id=e>{comments}</div></div>
        <div id=f>{legal}</div>""",
    "template inside": """<div class=k><h1>{title}</h1><div class=m>{notice}</div>{paragraphs}
        <p>{legal}</p><div class=n>{menu}</div><div class=o>{comments}</div></div>""",
    "table": """<table><tr><td class=l>{menu}<td class=m><h1>{title}</h1>{lines}<td class=r>{advert}
        <tr><td>{legal}</table>""",
    "sections": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{sections}<aside>{advert}</aside></article>
        <section class=comments>{comments}</section></main><footer>{legal}</footer>""",
    "marked": """<form><div class="page has-sidebar"><h1>{title}</h1>
        <div class=adSlot>{advert}</div>{paragraphs}<p hidden>{advert}</p><button>Like</button>
        </div></form><div id=cookie-notice>{notice}</div>""",
}


def make_site_page(layout, seed):
    """Return the HTML of a page in the given layout and its expected article text."""
    title = make_prose(1000 + seed, 6)
    paragraphs = [make_prose(100 * seed + n, 15 + 20 * n) for n in range(1 + seed % 4)]
    comments = (make_prose(5000 + 10 * seed + n, 30) for n in range(seed % 5))
    links = "".join(f"<li><a href=/>{make_prose(seed + n, 7)}</a>" for n in range(9))
    body = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{p}</p>" for p in paragraphs),
        sections="".join(f"<section><p>{p}</section>" for p in paragraphs),
        lines="<br><br>".join(paragraphs),
        menu=f"<ul>{links}</ul>",
        notice="We use cookies.",
        legal=make_prose(7, 300),
        advert=make_prose(9000 + seed, 25),
        comments="".join(
            f"<div><div>Reader</div><p>{comment}</p></div>" for comment in comments
        ),
    )
    page = f"<html><head><title>{title}</title></head><body>{body}</body></html>"
    return page, " ".join(" ".join([title, *paragraphs]).split())


@pytest.mark.parametrize("trust_markup", [True, False])
def test_extracts_articles_from_sample_pages(spark, sample, trust_markup):
    rows = pq.read_table(f"{sample}/pages.parquet").sort_by("page_id").to_pylist()
    articles = (
        re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1] for row in rows
    )
    texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", a)).split()) for a in articles
    ]
    alignment_df = extract_main_text(
        read_table(spark, sample, "pages"), trust_markup=False
    )
    actual = collect_by_id(
        page_texts(spark, sample) if trust_markup else alignment_df, "text", "n_chars"
    )
    assert actual == [(text, len(text)) for text in texts]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    site_pages, articles = zip(*(make_site_page(layout, seed) for seed in range(12)))
    assert extract_host_texts(site_pages) == list(articles)


def test_supports_multiple_layouts_per_host():
    layouts = ["meaningless classes", "table", "sections"]
    site_pages, articles = zip(
        *(make_site_page(layouts[seed % 3], seed) for seed in range(30))
    )
    assert extract_host_texts(site_pages) == list(articles)


def test_detects_long_boilerplate_block_from_two_pages():
    site_pages = [
        f"<div class=a><p>{make_prose(0, 300)}</div><div class=b><p>Story {n}</div>"
        for n in (1, 2)
    ]
    assert extract_host_texts(site_pages) == ["Story 1", "Story 2"]
    assert extract_host_texts(site_pages[:1]) != ["Story 1"]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page, article = make_site_page("meaningless classes", 3)
    duplicates = [
        page.replace("<div class=x5>", f"<div class=x5>Offer {n} ") for n in range(6)
    ]
    assert extract_host_texts(duplicates) == [article] * 6


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &eacute;&#233;&#xE9; &bogus;", "a&b <p> ééé &bogus;"),
        (
            "<p> un<b>bro</b>ken\n\t<a href=x>link</a><br>next<p>last",
            "unbroken link next last",
        ),
        ("<script>x='</p>'</script><style>p{}</style><!-- <p>no --><p>yes", "yes"),
        ("</div></p><p title='a > b'>1 < 2<![bogus[ x ]]></b>", "1 < 2"),
        ("<nav>Menu</nav><div class=ad>Buy</div><footer>Legal</footer>", ""),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><pre>f",
            "a b c d e f",
        ),
        (
            "<article><p>long text" + "<div class=k><pre>x</pre></div>" * 2,
            "long text x x",
        ),
        ("plain words", "plain words"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_host_texts([page]) == [text]


def test_preserves_all_text_in_deep_and_wide_dom_trees():
    deep_page = "<article>" + "<div>word " * 3000
    wide_page = "<article>" + "".join(
        f"<div class=c{n}><p>w{n}</div>" for n in range(20_000)
    )
    assert extract_host_texts([deep_page]) == [" ".join(["word"] * 3000)]
    assert (
        len(extract_host_texts([wide_page, wide_page.replace(">w", ">v")])[0].split())
        == 20_000
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 17), max_size=30), min_size=1, max_size=5))
def test_malformed_html_never_leaks_markup(index_lists):
    fragments = """<div> </div> <p> </p> <h1> <a> </a> <li> <td> <nav> </nav> <article> <svg> </svg>
        <span> one two three""".split()
    for text in extract_host_texts(
        [" ".join(fragments[n] for n in indices) for indices in index_lists]
    ):
        assert set(text.split()) <= {"one", "two", "three"}


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    urls = ["https://a.example/1", None, None, "", "HTTP://user@A.example:80/2", "::"]
    pages_df = pages(
        spark, urls, ["<p>\N{BUS}", "<p>same", "<p>same<p>more", None, "", "<p"]
    )
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("text", "host", "cohort", "n_chars")}
    )
    expected = [
        ("\N{BUS}", 1),
        ("same", 4),
        ("same more", 9),
        ("", 0),
        ("", 0),
        ("", 0),
    ]
    actual = collect_by_id(
        extract_main_text(pages_df.union(pages_df)), "text", "n_chars"
    )
    assert actual[::2] == actual[1::2] == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_large_host_is_split_across_partitions(cramped_spark):
    site_pages, articles = zip(
        *(make_site_page("meaningless classes", seed) for seed in range(300))
    )
    pages_df = pages(
        cramped_spark, [f"https://a.example/{n}" for n in range(300)], site_pages
    )
    result_df = extract_main_text(pages_df, cohort_pages=20).withColumn(
        "task", spark_partition_id()
    )
    texts, partition_ids = zip(*collect_by_id(result_df, "text", "task"))
    assert texts == articles and max(map(partition_ids.count, partition_ids)) < 150


def test_preserves_duplicate_row_count_across_batches(cramped_spark):
    long_text = " ".join(["word"] * 20_000)
    urls = ["https://a.example/1", "https://b.example/1"]
    pages_df = pages(cramped_spark, urls, [f"<p>{long_text}", "<p>once"])
    copy_ids = sequence(lit(1), when(col("url") == urls[0], 50).otherwise(1))
    pages_df = pages_df.withColumn("copy", explode(copy_ids))
    result_df = extract_main_text(
        pages_df.withColumn("page_id", lit(None).cast("long"))
    )
    assert dict(result_df.groupBy("text").count().collect()) == {
        long_text: 50,
        "once": 1,
    }


def extract_single_host_texts(spark, site_pages, **options):
    pages_df = pages(
        spark, [f"https://a.example/{n}" for n in range(len(site_pages))], site_pages
    )
    result_df = extract_main_text(pages_df, **options).withColumn(
        "task", spark_partition_id()
    )
    return zip(*collect_by_id(result_df, "text", "task"))


@pytest.mark.parametrize("versions", [1, 7, 3000])
def test_detects_boilerplate_despite_thousands_of_duplicates(cramped_spark, versions):
    site_pages, articles = zip(
        *(make_site_page("template inside", seed) for seed in range(12))
    )
    duplicates = [
        f"{site_pages[0]}<div class=z>Visit {n % versions}</div>" for n in range(3000)
    ]
    texts, partition_ids = extract_single_host_texts(
        cramped_spark, [*site_pages, *duplicates]
    )
    assert texts[:12] == articles and Counter(texts[12:]) == {articles[0]: 3000}
    assert max(Counter(partition_ids).values()) < 1500


def test_duplicates_are_aligned_with_other_articles_on_multi_cohort_host(spark):
    site_pages, articles = zip(
        *(make_site_page("template inside", seed) for seed in range(60))
    )
    near_duplicates = [f"{site_pages[1]}<!-- {n} -->" for n in range(1000)]
    texts, _ = extract_single_host_texts(
        spark, [*site_pages, *site_pages[:1] * 1000, *near_duplicates], cohort_pages=20
    )
    assert texts[:60] == articles
    assert Counter(texts[60:1060]) == {articles[0]: 1000}
    assert Counter(texts[1060:]) == {articles[1]: 1000}


def test_near_duplicates_do_not_bias_extraction_of_other_articles():
    site_pages, articles = zip(
        *(make_site_page("meaningless classes", seed) for seed in range(12))
    )
    ad_tag = "<div class=x5>"
    near_duplicates = [
        site_pages[0].replace(ad_tag, f"{ad_tag}{make_prose(n, 200)} ")
        for n in range(100)
    ]
    assert extract_host_texts([*site_pages, *near_duplicates]) == [
        *articles,
        *articles[:1] * 100,
    ]


# The malformed markup is synthetic test data.
@pytest.mark.parametrize(
    "body",
    [
        "<H1 class=a>One <b>&amp;</b> two</H1 ><p>text<h2>Three</h2>",
        "<!-- <h1>no</h1> --><script>'<h2>no'</script><noscript><h3>no</h3></noscript><h1>yes</h1>",
        "<div><h1>left open</div>text",
        "<h1></h1><p>no heading",
        "<svg><title>icon</title></svg><h1>One</h1><svg/><h2>Two</h2>",
    ],
)
def test_story_key_from_raw_html_matches_full_parse(body):
    for page in (body, f"<title>Title</title>{body}"):
        assert extract_story_key(page) == story_of(Page(page))
