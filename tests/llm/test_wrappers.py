"""Tests for main-text extraction. All pages are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from laborlake.llm import wrappers
from laborlake.llm.page_trees import parse_page
from laborlake.llm.queries import page_main_texts
from laborlake.snapshot import table_path
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

# In each layout, {title} and {body} form the article. Each {other} is filled with different random text on every page.
LAYOUTS = {
    "semantic": """<header><h1>The Daily Made-Up</h1></header><nav><a href=/>{other}</a></nav><main><article>
        <header><h1>{title}</h1><span>{other}</span></header>{body}
        <aside>{other}</aside><div class="ad-slot">{other}</div>
        <footer>{other}</footer></article><section id="comments"><article><p>{other}</p></article></section></main>
        <form><label>{other}</label><input></form><div style="display: none">{other}</div>""",
    "meaningless classes": """<div class=k1><div class=q>Welcome to the site, which says this on every page.</div></div>
        <div class=w><div class=z><a href=/a>{other}</a></div><div class=m><h1>{title}</h1>{body}
        <div class=u>Tell your friends about us.</div></div><div class=r><div class=s><p>{other}</p></div>
        <div class=s><p>{other}</p></div></div></div><div class=f>{other}</div>""",
    "no classes": """<div>Site name</div><div><ul><li><a href=/1>{other}</a><li><a href=/2>{other}</a></ul></div>
        <div><h2>{title}</h2>{body}<p>Subscribe today and never miss a story.</p></div><div><p>{other}</p></div>""",
    "table": """<table><tr><td colspan=2>Site name<tr><td><a href=/>Home</a><br><a href=/x>{other}</a>
        <td><h1>{title}</h1>{body}<tr><td>{other}</table>""",
    "title apart": """<div class="page has-sidebar"><div class=post><h1>{title}</h1><div class=meta>{other}</div>
        <div class=entry>{body}</div></div><div class=sidebar>{other}</div></div>""",
    "one big form": """<form><div id=top>Site name</div><div id=content><h1>{title}</h1>{body}</div>
        <div id=footer>{other}</div></form>""",
}


def _generate_site(
    layout: str, num_pages: int, seed: int = 0
) -> tuple[list[str], list[str]]:
    rng, htmls, articles = random.Random(seed), [], []
    for _ in range(num_pages):
        title, *paragraphs = [
            generate_text(rng, 4),
            *(generate_text(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 7))),
        ]
        page = re.sub(
            r"\{other}", lambda _: generate_text(rng, rng.randint(3, 15)), layout
        )
        htmls.append(
            page.format(
                title=title,
                body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            )
        )
        articles.append("\n\n".join([title, *paragraphs]))
    return htmls, articles


def test_extracts_articles_from_sample_pages(spark, sample_snapshot):
    expected = []
    for page in pq.read_table(table_path(sample_snapshot, "pages")).to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, sample_snapshot), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout):
    htmls, articles = _generate_site(LAYOUTS[layout], 30)
    assert wrappers._extract_cohort(htmls) == articles


def test_handles_multiple_layouts_per_host():
    sites = [
        _generate_site(layout, 8, seed) for seed, layout in enumerate(LAYOUTS.values())
    ]
    htmls, articles = (
        [page for pages in zip(*part) for page in pages] for part in zip(*sites)
    )
    assert wrappers._extract_cohort(htmls) == articles


def test_removing_unmarked_boilerplate_requires_page_alignment():
    htmls, articles = _generate_site(LAYOUTS["meaningless classes"], 2)
    assert "Tell your friends" in wrappers._extract_cohort(htmls[:1])[0]
    assert wrappers._extract_cohort(htmls) == articles


def test_preserves_article_text_in_duplicates_and_near_duplicates():
    htmls, articles = _generate_site(LAYOUTS["table"], 1)
    near_duplicates = [
        htmls[0].replace("</h1>", f"</h1><p>Update {i}</p>") for i in range(9)
    ]
    assert wrappers._extract_cohort(htmls * 9) == articles * 9
    assert [
        re.sub(r"\n\nUpdate \d", "", text)
        for text in wrappers._extract_cohort(near_duplicates)
    ] == articles * 9


def test_preserves_near_duplicate_articles_in_cohort_with_longer_pages():
    rng = random.Random(0)
    layout = "<article><h1>{}</h1><p>{}</p><p>Subscribe today.</p></article>"
    shared_text = generate_text(rng, 30)
    pages = [(f"Update {i}", shared_text) for i in range(9)] + [
        (title, generate_text(rng, 900)) for title in "AB"
    ]
    assert wrappers._extract_cohort([layout.format(*page) for page in pages]) == list(
        map("\n\n".join, pages)
    )


def test_simple_tree_matching_preserves_order_and_depth():
    wrapper = wrappers.Slot("body")
    first_page = parse_page("<div><h1>a</h1><p>b</p></div><ul><li>c</ul><pre>d</pre>")
    wrappers._merge(wrapper, first_page, [], votes=False)
    size, mapping = wrappers.match_trees(
        wrapper, parse_page("<pre>d</pre><div><p>b</p></div><h1>a</h1><ul><li>c</ul>")
    )
    assert (size, [slot.label for slot, _, _ in mapping]) == (5, ["div", "ul"])


@pytest.mark.parametrize("place", [0, 4, 9])
def test_removes_trailing_boilerplate_from_long_article_among_short_ones(place):
    rng = random.Random(0)
    layout = "<article>{}<div>Tell your friends about us.</div></article>"
    pages = [
        [
            (generate_text(rng, 3), generate_text(rng, 20))
            for _ in range(300 if i == place else 2)
        ]
        for i in range(10)
    ]
    htmls = [
        layout.format(
            "".join(f"<h2>{heading}</h2><p>{text}</p>" for heading, text in page)
        )
        for page in pages
    ]
    assert wrappers._extract_cohort(htmls) == [
        "\n\n".join(map("\n\n".join, page)) for page in pages
    ]


@pytest.mark.parametrize("seed", range(5))
def test_finds_maximum_matching_for_long_child_lists(seed):
    rng = random.Random(seed)

    def generate_elements(count, depth):
        tags = rng.choices(["h2", "pre", *["div", "section"] * bool(depth)], k=count)
        contents = [
            (
                rng.randrange(9)
                if tag in ("h2", "pre")
                else generate_elements(rng.randrange(4), depth - 1)
            )
            for tag in tags
        ]
        return "".join(
            f"<{tag}>{content}</{tag}>" for tag, content in zip(tags, contents)
        )

    def compute_max_matching_size(slot, node):
        scores = [0] * (len(node.children) + 1)
        for left in slot.children:
            prev_scores, scores = scores, [0]
            for column, right in enumerate(node.children):
                match_score = (
                    prev_scores[column] + compute_max_matching_size(left, right)
                    if left.label == right.label
                    else 0
                )
                scores.append(max(match_score, prev_scores[column + 1], scores[-1]))
        return 1 + any(block in slot.texts for block in node.blocks[:1]) + scores[-1]

    wrapper = wrappers.Slot("body")
    for count in (150, 20, 120):
        page = parse_page(generate_elements(count, 2))
        size, mapping = wrappers.match_trees(wrapper, page)
        assert size == compute_max_matching_size(wrapper, page)
        wrappers._merge(wrapper, page, mapping, votes=True)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&nbsp;\n z", "a &amp; <b> é z"),
        (
            "<P>un<B>bro</b>ken<br>line<p>1 < 2 <a href='x>y'>link</a></P>",
            "unbroken line\n\n1 < 2 link",
        ),
        (
            "<script>w('</p><p>no')</script><p>yes<!-- <p>no --><style>p{}</style>!",
            "yes!",
        ),
        ("one<br> <br>two<hr>three", "one\n\ntwo\n\nthree"),
        (
            "<article><ul><li>a<ul><li>b</ul><li>c</ul>d <em class=ad>buy <em>x</em>!</em>e",
            "a\n\nb\n\nc\n\nd e",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<nav>menu</nav><article></article><p class=ad>buy", ""),
        ("<p>cut <a href='off", "cut"),
        (
            "<div class=post-header><h1>A</h1>by</div><pre>x <span class=comment># y</span></pre>",
            "A\n\nx # y",
        ),
        ("<div class='c3ad9f ad4e'>kept<div class=topAd2>buy</div></div>", "kept"),
        (
            "<div class=sidebar-left><div class=side>x</div><p>all of the text here</div>",
            "all of the text here",
        ),
        (
            "<p>watch <video src=a.mp4>Your browser cannot play this.</video>this",
            "watch this",
        ),
    ],
    ids=range(12),
)
def test_handles_markup_edge_cases(page, text):
    assert wrappers._extract_cohort([page]) == [text]


def test_handles_edge_case_rows_and_host_skew(spark):
    htmls, articles = _generate_site(LAYOUTS["no classes"], 400)
    blocks = [f"part {i}" for i in range(20_000)]
    long_html = "<article>" + "".join(
        f"<h2>{a}</h2><p>{b}</p>" for a, b in zip(blocks[::2], blocks[1::2])
    )
    cases = [
        (page_id, f"http://HOT.example.org:80/{page_id}", *page)
        for page_id, page in enumerate(zip(htmls, articles))
    ]
    cases += [
        (-1, None, "<p>x</p>", "x"),
        (-2, "", None, ""),
        (None, "http://a.example.org", "", ""),
        cases[0],
    ]
    cases += [(-3, "http://b.example.org", long_html, "\n\n".join(blocks))] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_same_rows(
        wrappers.extract_main_text(pages_df), [(*case[:2], case[3]) for case in cases]
    )
    assert wrappers.extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
