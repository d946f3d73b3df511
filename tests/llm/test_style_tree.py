"""Tests for main text extraction using per-site templates. All sites and pages are synthetic."""

import pytest

from orderloom.llm.html_outline import FURNITURE, Outline
from orderloom.llm.style_tree import extract_main_text
from orderloom.operators import skew
from tests.comparing import sort_rows, collect_sorted
from tests.llm.samples import (
    random_text,
    create_partitioned_df,
    with_conflicting_columns,
)


def assert_extracts(spark, cases):
    """Check the extracted text for each ``(page_id, url, html, expected_text)`` case."""
    pages_df = create_partitioned_df(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    actual = collect_sorted(extract_main_text(with_conflicting_columns(pages_df)))
    assert actual == sort_rows((*case[:2], case[3]) for case in cases)


def non_semantic_page(page_id, body):
    """Build a page whose tags, ids and classes do not distinguish content from boilerplate."""
    return f"""<body><div id="p{page_id}">
        <div>Welcome to the finest site about nothing</div>
        <div><div>{body}</div></div>
        <div class="x"><div>Saying of the day: {random_text(page_id % 2, 12)}</div></div>
        <div class="y"><div>You are visitor</div><div>{page_id}</div><div>Come again</div></div>
        </div></body>"""


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_entropy_detects_per_host_template_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = [(99, "http://a.example/empty", non_semantic_page(99, ""), "")]
    for page_id in range(30):
        # The first ten pages are full or partial duplicates.
        seeds = range(first_seed := 9 * max(page_id, 9), first_seed + page_id % 3 + 1)
        blocks = ["Ingredients", *(random_text(seed, 20) for seed in seeds)]
        html = non_semantic_page(
            page_id, "<h2>{}</h2><p>{}".format(blocks[0], "<p>".join(blocks[1:]))
        )
        cases.append((page_id, f"https://A.example/{page_id}", html, "\n".join(blocks)))
    # On another host the same text appears only once, so it is not treated as boilerplate.
    other_host_html = (
        "<div id=p1><div>Welcome to the finest site about nothing</div></div>"
    )
    cases.append(
        (
            100,
            "http://b.example/",
            other_host_html,
            "Welcome to the finest site about nothing",
        )
    )
    assert_extracts(spark, cases)


def test_uses_semantic_roles_when_entropy_is_insufficient(spark):
    def make_page(page_id):
        return f"""<header>{random_text(page_id, 3)}</header><div class="has-sidebar"><article>
            <header><h1>Title {page_id}</h1></header><p>The same opening on every page.</p>
            <div class="ad-slot">{random_text(page_id, 9)}</div><ul><li>one<li>two</ul>
            <div class="z">Liked this? Tell a friend.</div>
            <section id="comments"><article>{random_text(page_id, 30)}</article></section>
            </article><div>{random_text(page_id, 8)}</div></div><form>{random_text(page_id, 4)}</form>"""

    def expected_text(page_id):
        return f"Title {page_id}\nThe same opening on every page.\none\ntwo"

    cases = [
        (page_id, "x://many.example", make_page(page_id), expected_text(page_id))
        for page_id in range(5)
    ]
    cases.append(
        (
            5,
            "x://one.example",
            make_page(5),
            expected_text(5) + "\nLiked this? Tell a friend.",
        )
    )
    assert_extracts(spark, cases)


def test_handles_edge_case_pages(spark):
    long_text = random_text(1, 150_000)
    duplicate_html = "<nav>menu</nav><div>All pages here are copies.</div>"
    cases = [
        (1, "x://a.example", None, ""),
        (2, "x://a.example", "", ""),
        (None, None, None, ""),
        (None, None, "plain text", "plain text"),
        (3, "no host", "<div>" * 400 + "deep", "deep"),
        (4, "x://b.example", f"<p>{long_text}<p>end", f"{long_text}\nend"),
        *[(5, "x://c.example", duplicate_html, "All pages here are copies.")] * 3,
    ]
    assert_extracts(spark, cases)
    assert_extracts(spark, [])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script>b<!-- <p>c -->d",
            ["bd"],
        ),
        ("<P>a &amp;lt; &eacute;&#x41;&am\n\t b&nbsp;c</P>", ["a &lt; éA&am b c"]),
        (
            "<p><b>a<br>b<br><p>c</b>d<i>e</i></p></span></p>f<hr>g",
            ["a b", "cde", "f", "g"],
        ),
        ('<p title="a > b" data-x=\'<p>\'>1 < 2 > 0</p><p class="x', ["1 < 2 > 0"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        (
            "<p>a <span class=ad>b <span>c</span> d</span><button>e</button><svg/>f",
            ["a f"],
        ),
        ('<div hidden>a</div><div style="display: none">b</div>c<script>d', ["c"]),
        (
            "<div><a>Home</a> | <a>About us</a></div><p>See <a>this</a> page",
            ["See this page"],
        ),
        ("<form><nav>a</nav><main><p>b</p></main></form><p>c", ["b"]),
    ],
)
def test_html_parsing_follows_browser_rules(html, blocks):
    assert [
        text for node, text in Outline(html, 0).blocks if node.role != FURNITURE
    ] == blocks
