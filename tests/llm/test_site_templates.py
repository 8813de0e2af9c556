import pytest

from compsmith.llm.html_tree import parse
from compsmith.llm.site_templates import extract_main_text, strip_template
from tests.llm.support import as_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("", []),
        ("plain 1 < 2 text", ["plain 1 < 2 text"]),
        (
            "<p> a\n\t<b>b</b>c<br>d <p>e &amp;lt; &#233;&eacute;",
            ["a bc d", "e &lt; éé"],
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p>c -->x',
            ["x"],
        ),
        (
            '<P title="a>b">x</P><ul><li>y<li>z</ul><table><tr><td>1<td>2',
            ["x", "y", "z", "1", "2"],
        ),
        ("<header>h</header><nav>n</nav><p>x</p><aside>a</aside><footer>f", ["x"]),
        (
            '<div class="cookie-notice">n</div><p>x<span class=ad>y</span><form>f</form>',
            ["x"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p>see <a>it</a>',
            ["see it"],
        ),
        (
            "<div>out</div><article><header><h1>t</h1></header><p><a>x</a></article>",
            ["t", "x"],
        ),
        (
            '<article>x</article><section id="comments"><article>c</article></section>',
            ["x"],
        ),
        (
            '<form><div class="sidebar-left"><h1>t</h1>x<div class="sidebar">s</div>',
            ["t", "x"],
        ),
        ('<article class="post has-comments">x<div class="no-print ad">a', ["x"]),
        pytest.param(
            "&#" + "9" * 5000, ["\N{REPLACEMENT CHARACTER}"], id="endless reference"
        ),
        ("<p hidden>h</p></div></b><p>x</p><script>never closed", ["x"]),
        pytest.param("<div>" * 50_000 + "x" + "</p>" * 50_000, ["x"], id="deep"),
        pytest.param("x" + '<a href="' * 50_001, ["x"], id="unclosed"),
    ],
)
def test_extracts_text_using_markup_heuristics_only(page, blocks):
    assert strip_template(parse(page))[0] == "\n\n".join(blocks)


def test_repeated_subtrees_are_removed_per_host(frame):
    slogan = "<div><p>The best site</p><p>since ever</p></div>"
    rows = [(n, f"https://One.test:80/{n}", f"{slogan}<p>story {n}") for n in range(4)]
    rows += [
        (4, "http://user@one.test?x", "<p>story 0<p>retold"),
        (5, "http://two.test", slogan),
    ]
    result = extract_main_text(frame(rows, PAGES_SCHEMA)).select(
        "page_id", "text", "n_template_blocks"
    )
    assert as_multiset(result.collect()) == [
        *((n, f"story {n}", 2) for n in range(4)),
        (4, "story 0\n\nretold", 0),
        (5, "The best site\n\nsince ever", 0),
    ]


def test_article_blocks_are_removed_only_if_on_nearly_all_pages_and_duplicates_count_once(
    frame,
):
    def make_article(page_id):
        quote = "<p>often quoted" if page_id < 6 else ""
        return f"<article><p>story {page_id}{quote}<p>Thanks for reading</article>"

    rows = [(n, "http://one.test", make_article(n)) for n in range(10)]
    rows += [
        (n, "http://two.test", f"<p>the same<footer>{n}</footer>")
        for n in range(10, 20)
    ]
    texts = dict(
        extract_main_text(frame(rows, PAGES_SCHEMA)).select("page_id", "text").collect()
    )
    assert (texts[0], texts[9], texts[19]) == (
        "story 0\n\noften quoted",
        "story 9",
        "the same",
    )


def test_handles_edge_cases(frame):
    hostless_rows = [
        (n, url, f"<p>shared<p>{n}")
        for n, url in enumerate([None, None, "", "no host"])
    ]
    rows = [
        *hostless_rows,
        hostless_rows[0],
        (None, "http://a.test", None),
        (7, "http://a.test", ""),
    ]
    rows.append((8, "http://a.test", "<p>word" * 100_000))
    expected = [(n, f"shared\n\n{n}") for n in (0, 0, 1, 2, 3)] + [(None, ""), (7, "")]
    expected.append((8, "\n\n".join(["word"] * 100_000)))
    result = extract_main_text(frame(rows, PAGES_SCHEMA)).select("page_id", "text")
    assert as_multiset(result.collect()) == as_multiset(expected)


def test_layout_variants_and_rotating_blocks_are_removed_regardless_of_page_fraction(
    frame,
):
    def make_page(page_id):
        menu = f"<div><div>Section {page_id % 4}</div><div>More of {page_id % 4}</div></div>"
        quote = "<p>quoted twice" if page_id < 2 else ""
        return (
            f"{menu}<div><p>story {page_id}{quote}</div><div>Offer {page_id % 20}</div>"
        )

    rows = [(n, f"http://one.test/{n}", make_page(n)) for n in range(60)]
    rows += [rows[0], (5, "http://two.test", make_page(5))]
    expected = [
        (n, f"story {n}" + "\n\nquoted twice" * (n < 2), 3) for n in (0, *range(60))
    ]
    expected.append((5, "Section 1\n\nMore of 1\n\nstory 5\n\nOffer 5", 0))
    result = extract_main_text(frame(rows, PAGES_SCHEMA)).select(
        "page_id", "text", "n_template_blocks"
    )
    assert as_multiset(result.collect()) == as_multiset(expected)


def test_subtrees_are_counted_across_all_pages_with_duplicate_text(frame):
    pages = (
        f"<div>Offer {n % 2}</div><article>story {n // 2}</article>" for n in range(6)
    )
    rows = [(n, "http://one.test", page) for n, page in enumerate(pages)]
    assert {
        row.n_template_blocks
        for row in extract_main_text(frame(rows, PAGES_SCHEMA)).collect()
    } == {1}
