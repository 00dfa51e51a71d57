"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerotally.llm.dom import parse
from aerotally.llm.extraction import extract_text, page_texts
from aerotally.llm.page_regions import find_article_candidates, is_furniture
from aerotally.llm.tree_matching import Shape, match_page_blocks, match, build_skeleton
from aerotally.llm.wrappers import induce_wrappers
from tests.llm.support import make_corpus_df, random_words
from tests.support import rows

BOILERPLATE_HTML = (
    "<header><h1>Site</h1></header><nav><a href='/'>Home</a></nav><aside>Also read</aside>"
    "<div class='cookie-notice'>We use cookies</div><div id=ad_3>Buy</div><form>Search</form>"
    "<section id='comments'><article><p>First!</p></article></section><footer>Legal</footer>"
)


def extract_by_markup(page):
    return " ".join(
        block.text for block in find_article_candidates(parse(page, is_furniture))
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain  text\n a < b", "plain text a < b"),
        ("<p>un<b>brok</b>en<br>line<p>next", "unbroken line next"),
        ("&amp;amp; &#233;&lt;p&gt;", "&amp; é<p>"),
        (
            "<title>T</title><script>x='</p>'</script><!-- <p>c --><P title='a>b'>kept",
            "kept",
        ),
        ("a&#" + "9" * 5000 + ";b", "a\N{REPLACEMENT CHARACTER}b"),
        ("<p>cut off <a href='x", "cut off"),
        ("<ul><li>one<li>two</ul></div><table><tr><td>a<td>b</table>", "one two a b"),
        (f"{BOILERPLATE_HTML}<div><h2>Head</h2><p>Body</p></div>", "Head Body"),
        (BOILERPLATE_HTML + "<article></article>", ""),
        (
            "<article><header><h2>Head</h2></header><p><a href=x>Link</a></article>No",
            "Head Link",
        ),
        (
            "<form><div class='has-sidebar'><main><p>Body</p><form>Send</form></main>",
            "Body",
        ),
        (
            "<article><p>a <span class=ad><span>b</span> c</span> d<p hidden>e</article>",
            "a d",
        ),
        (
            "<article><h1>Head</h1><p>Body</article><article><h2>Teaser</h2></article>",
            "Head Body",
        ),
        (
            "<div><h1>Head</h1><p>Long body</p></div><div><p>Reply</p></div>",
            "Head Long body",
        ),
        ("<div><a href=a>Home</a> | <a href=b>About</a></div><div>Body</div>", "Body"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after", "deep after"),
    ],
    ids=lambda text: text[:20],
)
def test_extracts_single_page_text_from_markup(page, expected):
    assert extract_by_markup(page) == expected


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" a&", "<p", "<h1>", "</div>", "<li>", "<!--", "<main>"]
        )
    )
)
def test_arbitrary_markup_parses_and_aligns_with_itself(fragments):
    page = parse("".join(fragments), is_furniture)
    assert set(find_article_candidates(page)) <= set(page.blocks())
    skeleton = Shape.loads(build_skeleton([Shape.of(page)]).dumps())
    assert list(match_page_blocks(page, skeleton)) == page.blocks()


def test_constant_block_aligns_regardless_of_preceding_sibling_count():
    pages = [
        parse(f"<div>{f'<p>text {n}' * n}<p>end</div>", is_furniture)
        for n in (1, 4, 900)
    ]
    skeleton = build_skeleton(map(Shape.of, pages[:2]))
    assert (
        len({match_page_blocks(page, skeleton)[page.blocks()[-1]] for page in pages})
        == 1
    )


def reference_alignment_weight(left, right):
    prev_row = [0] * (len(right.children) + 1)
    for child in left.children:
        row = [0]
        for j, other in enumerate(right.children):
            gain = 0
            if child.label == other.label and child.marks & other.marks:
                gain = (
                    1 + reference_alignment_weight(child, other)
                    if child.children
                    else 4
                )
            row.append(max(row[j], prev_row[j + 1], prev_row[j] + gain))
        prev_row = row
    return prev_row[-1]


SHUFFLED_PAGE = st.permutations(
    [*(f"<p>{n}</p>" for n in range(12)), *["<div>", "</div>"] * 3]
)


@given(st.lists(SHUFFLED_PAGE, min_size=2, max_size=4))
def test_alignment_weight_matches_dynamic_programming_reference(pages):
    page, *others = (
        Shape.of(parse("".join(fragments), is_furniture)) for fragments in pages
    )
    skeleton = build_skeleton(others)
    assert match(page, skeleton).weight == reference_alignment_weight(page, skeleton)


def test_detects_template_blocks_among_many_siblings_and_on_half_of_pages(spark):
    rng, pages, expected = random.Random(0), [], []
    for page_index in range(5):
        body = [f"line {page_index}.{n}" for n in range(3000)]
        page = "".join(f"<p>{line}<p>fixed {n}" for n, line in enumerate(body))
        pages.append(("http://wide.example/", page))
        expected.append(" ".join(body))
    offer_pages = [rng.sample(range(40), k=20) for _ in range(4)]
    for page_index in range(40):
        offers = (
            f"<div class=k>Offer {n}</div>"
            for n in range(4)
            if page_index in offer_pages[n]
        )
        article = f"The story of page {page_index}, which is longer than any offer"
        pages.append(
            ("http://half.example/", f"{''.join(offers)}<div><p>{article}</div>")
        )
        expected.append(article)
    # Duplicates of one article across many URLs must not displace the pages with the template.
    pages += [
        ("http://wide.example/", f"<!-- {n} --><div>Moved</div>") for n in range(300)
    ]
    expected += ["Moved"] * 300
    pages += [
        ("http://wide.example/", page.replace("line", "row")) for _, page in pages[:5]
    ]
    expected += [text.replace("line", "row") for text in expected[:5]]

    result_df = extract_text(
        make_corpus_df(spark, [(n, *page) for n, page in enumerate(pages)], "pages")
    )
    assert rows(result_df["page_id", "text"]) == list(enumerate(expected))


def test_persisted_wrapper_extracts_unseen_page_and_preserves_table(spark, tmp_path):
    def make_page(page_id):
        table = "<tr><td>yes<td>no" * page_id
        return (
            page_id,
            "http://a.example/",
            f"<div>Hello</div><div>Poll {page_id}<table>{table}",
        )

    crawled_df = make_corpus_df(spark, map(make_page, range(1, 9)), "pages")
    induce_wrappers(crawled_df).write.parquet(str(tmp_path / "wrappers"))
    wrappers_df = spark.read.parquet(str(tmp_path / "wrappers"))
    result_df = extract_text(
        make_corpus_df(spark, [make_page(20)], "pages"), wrappers_df
    )
    assert rows(result_df["text", "n_template"]) == [("Poll 20" + " yes no" * 20, 1)]


def test_unmarked_templates_are_learned_per_host(spark):
    rng, pages, expected = random.Random(0), [], []
    for host, page_count in (("big.example", 30), ("small.example", 3)):
        for index in range(page_count):
            body = [" ".join(random_words(rng, 12)) for _ in range(rng.randint(1, 5))]
            body += ["a saying that some articles quote"] * (index % 3 == 0)
            sign_off = "<p>Thanks for reading" * (page_count > 5)
            page = (
                f"<div class=k1><p>Welcome to {host}</p></div>{'<div>Sale</div>' * (index != 1)}"
                f"<div class=k2>{''.join(f'<p>{part}</p>' for part in body)}{sign_off}</div>"
                "<div>All rights reserved</div>"
            )
            pages.append((f"https://{host.upper() if index else host}/{index}", page))
            expected.append(" ".join(body))
    mirrored = [
        (f"http://mirror.example/{n}", f"<nav>{n}</nav><p>Same text</p>")
        for n in range(8)
    ]
    edge_cases = [
        (None, "<p>No host</p>"),
        ("http://big.example/", None),
        ("http://big.example/", ""),
    ]
    expected += ["Same text"] * 8 + ["No host", "", ""]
    page_rows = [
        (page_id, *page) for page_id, page in enumerate(pages + mirrored + edge_cases)
    ]

    result_df = extract_text(make_corpus_df(spark, [page_rows[0], *page_rows], "pages"))
    assert rows(result_df["page_id", "text"]) == [
        (0, expected[0]),
        *enumerate(expected),
    ]


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    expected = []
    for page in pq.read_table(f"{sample_data}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_texts(spark, sample_data).drop("n_template")) == sorted(expected)
