"""Tests for HTML parsing and wrapper induction. Pages are synthetic, some deliberately malformed."""

import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkweave.llm import html_extraction, queries, wrappers
from inkweave.llm.html_extraction import extract_main_text
from inkweave.llm.html_tree import Node, parse
from inkweave.llm.wrappers import Part, Slot, extract_main_texts, match
from tests.comparison import sorted_rows
from tests.llm.brute_force import declared_article
from tests.llm.conftest import load_column_mapping, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = """<p> </p> <div> </div> <li> <td> <tr> <table> <nav> <h1> <article> </article> <script> <a
    href=" " > <!-- --> <![ <svg/> <button> <span class=ad> &amp; &#xD800; &#0; text <br>""".split()
LABELS = st.sampled_from(["div", "p"])
TEXTS = st.lists(st.sampled_from("abcd"), max_size=2)
TREES = st.recursive(
    st.builds(Node, LABELS, TEXTS, st.just(0), st.just([])),
    lambda trees: st.builds(
        Node, LABELS, st.just([]), st.just(0), st.lists(trees, max_size=4)
    ),
    max_leaves=6,
)


def extract_page_texts(*pages):
    return extract_main_texts([parse(page) for page in pages])


def plain_site_page(number):
    """Build a page with no tag or class that distinguishes the article from boilerplate."""
    return f"""<div><a href=/a>Home</a> <a href=/b>{prose(-number, 3)}</a></div>
        <div><p>{prose("terms of use", 300)}</p><p>All rights reserved.</p></div>
        <div>{prose(f"offer {number}", 8)}</div>
        <div><h2>Part {number}</h2><p>{prose(number, 40)}</p><div>Tell your friends!</div>
        {"<p>More.</p>" * (number % 2)}<p>{prose(number + 0.5, 20)}</p></div>"""


def plain_site_article(number):
    extra_blocks = ["More."] * (number % 2)
    return "\n".join(
        [f"Part {number}", prose(number, 40), *extra_blocks, prose(number + 0.5, 20)]
    )


def test_extracts_article_from_every_generated_page(spark, data_dirs):
    pages = load_column_mapping(data_dirs["sf0.01"], "pages", "page_id", "html")
    texts = sorted_rows(queries.page_texts(spark, data_dirs["sf0.01"]).drop("url"))
    articles = sorted(
        (page_id, declared_article(page)) for page_id, page in pages.items()
    )
    assert texts == [(page_id, text, len(text)) for page_id, text in articles]


def test_wrapper_extracts_articles_without_semantic_markup(data_dirs):
    pages = list(
        load_column_mapping(data_dirs["sf0.01"], "pages", "page_id", "html").values()
    )[:60]
    plain_pages = [
        re.sub('(?<=[</])(nav|article|footer|div class="ad")>', "div>", page)
        for page in pages
    ]
    assert extract_page_texts(*plain_pages) == list(map(declared_article, pages))


def test_constant_text_is_boilerplate_regardless_of_length():
    numbers = range(1, 7)
    assert extract_page_texts(*map(plain_site_page, numbers)) == list(
        map(plain_site_article, numbers)
    )
    assert extract_page_texts(plain_site_page(1)) != [plain_site_article(1)]


def make_long_page(number, n_sections):
    """Return the article text and its page HTML, which ends with a boilerplate block."""
    blocks = [
        (tag, f"{tag} {number}.{i}") for i in range(n_sections) for tag in ("h2", "p")
    ]
    page = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    return "\n".join(text for _, text in blocks), page + "<div>Tell your friends!</div>"


@pytest.mark.parametrize("lengths", [(2, 3, 30, 2), (30, 2, 3), (3000, 2, 2500)])
def test_trailing_block_aligns_across_pages_of_different_lengths(lengths):
    articles, pages = zip(
        *(make_long_page(*case) for case in enumerate(lengths)), strict=True
    )
    assert extract_page_texts(*pages) == list(articles)
    wrapper = Slot("body")
    for number, tree in enumerate(map(parse, pages)):
        part = Part(wrapper, tree, match(wrapper, tree), number)
        assert part.children[-1].slot.n_pages == number + 1


def test_nested_long_child_lists_align_completely():
    tree = parse(("<h2>h</h2><p>p</p>" * 30 + "<div>") * 40)
    Part(wrapper := Slot("body"), tree, (0, {}), 0)
    assert match(wrapper, tree)[0] == sum(1 + bool(node.texts) for node in tree.walk())


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TREES, max_size=12), min_size=2, max_size=4))
def test_vectorised_and_scalar_matching_agree(bodies):
    wrapper = Slot("body")
    for number, children in enumerate(bodies):
        tree = Node("body", [], 0, children)
        matchings = []
        for limit in (0, float("inf")):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(wrappers, "MAX_PLAIN_PAIRS", limit)
                matchings.append(match(wrapper, tree))
        assert matchings[0] == matchings[1]
        Part(wrapper, tree, matchings[0], number)


def largest_matching(one, other):
    """Return the size of the maximum ordered matching of two trees, found by brute force."""
    if one.label != other.label:
        return 0
    matching_sizes = (
        sum(map(largest_matching, left_children, right_children))
        for n in range(len(one.children) + 1)
        for left_children in combinations(one.children, n)
        for right_children in combinations(other.children, n)
    )
    return 1 + max(matching_sizes) + bool(other.texts and other.texts[0] in one.texts)


@settings(deadline=None, database=None)
@given(st.lists(TREES, max_size=4), st.lists(TREES, max_size=4))
def test_tree_matching_size_matches_brute_force(left_children, right_children):
    left = Node("body", [], 0, left_children)
    right = Node("body", [], 0, right_children)
    Part(wrapper := Slot("body"), left, (0, {}), 0)
    assert match(wrapper, right)[0] == largest_matching(left, right)


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post category-social"><h2>T{0}</h2><p>One {0}.<p>Two {0}.</article>',
        '<div class="content has-sidebar"><h1>T{0}</h1><p>One {0}.<br>Two {0}.</p></div>',
        '<article><h1>T{0}</h1><p>One {0}.</p><section id="related-work"><p>Two {0}.</section>',
        '<article><h2 id="social-impact">T{0}</h2><p>One {0}.<h3 id=advertising>Two {0}.</h3>',
        '<h1>T{0}</h1><p>One <span class="share-price">{0}</span>.<p>Two {0}.<b class=ad>Buy</b>',
        '<div class="widget"><h2>T{0}</h2><p>One {0}.<p>Two {0}.<div class=ad>Buy {0}</div></div>',
        '<h1>T{0}</h1><p>One {0}.<div class="ad-leaderboard"><p>Buy {0}</div><p>Two {0}.',
        '<h1>T{0}</h1><p>One {0}.<p>Two {0}.<div class="user-comments"><h4>{0}</h4><p>Well, {0}!',
        '<h1>T{0}</h1><p>One {0}.<p>Two {0}.<ul class="related-reading"><li><a href=/>See {0}</a>',
    ],
    ids=range(9),
)
@pytest.mark.parametrize("n_pages", [1, 6])
def test_varying_text_overrides_class_hints_except_for_ads_and_comments(page, n_pages):
    texts = extract_page_texts(*map(page.format, range(n_pages)))
    assert texts == [f"T{i}\nOne {i}.\nTwo {i}." for i in range(n_pages)]


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize("n_copies", [2, 5])
def test_near_duplicate_pages_keep_their_text(tag, n_copies):
    page = f"<title>News {{}}</title><{tag}><h1>{{}}</h1><p>{prose(1)}<p>{prose(2)}<p>{{}}</{tag}>"
    for headline, end in (("News", "End."), ("News {}", "End."), ("News", "End {}.")):
        copies = [(i, headline.format(i), end.format(i)) for i in range(n_copies)]
        expected = ["\n".join([h1, prose(1), prose(2), last]) for _, h1, last in copies]
        assert extract_page_texts(*(page.format(*copy) for copy in copies)) == expected


def test_article_is_kept_when_print_version_has_no_boilerplate():
    article = f"<div><h2>News</h2><p>{prose(1)}</p></div>"
    boilerplate = (
        "<div>Print this</div><section><h3>Comments</h3><p>Well said</section>"
    )
    assert (
        extract_page_texts(article + boilerplate, article) == [f"News\n{prose(1)}"] * 2
    )


def test_articles_with_common_prefix_are_not_duplicates():
    reports = [f"{prose('opening', 12)} {prose(i, 10)}" for i in range(3)]
    page = "<title>Daily</title><h1>Daily</h1><p>{}</p><div>Tell your friends!</div>"
    assert extract_page_texts(*map(page.format, reports)) == reports


def test_rare_unmarked_boilerplate_is_detected_across_cohorts():
    def make_tree(i):
        return parse(
            f"<h1>T{i}</h1><div>A {i}</div><p>B {i}" + "<div>No advice." * (i % 9 == 0)
        )

    cohorts = [list(map(make_tree, range(start, start + 9))) for start in (0, 9)]
    observations = [
        obs
        for cohort in cohorts
        for obs in wrappers.collect_observations(map(wrappers.outline, cohort))
    ]
    assert (
        extract_main_texts(cohorts[0], wrappers._find_constants(observations))[0]
        == "T0\nA 0\nB 0"
    )


def test_duplicated_article_is_not_treated_as_boilerplate():
    page = "<div class=ad>{}</div><div><h1>Title</h1><p>A text.</p><p>Its longer end.</p></div>"
    assert set(extract_page_texts(*map(page.format, range(9)))) == {
        "Title\nA text.\nIts longer end."
    }


def test_drops_boilerplate_around_and_inside_article():
    page = """<!DOCTYPE html><title>Site</title><header><h1>Site</h1><p>Motto</p></header>
        <div id="cookie-bar">We use cookies.</div><div class="page with-sidebar"><main><article>
        <header><h1>Fish &amp; chips</h1></header><p>One <b>bo</b>ld
        <a href="/x?a>b">link</a>.<script>write("</p>")</script><span class="ad">Buy</span>
        <aside>See also</aside><ul><li>first<li>second</ul><table><tr><td>a<td>b</table>
        <p hidden>No</p><form><label>Mail</label></form><blockquote>1 < 2&nbsp;&#33;</blockquote>
        <section class="comments"><article><p>A long comment by a reader.</p></article></section>
        </article></main><div class="sidebar"><p>Other things</p></div></div><footer>End</footer>"""
    assert extract_page_texts(page) == [
        "Fish & chips\nOne bold link.\nfirst\nsecond\na\nb\n1 < 2 !"
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text", "just text"),
        ("<p>a<br>b<!-- never closed", "a\nb"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<nav><a href=/>Home</a></nav>", ""),
        ("<nav>Menu<main><h1>T</h1><p>Never closed</p>", "T\nNever closed"),
        (
            "<div><section><h1>T</h1><p>The bulk</p></section><section>End",
            "T\nThe bulk\nEnd",
        ),
        ("<article>" + "<h2>h</h2><p>p</p>" * 3000, "\n".join("hp" * 3000)),
        ("<main><div class=entry-header><h1>T</h1></div><p>Text", "T\nText"),
        ("<h1>T</h1><p>Text<div><h3>2 Comments</h3><p>Well said</div>", "T\nText"),
        (f"<article><h1>T</h1><p>Text</article><div>{prose(1, 900)}</div>", "T\nText"),
    ],
    ids=range(11),
)
def test_edge_case_pages(page, text):
    assert extract_page_texts(page, page) == [text, text]


@pytest.mark.parametrize("depth", [0, 98, 99, 100, 5000])
def test_drops_boilerplate_and_hidden_text_at_any_depth(depth):
    page = """<nav>Menu</nav><h1>T</h1><p>One<span hidden>No</span><div class=ad><div>Buy</div>now
        </div><p>Two<div><h3>2 Comments</h3><p>Well said</div><footer><p>End</footer>"""
    assert extract_page_texts("<div>" * depth + page) == ["T\nOne\nTwo"]


@pytest.mark.parametrize(
    "opening", ["<nav>", "<article>", "<div class=ad><table><tr><td>"]
)
def test_extracts_article_after_many_unclosed_elements(opening):
    assert extract_page_texts(opening * 2000 + "<main><h1>T</h1><p>Text") == ["T\nText"]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map(" ".join), max_size=4))
def test_arbitrary_markup_yields_whitespace_normalised_blocks(pages):
    for text in filter(None, extract_page_texts(*pages)):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


def test_large_host_is_split_into_shards_and_cohorts(table, monkeypatch):
    monkeypatch.setattr(html_extraction, "PAGES_PER_TASK", 800)
    pages_df = table(
        PAGE_SCHEMA, *((i, f"x://Site/{i}", plain_site_page(i)) for i in range(1, 300))
    )
    texts = sorted_rows(extract_main_text(pages_df).select("page_id", "text"))
    assert texts == [(i, plain_site_article(i)) for i in range(1, 300)]


@pytest.mark.parametrize("block", ["<div class=disclaimer>", "<div>"])
@pytest.mark.parametrize("tag", ["div", "article"])
def test_drops_rare_layout_boilerplate_from_all_pages_of_large_host(
    table, monkeypatch, as_on_a_cluster, tag, block
):
    def make_page(i):
        content = f"<{tag}><h1>Part {i}</h1><div>{prose(i, 30)}</div><p>{prose(i + 0.5, 30)}</p>"
        return content + f"{block}No advice.</div>" * (i % 20 == 0)

    def expected_article(i):
        return f"Part {i}\n{prose(i, 30)}\n{prose(i + 0.5, 30)}"

    monkeypatch.setattr(html_extraction, "PAGES_PER_TASK", 800)
    rows = [(i, f"x://site/{i}", make_page(i)) for i in range(600)]
    pages_df = table(PAGE_SCHEMA, *rows, (600, "x://other/", make_page(600)))
    texts = sorted_rows(extract_main_text(pages_df).select("page_id", "text"))
    assert texts == [
        *((i, expected_article(i)) for i in range(600)),
        (600, expected_article(600) + "\nNo advice."),
    ]


def test_duplicates_and_chance_repeats_are_not_boilerplate_on_large_host(
    table, monkeypatch
):
    def make_blocks(i):
        if i % 50 == 1:
            return {"h1": "Copied", "pre": "The same in every shard."}
        byline = {"p class=byline": f"By writer {i % 3}"} if i % 20 == 0 else {}
        return {"h1": f"Part {i}", "p": prose(i, 30), **byline}

    monkeypatch.setattr(html_extraction, "PAGES_PER_TASK", 800)
    pages = (
        "".join(f"<{k}>{v}</{k}>" for k, v in make_blocks(i).items())
        for i in range(900)
    )
    pages_df = table(
        PAGE_SCHEMA, *((i, f"x://site/{i}", page) for i, page in enumerate(pages))
    )
    texts = sorted_rows(extract_main_text(pages_df).select("page_id", "text"))
    assert texts == [(i, "\n".join(make_blocks(i).values())) for i in range(900)]


def test_edge_case_rows(table):
    duplicate_row = (2, "x://a/", "<p>\U0001f600</p>")
    pages_df = with_conflicting_columns(
        table(
            PAGE_SCHEMA, (1, None, None), duplicate_row, duplicate_row, (None, "", "")
        )
    )
    assert sorted_rows(extract_main_text(pages_df)) == [
        (1, None, "", 0),
        *[(2, "x://a/", "\U0001f600", 1)] * 2,
        (None, "", "", 0),
    ]
    assert sorted_rows(extract_main_text(table(PAGE_SCHEMA))) == []
