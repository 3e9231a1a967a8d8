"""Tests for URL rules and the template tree, using synthetic URLs and labels."""

from random import Random

import pytest

from inkweave.llm import queries, recipe
from inkweave.llm.url_filter import UrlRule, TemplateTree
from tests.comparison import sorted_rows
from tests.llm.brute_force import url_parts, url_purities
from tests.llm.conftest import load_column_mapping, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, bad boolean"
PAGE_SCHEMA = "page_id bigint, url string"


def make_slug(number):
    return "".join(chr(ord("k") + int(digit)) for digit in str(number))


def test_matching_rules_determine_verdict(spark, data_dirs):
    urls = load_column_mapping(data_dirs["sf0.01"], "pages", "page_id", "url")
    rows = sorted_rows(queries.url_verdicts(spark, data_dirs["sf0.01"]))
    assert [row[0] for row in rows] == sorted(urls)
    for page_id, *parts, verdict, _, _ in rows:
        *expected, rule_verdict = url_parts(urls[page_id])
        assert parts == expected and verdict in (
            [rule_verdict] if rule_verdict else ["allow", "block"]
        )


def test_templates_are_generalised_merged_and_blocked_by_purity(table):
    site = "https://shop.example/"
    urls = [
        (f"{site}{section}/{make_slug(i)}", i % 10 == 0)
        for section in ("de", "en")
        for i in range(60)
    ]
    urls += [
        (f"{site}{section}/{i}.html", i % 10 > 0)
        for section in ("ads", "tag")
        for i in range(30)
    ]
    urls += [
        ("https://blog.example/tag/1.html", True),
        ("https://blog.example/tag/2.html", None),
    ]
    unseen = [
        f"{site}en/new",
        f"{site}tag/777.html",
        f"{site}fr/x",
        "https://blog.example/tag/3",
    ]
    tree = TemplateTree.fit(table(LABELLED_URL_SCHEMA, *urls))
    verdicts_df = tree.judge(
        table(PAGE_SCHEMA, *enumerate([*unseen, "https://new.example/tag/4.html"]))
    )
    assert sorted_rows(verdicts_df.select("page_id", "template", "verdict")) == [
        (0, "/{de..en}/*", "allow"),
        (1, "/{ads..tag}/{n}.html", "block"),
        (2, "/*/*", "allow"),
        (3, "/*/*", "allow"),
        (4, "/*/*", "allow"),
    ]


def test_handles_edge_case_urls(table):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "x://WWW.Example.COM/en/A?/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "x://m.example.com/en/#c": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "x://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://a.com?u=y://b.net/es/": ("a.com", "", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "x://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "x://net" + "/es" * 30_000: ("net", "/es" * 30_000, "net/es/", "block"),
    }
    pages_df = with_conflicting_columns(
        table(PAGE_SCHEMA, *enumerate(expected), (0, None), (None, None))
    )
    tree = TemplateTree.fit(
        pages_df.filter("page_id < 9").selectExpr("url", "boolean(NULL) AS bad")
    )
    verdicts = sorted_rows(tree.judge(pages_df, recipe.URL_RULES))
    assert [row[1:5] for row in verdicts] == [
        expected[None],
        *expected.values(),
        expected[None],
    ]


def test_crawler_trap_path_is_traversed_in_one_step(table):
    urls = [(f"x://trap.example{'/a' * 500}/{i}", True) for i in range(30)]
    result = (
        TemplateTree.fit(table(LABELLED_URL_SCHEMA, *urls))
        .judge(table(PAGE_SCHEMA, (1, urls[0][0])))
        .first()
    )
    assert (result.template, result.verdict) == ("/a" * 500 + "/{n}", "block")


def test_blocks_bad_branch_at_any_depth(table):
    urls = [
        (
            f"x://depth{make_slug(depth)}.example/{'deep/' * depth}{section}/{make_slug(i)}",
            section == "ads",
        )
        for depth in (0, 7, 200)
        for section in ("ads", "news")
        for i in range(60)
    ]
    tree = TemplateTree.fit(table(LABELLED_URL_SCHEMA, *urls))
    verdicts_df = tree.judge(table(PAGE_SCHEMA, *enumerate(url for url, _ in urls)))
    assert [row[4] == "block" for row in sorted_rows(verdicts_df)] == [
        is_bad for _, is_bad in urls
    ]
    assert len(tree.levels) == 2


def test_purities_match_recursive_reference(table):
    rng, labelled = Random(5), []
    for _ in range(9000):
        section = rng.randrange(12)
        subsection = rng.choice(["a/", "b/", "c/"])
        segments = [
            f"{make_slug(section)}/",
            *["only/"] * (section % 2),
            subsection,
            rng.choice("xyz"),
        ]
        if rng.random() < 0.1:
            segments = [*segments[: rng.randrange(3)], make_slug(rng.randrange(5000))]
        is_bad = rng.random() < (section / 11 if subsection != "c/" else 0.5)
        host = rng.choice(["big"] * 300 + ["small", make_slug(section)])
        labelled.append((host, segments, rng.choice([is_bad, is_bad, is_bad, None])))
    urls = [
        (f"x://{host}/{''.join(segments)}", is_bad)
        for host, segments, is_bad in labelled
    ]
    tree = TemplateTree.fit(table(LABELLED_URL_SCHEMA, *urls))
    verdicts_df = tree.judge(table(PAGE_SCHEMA, *enumerate(url for url, _ in urls)))
    assert [row[-1] for row in sorted_rows(verdicts_df)] == pytest.approx(
        url_purities(labelled)
    )


def test_tied_rules_block_and_purity_at_threshold_is_allowed(table):
    tree = TemplateTree.fit(table(LABELLED_URL_SCHEMA))
    pages_df = table(PAGE_SCHEMA, (1, "x://a/b"), (2, "x://c/"))
    rules = [UrlRule("block", "a"), UrlRule("allow", "a")]
    verdicts_df = tree.judge(pages_df, rules, max_purity=0)
    assert sorted_rows(verdicts_df.select("page_id", "verdict")) == [
        (1, "block"),
        (2, "allow"),
    ]


def test_handles_empty_input(table):
    tree = TemplateTree.fit(table(LABELLED_URL_SCHEMA))
    assert sorted_rows(tree.judge(table(PAGE_SCHEMA))) == []
    assert tree.judge(table(PAGE_SCHEMA, (1, "x://a/b"))).first().verdict == "allow"
