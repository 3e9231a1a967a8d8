"""URL filtering with explicit rules and a learned tree of path templates.

Each host's paths form a tree. Numbers, long ids and rare segments are replaced with wildcards.
Sibling branches whose bad-page rates do not differ significantly are merged to pool their labels.
A template's purity is its bad-page rate, smoothed towards its parent's. The tree is built level by
level with aggregations and joins, so a host's URLs are never collected into a single task. There
is no depth limit: a prefix shared by all paths in a branch is consumed in one step, and a branch
keeps splitting while it meets the minimum support and contains both good and bad pages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkweave.functions.literals import double_literal, text_literal
from inkweave.llm.corpus import sanitise_text
from inkweave.plans.joins import lookup
from inkweave.plans.staging import RollingCheckpoint, stage, stage_with_totals

HOST_PATTERN = r"://([^/?#]*)"
PATH_PATTERN = r"://[^/?#]*([^?#]*)"
LONG_ID_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
)
# A branch is split off when the absolute z-score of its bad-page count exceeds this threshold.
CRITICAL_Z_SCORE = 2.58
COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
NODE_KEY_COLUMNS = ("host", "template")
SIBLING_KEYS = (*NODE_KEY_COLUMNS, "wildcard")


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url_col: str) -> Column:
    """Extract the host and lowercase its ASCII letters, or return an empty string if there is none.

    The host is the text between the first `://` and the next `/`, `?` or `#`.
    """
    host = F.regexp_extract(sanitise_text(url_col), HOST_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def parse_urls(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse the `url` column into `(*keep_cols, host, path, segments)`.

    Host and path are empty if the URL has no `://`. Segments keep their trailing slash, and any
    numbers and long ids in them are replaced with placeholders.
    """
    path = F.regexp_extract(sanitise_text("url"), PATH_PATTERN, 1)
    masked_path = F.regexp_replace(
        F.expr("substring(path, 2)"), LONG_ID_PATTERN, "{id}"
    )
    segments = F.split(F.regexp_replace(masked_path, "[0-9]+", "{n}"), "(?<=/)")
    parsed = pages.select(
        *keep_cols, extract_host("url").alias("host"), path.alias("path")
    )
    return parsed.withColumn("segments", segments)


def longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return `(name, verdict)` of the longest rule matching `host` and `path`; block wins ties."""
    cases = ["WHEN false THEN named_struct('name', '', 'verdict', '')"]
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True):
        host, path = rule.host.lower(), rule.path
        verdict = text_literal(rule.verdict)
        name = text_literal(host + path)
        cases.append(
            f"WHEN endswith(concat('.', host), {text_literal('.' + host)}) "
            f"AND startswith(path, {text_literal(path)}) "
            f"THEN named_struct('name', {name}, 'verdict', {verdict})"
        )
    return F.expr(f"CASE {' '.join(cases)} END")


def _aggregate_totals(
    df: DataFrame, *keys: Column | str, **extra_aggs: str
) -> DataFrame:
    aggs = {**{column: f"sum({column})" for column in COUNT_COLUMNS}, **extra_aggs}
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )


def _nodes(paths: DataFrame, min_support: int) -> DataFrame:
    """Return `(host, template, run, is_mixed)` for each template that meets `min_support`.

    `run` is the longest common prefix of the remaining segments of the template's paths. It never
    includes a path's last segment.
    """
    first_difference = "array_position(zip_with(low, high, (a, b) -> a <=> b), false)"
    return (
        _aggregate_totals(paths, *NODE_KEY_COLUMNS, low="min(rest)", high="max(rest)")
        .filter(f"n_urls >= {int(min_support)}")
        .selectExpr(
            *NODE_KEY_COLUMNS,
            f"slice(low, 1, int(if(low = high, size(low), {first_difference})) - 1) AS run",
            "n_bad > 0 AND n_bad < n_labelled AS is_mixed",
        )
    )


def _join_branch_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each path to its node and add the `segment` after the prefix `run` and its `wildcard`.

    Both columns are null if the path does not match the prefix or ends within it.
    """
    extends_prefix = "size(rest) > size(run) AND slice(rest, 1, size(run)) = run"
    return lookup(paths, nodes, NODE_KEY_COLUMNS, "left").selectExpr(
        "*",
        f"if({extends_prefix}, get(rest, size(run)), NULL) AS segment",
        f"if({extends_prefix}, if(size(rest) > size(run) + 1, '*/', '*'), NULL) AS wildcard",
    )


def _cluster_siblings(branches: DataFrame) -> DataFrame:
    """Add a `cluster` column that groups sibling branches with similar bad-page rates.

    Each cluster is split into branches above, below and consistent with its pooled rate, until no
    branch differs significantly from its cluster.
    """
    keys = [*SIBLING_KEYS, "cluster"]
    residual = "n_bad - n_labelled * share"
    is_outlier = (
        f"abs({residual}) > {CRITICAL_Z_SCORE} * sqrt(n_labelled * share * (1 - share))"
    )
    checkpoint = RollingCheckpoint()
    clustered = branches.selectExpr("*", "'' AS cluster")
    while True:
        pooled_rates = clustered.groupBy(*keys).agg(
            F.expr("try_divide(sum(n_bad), sum(n_labelled)) AS share")
        )
        clustered, reassigned = checkpoint.advance(
            lookup(clustered, pooled_rates, keys).selectExpr(
                *branches.columns,
                f"concat(cluster, if({is_outlier}, if({residual} > 0, '+', '-'), '=')) AS cluster",
            ),
            n="count_if(NOT endswith(cluster, '='))",
        )
        if not reassigned["n"]:
            return clustered


def _build_edges(paths: DataFrame, min_support: int, purity_sql: str) -> DataFrame:
    """Return `(host, template, segment, name, child_purity)`, mapping each branch to its child."""
    segment_counts = _aggregate_totals(
        paths.filter("segment IS NOT NULL"), *SIBLING_KEYS, "purity", "segment"
    )
    segment_or_wildcard = F.expr(
        f"if(n_urls < {int(min_support)}, wildcard, segment) AS segment"
    )
    branches = _cluster_siblings(
        stage(
            _aggregate_totals(
                segment_counts, *SIBLING_KEYS, "purity", segment_or_wildcard
            )
        )
    )
    name_sql = """CASE
        WHEN bool_or(segment = wildcard) THEN wildcard
        WHEN count(*) = 1 THEN min(segment)
        ELSE concat('{', btrim(min(segment), '/'), '..', btrim(max(segment), '/'), '}',
            substring(wildcard, 2))
        END"""
    children = _aggregate_totals(
        branches, *SIBLING_KEYS, "purity", "cluster", name=name_sql
    ).selectExpr(*SIBLING_KEYS, "cluster", "name", f"{purity_sql} AS child_purity")
    return lookup(branches, children, [*SIBLING_KEYS, "cluster"]).select(
        *NODE_KEY_COLUMNS, "segment", "name", "child_purity"
    )


def _pad_with_wildcards(template_col: str, segments_col: str) -> str:
    """Return SQL that appends one wildcard to `template_col` for each segment in `segments_col`."""
    return f"concat({template_col}, array_join(array_repeat('*', size({segments_col})), '/'))"


class TreeLevel(NamedTuple):
    """The template nodes at one depth of the tree and the edges to their children."""

    nodes: DataFrame
    edges: DataFrame

    def descend(self, paths: DataFrame) -> DataFrame:
        """Move each path down one level, updating `template`, `purity` and `rest`.

        An exact segment match takes precedence over the wildcard edge. A path that stops at this
        level gets its final template and an empty `rest`.
        """
        wildcard_edges = self.edges.filter("segment IN ('*', '*/')")
        wildcard_edges = wildcard_edges.toDF(*SIBLING_KEYS, "other", "other_purity")
        joined = lookup(
            _join_branch_nodes(paths, self.nodes),
            self.edges,
            [*NODE_KEY_COLUMNS, "segment"],
            "left",
        )
        advance_exprs = {
            "template": "coalesce(concat(template, array_join(run, ''), taken), template)",
            "purity": "coalesce(child_purity, other_purity, purity)",
            "rest": "if(taken IS NULL, rest, slice(rest, size(run) + 2, size(rest)))",
            "goes_on": "taken IS NOT NULL AND is_mixed",
        }
        finalise_exprs = {
            "template": f"if(goes_on, template, {_pad_with_wildcards('template', 'rest')})",
            "rest": "if(goes_on, rest, array())",
        }
        joined = lookup(joined, wildcard_edges, SIBLING_KEYS, "left")
        for exprs in (
            {"taken": "coalesce(name, other)"},
            advance_exprs,
            finalise_exprs,
        ):
            joined = joined.withColumns(
                {name: F.expr(sql) for name, sql in exprs.items()}
            )
        return joined.select(*paths.columns)


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: `roots (host, purity)`, the levels below, and the purity for unseen hosts."""

    roots: DataFrame
    levels: Sequence[TreeLevel]
    base_purity: float

    @classmethod
    def fit(
        cls, urls: DataFrame, min_support: int = 5, smoothing: float = 5.0
    ) -> TemplateTree:
        """Fit the tree on `(url, bad)` rows, where `bad` is null for unlabelled pages.

        Segments that occur in fewer than `min_support` rows become wildcards. The parent's purity
        is a prior with the weight of `smoothing` labels. If there are no labels, every purity is 0.
        """
        if smoothing <= 0:
            raise ValueError("the smoothing must be positive")
        pages = parse_urls(urls, "bad").selectExpr(
            "*",
            "1 AS n_urls",
            "int(bad IS NOT NULL) AS n_labelled",
            "int(bad IS TRUE) AS n_bad",
        )
        checkpoint = RollingCheckpoint()
        paths, totals = checkpoint.advance(
            _aggregate_totals(pages, "host", F.expr("segments AS rest")),
            n="count(*)",
            base=f"coalesce(sum(n_bad) / (sum(n_labelled) + {double_literal(smoothing)}), 0)",
        )
        prior_weight = double_literal(smoothing)
        base_purity = totals["base"]
        purity_sql = (
            f"(n_bad + {prior_weight} * purity) / (n_labelled + {prior_weight})"
        )
        hosts = _aggregate_totals(paths, "host").withColumn(
            "purity", F.lit(base_purity)
        )
        roots = stage(hosts.selectExpr("host", f"{purity_sql} AS purity"))
        paths = lookup(paths, roots, "host").withColumn("template", F.lit("/"))
        levels = []
        while totals["n"]:
            nodes = stage(_nodes(paths, min_support))
            levels.append(
                TreeLevel(
                    nodes,
                    stage(
                        _build_edges(
                            _join_branch_nodes(paths, nodes), min_support, purity_sql
                        )
                    ),
                )
            )
            remaining_paths = levels[-1].descend(paths).filter("size(rest) > 0")
            paths, totals = checkpoint.advance(remaining_paths, n="count(*)")
        return cls(roots, levels, base_purity)

    def templates(self, paths: DataFrame) -> DataFrame:
        """Add `purity` and `template` to `(host, segments)` rows, including unseen paths."""
        active = lookup(paths, self.roots, "host", "left").fillna(
            {"purity": self.base_purity}
        )
        active = active.selectExpr("*", "'/' AS template", "segments AS rest")
        finished = []
        for level in self.levels:
            active, remaining = stage_with_totals(
                level.descend(active), n="count_if(size(rest) > 0)"
            )
            if not remaining["n"]:
                break
            finished.append(active.filter("size(rest) = 0"))
            active = active.filter("size(rest) > 0")
        active = active.withColumn(
            "template", F.expr(_pad_with_wildcards("template", "rest"))
        )
        return reduce(DataFrame.union, finished, active).drop("rest")

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), max_purity: float = 0.7
    ) -> DataFrame:
        """Classify each `(page_id, url)` row as `allow` or `block`.

        Returns `(page_id, host, path, rule, verdict, template, purity)`. The longest matching rule
        sets the verdict. If none matches, the page is blocked when its template's purity exceeds
        `max_purity`. Null and malformed URLs are all treated as the empty host. Duplicate rows are
        preserved.
        """
        urls = parse_urls(pages, "page_id")
        templates = stage(self.templates(urls.select("host", "segments").distinct()))
        predicted_verdict = (
            f"if(purity > {double_literal(max_purity)}, 'block', 'allow')"
        )
        return (
            lookup(urls, templates, ["host", "segments"])
            .withColumn("rule", longest_matching_rule(rules))
            .selectExpr(
                "page_id",
                "host",
                "path",
                "rule.name AS rule",
                f"coalesce(rule.verdict, {predicted_verdict}) AS verdict",
                "template",
                "purity",
            )
        )
