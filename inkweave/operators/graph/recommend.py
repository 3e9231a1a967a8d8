"""Friend-of-friend recommendations from links `(user_id, friend_id)`, which may repeat.

A candidate for a user is someone a friend lists, other than the user and the user's friends.
`mutual` counts the friends who list the candidate. Ties go to the id that is smaller as text.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkweave.operators.graph.contenders import (
    KNOWN,
    LISTED,
    NOMINATED,
    count_contenders,
)
from inkweave.operators.graph.links import degree_deltas, sum_degrees
from inkweave.operators.graph.paths import exclude_friends, mutual_counts, two_hop_paths
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import estimate_task_count
from inkweave.plans.ranking import SortOrder, score_desc, add_row_numbers, top_k
from inkweave.plans.staging import stage, stage_with_totals

# Friend lists are split into pages of about this size. A hub is a user with multiple pages.
PAGE_SIZE = 512
PATHS_PER_TASK = 1_000_000
# Count-only tasks hold just a few users' paths in memory at a time, so they can process more.
COUNTED_PATHS_PER_TASK = 4_000_000
MAX_DIRECT_HUB_PATHS = 20_000_000
MAX_HUBS_PER_CIRCLE = 16
# Approximate cost of a pre-aggregated path (sorted, staged and joined) relative to a direct one.
TALLY_COST = 8
COLUMNS = ("user_id", "rank", "candidate_id", "mutual")
# Columns on every candidate message: the recipient and the metadata needed for aggregation.
ASKER = ("user_id", "n_pages", "circle", "n_hubs")


class Measure(NamedTuple):
    """SQL to aggregate a candidate's paths, and SQL to merge the result with a hub group's `tally`.

    Rows with a null `weight` only add a candidate for scoring and do not count as paths.
    """

    of_paths: str
    with_tally: str


PLAIN_MEASURES = {"mutual": Measure("count(weight)", "mutual + nvl(tally.mutual, 0)")}
WEIGHTED_MEASURES = PLAIN_MEASURES | {
    "score": Measure("sum(weight)", "nvl(score, 0) + nvl(tally.score, 0)"),
    "via_no": Measure("min(via_no)", "least(via_no, tally.via_no)"),
}


def recommend_for_users(links: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Return `(user_id, rank, candidate_id, mutual)` for a few `users`, scanning `links` twice."""
    user_links = stage(links.join(users, "user_id", "semi").distinct())
    candidates = exclude_friends(
        mutual_counts(two_hop_paths(user_links, links)), user_links
    )
    return top_k(
        candidates, ["user_id"], _candidate_sort_order(PLAIN_MEASURES), k
    ).select(*COLUMNS)


def _two_hop_links(links: DataFrame, users: DataFrame) -> DataFrame:
    """Keep only the links needed to recommend for `users`: their own and their friends'."""
    friends = lookup(links, users, "user_id", "semi").select("friend_id")
    return stage(
        lookup(links, stage(users.union(friends).distinct()), "user_id", "semi")
    )


def _index_members(links: DataFrame, page_size: int) -> DataFrame:
    """Return `(name, number, n_friends, n_listed_by, n_pages)` per endpoint, counting duplicates.

    `name` is the original id. `number` is an order-preserving surrogate key used in all paths.
    """
    return (
        sum_degrees(degree_deltas(links))
        .orderBy("user_id")
        .selectExpr(
            "user_id AS name",
            "monotonically_increasing_id() AS number",
            "n_friends",
            "n_listed_by",
            f"ceil(n_friends / {page_size}) AS n_pages",
        )
    )


def _remap_values(rows: DataFrame, pairs: DataFrame, *columns: str) -> DataFrame:
    """Replace the values in `columns` using the `(old, new)` mapping in `pairs`."""
    for column in columns:
        select_exprs = (
            f"_new AS {name}" if name == column else name for name in rows.columns
        )
        rows = lookup(rows, pairs.toDF(column, "_new"), column).selectExpr(
            *select_exprs
        )
    return rows


def _paginate_friend_lists(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return `(user_id, n_pages, friends)` per page of distinct friends, using surrogate keys."""
    encoded_links = _remap_values(links, members.select("name", "number"), "friend_id")
    return (
        lookup(
            encoded_links,
            members.selectExpr("name AS user_id", "number", "n_pages"),
            "user_id",
        )
        .groupBy(
            "number", "n_pages", F.expr("pmod(xxhash64(friend_id), n_pages) AS page")
        )
        .agg(F.expr("collect_set(friend_id) AS friends"))
        .selectExpr("number AS user_id", "n_pages", "friends")
    )


def _build_candidate_pages(pages: DataFrame, numbered: bool) -> DataFrame:
    """Convert friend list pages into second-hop rows `(via_id, weight, candidates, via_no)`.

    If `numbered`, `via_no` increases with out-degree and then id. Aggregating this single number
    instead of the `(degree, id)` pair avoids sorting all paths.
    """
    hub_degrees = (
        pages.filter("n_pages > 1")
        .groupBy("user_id")
        .agg(F.expr("sum(size(friends)) AS n"))
    )
    pages_with_degree = lookup(pages, hub_degrees, "user_id", "left").withColumn(
        "degree", F.expr("coalesce(n, size(friends))")
    )
    columns = (
        "user_id AS via_id",
        "1 / ln(1 + degree) AS weight",
        "friends AS candidates",
    )
    if not numbered:
        return pages_with_degree.selectExpr(*columns, "0L AS via_no")
    sorted_pages = pages_with_degree.orderBy("degree", "user_id", F.expr("friends[0]"))
    return stage(
        sorted_pages.selectExpr(*columns, "monotonically_increasing_id() AS via_no")
    )


def _assign_hub_groups(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return `(user_id, circle, hubs)` with the hub group that saves each user the most work.

    The options are the prefixes of the user's hubs, sorted by descending degree. A longer prefix
    avoids more paths, but fewer users share the cost of pre-aggregating it. A friend list too large
    for one task is pre-aggregated even for a single user.
    """
    followed_hubs = lookup(
        links, hubs.selectExpr("user_id AS friend_id", "n_friends"), "friend_id"
    )
    hub_order = [F.desc("n_friends"), "friend_id"]
    running_window = "OVER (PARTITION BY user_id ORDER BY rank)"
    prefixes = stage(
        top_k(followed_hubs.distinct(), ["user_id"], hub_order, MAX_HUBS_PER_CIRCLE)
        .selectExpr(
            "user_id",
            f"collect_list(friend_id) {running_window} AS hubs",
            f"sum(n_friends) {running_window} AS spared",
            f"count_if(n_friends > {PATHS_PER_TASK}) {running_window} AS n_too_long",
        )
        .withColumn("circle", F.expr("unhex(md5(to_json(hubs)))"))
    )
    savings_sql = f"spared * (1 - {TALLY_COST} / n_users)"
    return (
        lookup(
            prefixes,
            prefixes.groupBy("circle").agg(F.expr("count(*) AS n_users")),
            "circle",
        )
        .filter(f"n_too_long > 0 OR {savings_sql} > 0")
        .groupBy("user_id")
        .agg(F.expr(f"max(struct(n_too_long, {savings_sql}, circle, hubs)) AS best"))
        .select("user_id", "best.circle", "best.hubs")
    )


def _measure_aggregates(measures: dict[str, Measure]) -> list[Column]:
    return [
        F.expr(f"{measure.of_paths} AS {name}") for name, measure in measures.items()
    ]


def _aggregate_hub_candidates(
    hub_groups: DataFrame, candidate_pages: DataFrame, measures: dict[str, Measure]
) -> DataFrame:
    """Score and rank each hub group's candidates as `(circle, candidate_id, *measures, place)`."""
    hubs = hub_groups.selectExpr("circle", "explode(hubs) AS via_id").distinct()
    pages, totals = stage_with_totals(
        lookup(candidate_pages, hubs, "via_id"),
        n_paths="coalesce(sum(size(candidates)), 0)",
    )
    hub_scores = (
        pages.repartition(
            estimate_task_count(pages.sparkSession, totals["n_paths"], PATHS_PER_TASK)
        )
        .selectExpr("*", "explode(candidates) AS candidate_id")
        .groupBy("circle", "candidate_id")
        .agg(*_measure_aggregates(measures))
    )
    return add_row_numbers(
        hub_scores, _candidate_sort_order(measures), "place", group=["circle"]
    )


def _top_hub_candidate_messages(
    recipients: DataFrame, hub_scores: DataFrame, k: int, page_size: int
) -> DataFrame:
    """Build messages with enough top-ranked hub group candidates to cover each user's top `k`."""
    ranked_pages = hub_scores.groupBy(
        "circle", F.expr(f"place DIV {page_size} AS page")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(place, candidate_id))).candidate_id AS ranked"
        )
    )
    # Over-fetch, since the user and each existing friend may occupy a position in the ranking.
    required_pages = (
        recipients.filter("circle IS NOT NULL")
        .groupBy(*ASKER)
        .agg(F.expr(f"{k} + 1 + sum(size(friends)) AS n_places"))
        .selectExpr(
            "*", f"explode(sequence(0, (n_places - 1) DIV {page_size})) AS page"
        )
    )
    top_candidates_sql = (
        f"slice(ranked, 1, int(least({page_size}, n_places - page * {page_size})))"
    )
    return lookup(required_pages, ranked_pages, ["circle", "page"]).selectExpr(
        *ASKER, "NULL", "NULL", "false", top_candidates_sql
    )


def _build_candidate_messages(
    recipients: DataFrame, candidate_pages: DataFrame, via_ids_sql: str
) -> DataFrame:
    """Build messages `(*ASKER, weight, via_no, known, candidates)` from the lists of the friends in
    the array expression `via_ids_sql`, plus the user's own list, flagged as `known`."""
    first_hop = recipients.selectExpr(*ASKER, f"explode({via_ids_sql}) AS via_id")
    return (
        lookup(first_hop, candidate_pages, "via_id")
        .selectExpr(*ASKER, "weight", "via_no", "false AS known", "candidates")
        .union(recipients.selectExpr(*ASKER, "NULL", "NULL", "true", "friends"))
    )


def _aggregate_candidate_messages(
    messages: DataFrame, measures: dict[str, Measure], n_paths: int, k: int
) -> DataFrame:
    """Return `(user_id, circle, candidate_id, *measures)` for a superset of each user's top `k`.

    Whole pages are shuffled to the user's task rather than individual paths. A hub has too many
    candidates for one task, so those are shuffled individually, into one slice per page. Unweighted
    counts are computed directly from the pages, without a row per path or candidate.
    """
    payloads_sql = (
        "if(n_pages = 1, array(candidates), transform(candidates, id -> array(id)))"
    )
    is_unweighted = measures == PLAIN_MEASURES
    paths_per_task = COUNTED_PATHS_PER_TASK if is_unweighted else PATHS_PER_TASK
    partitioned_messages = (
        messages.selectExpr(
            *ASKER, "weight", "via_no", "known", f"explode({payloads_sql}) AS parcel"
        )
        .withColumn("slice", F.expr("pmod(xxhash64(parcel[0]), n_pages)"))
        .withColumn(
            "kind", F.expr(f"if(known, {KNOWN}, nvl2(weight, {LISTED}, {NOMINATED}))")
        )
        .repartition(
            estimate_task_count(messages.sparkSession, n_paths, paths_per_task),
            "user_id",
            "slice",
        )
    )
    if is_unweighted:
        group_key_type = dict(messages.dtypes)["circle"]
        schema = f"user_id bigint, circle {group_key_type}, candidate_id bigint, mutual bigint"
        return (
            partitioned_messages.select(
                "user_id", "slice", "circle", "n_hubs", "kind", "parcel"
            )
            .sortWithinPartitions("user_id", "slice")
            .mapInArrow(partial(count_contenders, k=k), schema)
        )
    return (
        partitioned_messages.selectExpr("*", "explode_outer(parcel) AS candidate_id")
        .groupBy("user_id", "slice", "circle", "candidate_id")
        .agg(F.expr("bool_or(known) AS known"), *_measure_aggregates(measures))
        .filter("NOT known AND candidate_id != user_id")
    )


def _candidate_sort_order(measures: dict[str, Measure]) -> SortOrder:
    return [
        score_desc("score") if "score" in measures else F.desc("mutual"),
        "candidate_id",
    ]


def _top_k_candidates(
    scored: DataFrame, measures: dict[str, Measure], k: int
) -> DataFrame:
    candidates = scored.select("user_id", "candidate_id", *measures)
    return top_k(candidates, ["user_id"], _candidate_sort_order(measures), k)


def collect_recommendation_lists(recommendations: DataFrame) -> DataFrame:
    """Collect each user's recommendations into `(user_id, candidate_ids)`, ordered by rank."""
    ranked_ids_sql = "sort_array(collect_list(struct(rank, candidate_id))).candidate_id"
    return recommendations.groupBy("user_id").agg(
        F.expr(f"{ranked_ids_sql} AS candidate_ids")
    )


def recommend_all(
    links: DataFrame,
    k: int = 10,
    users: DataFrame | None = None,
    weighted: bool = False,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the exact top `k` as `(user_id, rank, candidate_id, mutual)` for everyone or `users`.

    If `weighted`, a mutual friend with `d` friends contributes `1 / ln(1 + d)` to `score`, which
    determines the ranking, and `via_id` is the mutual friend with the lowest out-degree.

    Exploding a hub's list for each follower is quadratic. When that yields too many paths, users
    who follow the same hubs share a hub group (`circle`), whose lists are pre-aggregated once.
    Candidates also reached through other friends are joined to those aggregates. The rest rank
    identically across the group, so only the top ones are needed. No friend list is truncated.
    """
    measures = WEIGHTED_MEASURES if weighted else PLAIN_MEASURES
    if users is not None:
        links = _two_hop_links(links, users)
    path_count_template = "coalesce(sum(if({}, double(n_friends) * n_listed_by, 0)), 0)"
    members, path_counts = stage_with_totals(
        _index_members(links, page_size),
        hubs=path_count_template.format("n_pages > 1"),
        others=path_count_template.format("n_pages = 1"),
    )
    pages = stage(_paginate_friend_lists(links, members))
    candidate_pages, recipients = (
        _build_candidate_pages(pages, numbered=weighted),
        pages,
    )
    if users is not None:
        encoded_users = _remap_values(
            users, members.select("name", "number"), "user_id"
        )
        recipients = lookup(pages, encoded_users, "user_id", "semi")

    def recommend_directly(recipients: DataFrame, n_paths: int) -> DataFrame:
        ungrouped = recipients.withColumns({"circle": F.lit(0), "n_hubs": F.lit(0)})
        messages = _build_candidate_messages(ungrouped, candidate_pages, "friends")
        return _top_k_candidates(
            _aggregate_candidate_messages(messages, measures, n_paths, k), measures, k
        )

    if path_counts["hubs"] <= MAX_DIRECT_HUB_PATHS:
        top_candidates = recommend_directly(
            recipients, path_counts["others"] + path_counts["hubs"]
        )
    else:
        hubs = stage(
            members.filter("n_pages > 1").selectExpr("number AS user_id", "n_friends")
        )
        hub_groups = stage(
            _assign_hub_groups(
                pages.selectExpr("user_id", "explode(friends) friend_id"), hubs
            )
        )
        hub_scores = _aggregate_hub_candidates(hub_groups, candidate_pages, measures)
        recipients = lookup(recipients, hub_groups, "user_id", "left")
        # Users without a hub group need no score lookup, so tasks emit only their top candidates.
        top_candidates = recommend_directly(
            recipients.filter("circle IS NULL"), path_counts["others"]
        )
        recipients = recipients.filter("circle IS NOT NULL").withColumn(
            "n_hubs", F.size("hubs")
        )
        messages = _build_candidate_messages(
            recipients,
            candidate_pages,
            "coalesce(array_except(friends, hubs), friends)",
        )
        messages = messages.union(
            _top_hub_candidate_messages(recipients, hub_scores, k, page_size)
        )
        scored = lookup(
            _aggregate_candidate_messages(messages, measures, path_counts["others"], k),
            hub_scores.selectExpr(
                "circle", "candidate_id", f"struct({', '.join(measures)}) AS tally"
            ),
            ["circle", "candidate_id"],
            "left",
        ).withColumns(
            {name: F.expr(measure.with_tally) for name, measure in measures.items()}
        )
        top_candidates = top_candidates.union(_top_k_candidates(scored, measures, k))

    id_mapping = members.select("number", "name")
    if not weighted:
        return _remap_values(
            top_candidates.select(*COLUMNS), id_mapping, "user_id", "candidate_id"
        )
    top_candidates = lookup(top_candidates, candidate_pages, "via_no").select(
        *COLUMNS, "score", "via_id"
    )
    return _remap_values(
        top_candidates, id_mapping, "user_id", "candidate_id", "via_id"
    )
