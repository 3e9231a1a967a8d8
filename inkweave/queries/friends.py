"""Queries for friend lists, friend recommendations and graph analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkweave.functions.sampling import is_train_split
from inkweave.jobs import friends as jobs
from inkweave.operators.classify import logistic
from inkweave.operators.graph import (
    cores,
    distances,
    groups,
    links,
    paths,
    recommend,
    structure,
    uptake,
    walks,
)
from inkweave.operators.graph.network import Network
from inkweave.plans.parallelism import repartition_small_scan
from inkweave.plans.ranking import last_n_rows
from inkweave.plans.staging import new_shared_path, stage
from inkweave.sources.tables import load_table, table_path


def _load_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        load_table(spark, data_dir, "friend_lists"), "line_no"
    )


def _neighbours(spark: SparkSession, data_dir: str) -> Network:
    return Network.build(_load_friend_lists(spark, data_dir), directed=False)


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten friend list rows, to verify that the file was fully loaded."""
    return last_n_rows(load_table(spark, data_dir, "friend_lists"), "line_no")


def audit_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each user's friend list.

    Covers duplicate rows and empty, self-referencing, duplicate, dangling and
    unreciprocated entries.
    """
    return links.audit(_load_friend_lists(spark, data_dir))


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the edge table, with reciprocal edges flagged."""
    output_path = new_shared_path(spark, "edges")
    return jobs.export_edges(spark, table_path(data_dir, "friend_lists"), output_path)


def reverse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's followers, i.e. the users who list them as a friend."""
    return links.collect_followers(_load_friend_lists(spark, data_dir))


def follower_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's followers in pages of 500."""
    return links.paginate_followers(_load_friend_lists(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree and in-degree distributions."""
    return links.degree_distribution(_load_friend_lists(spark, data_dir))


def merge_friend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the friend events into the friend lists and return the saved result."""
    return jobs.merge_friend_lists(
        spark,
        friend_lists=table_path(data_dir, "friend_lists"),
        events=table_path(data_dir, "friend_events"),
        output=new_shared_path(spark, "friend-lists"),
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten users."""
    return links.sample_users(load_table(spark, data_dir, "friend_lists"))


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-hop (friend-of-friend) paths starting at each user."""
    pairs = stage(links.neighbour_pairs(_load_friend_lists(spark, data_dir)))
    return paths.count_two_hop_paths(links.pairs_to_links(pairs))


def mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's tie strength: how many of the user's other friends list that friend."""
    return structure.compute_tie_strengths(
        stage(links.neighbour_pairs(_load_friend_lists(spark, data_dir)))
    )


def exclude_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's two-hop paths, excluding those that end at an existing friend."""
    return paths.count_two_hop_paths(
        stage(mutual_counts(spark, data_dir)), excluded="mutual"
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's top ten candidate IDs into an array ordered by rank."""
    return recommend.collect_recommendation_lists(
        recommend.recommend_all(
            links.explode_friend_lists(_load_friend_lists(spark, data_dir))
        )
    )


def recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten candidates by mutual friend count for ten sampled users."""
    output_path = new_shared_path(spark, "recommendations")
    return jobs.recommend_to_sample(
        spark, table_path(data_dir, "friend_lists"), output_path
    )


def recommend_friends_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top ten recommendations for every user."""
    output_path = new_shared_path(spark, "recommendations")
    return jobs.recommend_to_everyone(
        spark, table_path(data_dir, "friend_lists"), output_path
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation with its top three mutual friends and a reciprocity flag."""
    output_path = new_shared_path(spark, "reasons")
    return jobs.recommend_with_reasons(
        spark, table_path(data_dir, "friend_lists"), output_path
    )


def recommend_friends_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten candidates per user, down-weighting high-degree mutual friends."""
    return recommend.recommend_all(
        links.explode_friend_lists(_load_friend_lists(spark, data_dir)), weighted=True
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh saved recommendations from friend events and return the changes by user and rank."""
    output_path = new_shared_path(spark, "recommendations")
    jobs.recommend_to_everyone(spark, table_path(data_dir, "friend_lists"), output_path)
    return jobs.refresh_recommendations(
        spark, table_path(data_dir, "friend_events"), output_path
    )


def recommend_by_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten candidates at any distance for ten sampled users, by personalised PageRank."""
    network = Network.build(_load_friend_lists(spark, data_dir), directed=True)
    return walks.recommend_by_personalised_pagerank(
        network, sample_users(spark, data_dir)
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@k and recall@k for k = 1 to 10 against friendships added later."""
    friend_lists = _load_friend_lists(spark, data_dir)
    recommendations = recommend.recommend_all(links.explode_friend_lists(friend_lists))
    return uptake.evaluate_hit_rate(
        recommendations, friend_lists, load_table(spark, data_dir, "friend_events")
    )


def learn_friend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recommendation's acceptance probability for the held-out 30% of users."""
    friend_lists = _load_friend_lists(spark, data_dir)
    events = load_table(spark, data_dir, "friend_events")
    recommendations = recommend.recommend_all(links.explode_friend_lists(friend_lists))
    examples = stage(uptake.build_link_examples(recommendations, friend_lists, events))
    is_train = is_train_split("user_id")
    model = uptake.fit_link_model(
        examples.filter(is_train), new_shared_path(spark, "link-model")
    )
    return logistic.predict(model, examples.filter(f"NOT {is_train}")).selectExpr(
        "user_id", "candidate_id", "mutual", "label = 1 AS added", "probability"
    )


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of each pair of users with a reciprocal friendship."""
    return structure.mutual_friends(_load_friend_lists(spark, data_dir))


def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return structure.triangle_clustering(_load_friend_lists(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friend graph."""
    return groups.components(_load_friend_lists(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with ten iterations of label propagation."""
    return groups.detect_communities(_neighbours(spark, data_dir))


def friend_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number, which separates the dense core from the periphery."""
    return cores.compute_core_numbers(_neighbours(spark, data_dir))


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed friend graph."""
    return walks.pagerank(
        Network.build(_load_friend_lists(spark, data_dir), directed=True)
    )


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths and hop counts from the highest-degree user."""
    return distances.shortest_paths_from_top_hub(_neighbours(spark, data_dir))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two hops of each user."""
    return distances.estimate_two_hop_reach(_neighbours(spark, data_dir))


def approx_separation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within k hops of each other, for k = 1 to 6."""
    return distances.estimate_neighbourhood_function(_neighbours(spark, data_dir))
