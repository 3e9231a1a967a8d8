"""Brute-force reference implementations of the iterative algorithms."""

from __future__ import annotations

import math
import csv
from collections import Counter, defaultdict

Graph = dict[str, set[str]]


def build_graph(friend_lists: list[tuple[str, str | None]], directed: bool) -> Graph:
    graph: Graph = defaultdict(set)
    for user, friends in friend_lists:
        graph[user].update(set((friends or "").split(",")) - {"", user})
    for user, friends in list(graph.items()):
        for friend in list(friends):
            graph[friend].update([] if directed else [user])
    return dict(graph)


def hop_distances(graph: Graph, source: str) -> dict[str, int]:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def components(graph: Graph) -> list[tuple]:
    rows = {}
    for node in sorted(graph):
        if node not in rows:
            component = hop_distances(graph, node)
            rows.update(
                {member: (member, node, len(component)) for member in component}
            )
    return sorted(rows.values())


def separation(graph: Graph) -> list[tuple]:
    by_degree = sorted(graph, key=lambda node: (-len(graph[node]), node))
    hops = hop_distances(graph, by_degree[0]) if by_degree else {}

    def find_predecessor(node: str) -> str | None:
        return min(
            (v for v in graph[node] if hops.get(v, 0) < hops.get(node, 0)), default=None
        )

    return [(node, hops.get(node), find_predecessor(node)) for node in sorted(graph)]


def core_numbers(graph: Graph) -> list[tuple]:
    remaining = {node: set(neighbors) for node, neighbors in graph.items()}
    cores = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbor in remaining.pop(node):
            remaining[neighbor].remove(node)
    return [(node, len(graph[node]), cores[node]) for node in sorted(graph)]


def communities(graph: Graph, steps: int = 10) -> list[tuple]:
    labels = {node: node for node in graph}
    for _ in range(steps):
        votes = {v: Counter(labels[voter] for voter in [v, *graph[v]]) for v in graph}
        labels = {
            v: min((-n, label) for label, n in votes[v].items())[1] for v in graph
        }
    sizes = Counter(labels.values())
    return [(node, labels[node], sizes[labels[node]]) for node in sorted(graph)]


def _walk_step(
    graph: Graph, mass: dict[str, float], restart: dict[str, float]
) -> dict[str, float]:
    next_mass: dict[str, float] = defaultdict(float)
    for node, probability in mass.items():
        for neighbor in graph[node]:
            next_mass[neighbor] += 0.85 * probability / len(graph[node])
    restart_mass = 1 - sum(next_mass.values())
    for node, probability in restart.items():
        next_mass[node] += restart_mass * probability
    return next_mass


def pagerank(graph: Graph) -> dict[str, float]:
    scores = uniform = {node: 1 / len(graph) for node in graph}
    for _ in range(120):
        scores = _walk_step(graph, scores, uniform)
    return scores


def random_walk_recommendations(graph: Graph, user: str) -> list[tuple]:
    mass = {user: 1.0}
    for _ in range(10):
        mass = _walk_step(graph, mass, {user: 1.0})
    top_nodes = sorted(
        set(mass) - graph[user] - {user}, key=lambda v: (-round(mass[v], 9), v)
    )[:10]
    return [
        (user, rank, node, mass[node]) for rank, node in enumerate(top_nodes, start=1)
    ]


def self_training_scores(
    labelled: list[tuple[int, list[str]]], unlabelled: dict[int, list[str]]
) -> list[tuple]:
    if {label for label, _ in labelled} != {0, 1}:
        return []
    n_terms = len(
        {
            t
            for terms in [*unlabelled.values(), *(ts for _, ts in labelled)]
            for t in terms
        }
    )
    weights = dict.fromkeys(unlabelled, (0.0, 0.0))
    for _ in range(5):
        texts = [((1 - label, label), terms) for label, terms in labelled]
        texts += [(weights[key], terms) for key, terms in unlabelled.items()]
        scores = {key: [] for key in unlabelled}
        for label in (0, 1):
            counts: Counter = Counter()
            for weight, terms in texts:
                for term in terms:
                    counts[term] += weight[label]
            prior = sum(weight[label] for weight, _ in texts) / sum(
                sum(w) for w, _ in texts
            )
            total = counts.total() + n_terms
            for key, terms in unlabelled.items():
                log_likelihood = sum(
                    math.log((counts[term] + 1) / total) for term in terms
                )
                scores[key].append(math.log(prior) + log_likelihood)
        for key, class_scores in scores.items():
            odds = [math.exp(score - max(class_scores)) for score in class_scores]
            weights[key] = tuple(value / sum(odds) for value in odds)
    return sorted((key, *class_scores) for key, class_scores in scores.items())


def _parse_csv_fields(line: str) -> list[str] | None:
    """Parse one CSV record into fields, or return None if its quoting is malformed."""
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def parse_feed_files(
    feed: str, files: dict[int, str]
) -> tuple[list[tuple], list[tuple]]:
    """Return a feed's parsed rows and the `(file_id, line_no)` of each malformed line."""
    accepted, rejected = [], []
    for file_id, body in sorted(files.items()):
        for line_no, raw in enumerate(
            body.removeprefix("\ufeff").encode().splitlines()
        ):
            location, line = (file_id, line_no), raw.decode()
            fields = line.split("\t")
            if feed == "book":
                accepted.append((*location, line))
            elif feed == "queries":
                accepted.append((len(accepted), *location, line))
            elif feed == "summaries" and len(fields) > 1:
                accepted.append((*location, *fields[:2]))
            elif feed == "titles" and len(fields) > 2:
                accepted.append((fields[0], fields[2]))
            elif feed == "friends" and len(fields) > 1:
                accepted.append(
                    (*location, fields[0], list(filter(None, fields[1].split(","))))
                )
            elif feed == "messages" and not (line_no and line):
                continue
            elif (
                feed == "messages" and len(record := _parse_csv_fields(line) or []) == 2
            ):
                accepted.append((*location, *(field or None for field in record)))
            else:
                rejected.append(location)
    if feed == "titles":
        ids = [doc_id for doc_id, _ in accepted]
        accepted = sorted(
            (*first, ids.count(first[0])) for first in dict(accepted[::-1]).items()
        )
    return accepted, rejected
