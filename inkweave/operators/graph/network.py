"""Paged adjacency lists of the friend graph for iterative message-passing algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from inkweave.operators.graph.links import explode_friend_lists
from inkweave.plans.joins import lookup
from inkweave.plans.parallelism import estimate_task_count
from inkweave.plans.staging import stage, stage_with_totals

PAGE_SIZE = 1024
MESSAGES_PER_TASK = 1_000_000
# Below this degree, a member cannot skew the task that receives its messages.
MAX_BALANCED_DEGREE = 50_000


def _n_pages_sql(vertex: str) -> str:
    return f"shiftleft(1, int({vertex} & 31))"


@dataclass(frozen=True)
class Network:
    """A graph of `members (user_id, degree, vertex)` and `pages (vertex, page, degree, targets)`.

    Members are all users and link targets. Vertex ids preserve the sort order of user ids. Each
    member's adjacency list includes the member itself and is split into pages, so a hub's messages
    are sent by many tasks. The low five bits of a vertex id encode the base-2 logarithm of its page
    count, so any row can derive its page numbers without an extra join.
    """

    members: DataFrame
    pages: DataFrame
    n_members: int
    n_links: int
    balanced: bool

    @classmethod
    def build(
        cls, friend_lists: DataFrame, directed: bool, page_size: int = PAGE_SIZE
    ) -> Network:
        """Build the graph from friend lists, adding reverse edges unless `directed` is set."""
        reverse_edge_sql = "friend_id, NULL" if directed else "friend_id, user_id"
        edges = (
            explode_friend_lists(friend_lists)
            .selectExpr(
                f"stack(2, user_id, friend_id, {reverse_edge_sql}) AS (user_id, friend_id)"
            )
            .union(friend_lists.selectExpr("user_id", "NULL"))
        )
        # Beyond `page_size` pages, both page size and page count grow as sqrt(degree).
        page_count_sql = f"greatest(1, least(degree / {page_size}, sqrt(degree)))"
        members, totals = stage_with_totals(
            edges.groupBy("user_id")
            .agg(F.expr("count(DISTINCT friend_id) AS degree"))
            .orderBy("user_id")
            .selectExpr(
                "*",
                f"monotonically_increasing_id() * 32 + ceil(log2({page_count_sql})) AS vertex",
            ),
            n_members="count(*)",
            n_links="coalesce(sum(degree), 0)",
            max_degree="coalesce(max(degree), 0)",
        )
        targets = members.selectExpr("user_id AS friend_id", "vertex AS target")
        pages = stage(
            lookup(lookup(edges, targets, "friend_id"), members, "user_id")
            .select("vertex", "degree", "target")
            .union(members.select("vertex", "degree", "vertex"))
            .withColumn("page", F.expr(f"pmod(hash(target), {_n_pages_sql('vertex')})"))
            .groupBy("vertex", "page", "degree")
            .agg(F.expr("collect_set(target) AS targets"))
        )
        balanced = not directed and totals["max_degree"] < MAX_BALANCED_DEGREE
        return cls(members, pages, totals["n_members"], totals["n_links"], balanced)

    def send(self, state: DataFrame, *values: str) -> DataFrame:
        """Send each row `(vertex, ...)` of `state` to that vertex's neighbours and to itself.

        Returns `values` and the receiving `vertex`. The SQL expressions `values` may reference the
        sender's columns, its `degree`, and `target`, which equals `vertex` in the self-message.
        """
        return (
            state.selectExpr(
                "*", f"explode(sequence(0, {_n_pages_sql('vertex')} - 1)) AS page"
            )
            .join(self.pages, ["vertex", "page"])
            .selectExpr("*", "explode_outer(targets) AS target")
            .selectExpr(*values, "target AS vertex")
        )

    def group_by_receiver(self, messages: DataFrame, *values: str) -> GroupedData:
        """Group messages by receiver and `values`, for aggregations that barely reduce row count.

        If a hub could cause skew, Spark's usual map-side partial aggregation applies. Otherwise,
        messages are repartitioned by receiver first, and later steps can reuse that partitioning.
        """
        if self.balanced:
            n_tasks = estimate_task_count(
                messages.sparkSession, self.n_links, MESSAGES_PER_TASK
            )
            messages = messages.repartition(n_tasks, "vertex")
        return messages.groupBy("vertex", *values)

    def named(self, rows: DataFrame, vertex: str, name: str) -> DataFrame:
        """Look up the user id for each vertex id in column `vertex` and add it as column `name`."""
        id_mapping = self.members.selectExpr(
            f"vertex AS {vertex}", f"user_id AS {name}"
        )
        return lookup(rows, id_mapping, vertex, "left")
