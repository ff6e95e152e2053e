"""Identity resolution: group the shop accounts that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillworks.functions.expressions import is_in, aliased_columns
from tillworks.operators.frames import Save
from tillworks.operators.joins import lookup_join

# Emails shared by many unrelated accounts, and therefore excluded from matching.
PLACEHOLDER_EMAILS = ("", "none@shop.invalid")


def find_connected_components(edges: DataFrame, checkpoint: Save) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in each connected component.

    ``edges`` has two columns of node ids, and a root is the smallest id in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Each iteration halves path lengths without increasing the edge
    count. Neighbours are aggregated with ``min`` rather than collected into adjacency lists, so
    this scales to very large components.
    """
    endpoints = ", ".join(edges.columns)
    directed_edges = edges.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    )
    directed_edges = checkpoint(directed_edges.filter("high <> low"))
    while True:
        directed_edges = checkpoint(
            _small_star(_large_star(directed_edges.select("high", "low")))
        )
        if directed_edges.filter("moved").isEmpty():
            return directed_edges.selectExpr("high AS node", "low AS root")


def resolve_identities(
    customers: DataFrame,
    orders: DataFrame,
    checkpoint: Save,
    placeholder_emails: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Return each account's identity group, with the group's size and order count.

    Accounts are grouped transitively by shared email. Each is linked to the smallest account id
    with the same email, which avoids generating pairwise edges.
    """
    matchable_customers = customers.filter(f"NOT {is_in('email', placeholder_emails)}")
    shared_emails = (
        matchable_customers.groupBy("email")
        .agg(*aliased_columns(first_id="min(customer_id)", last_id="max(customer_id)"))
        .filter("first_id <> last_id")
    )
    edges = lookup_join(matchable_customers, shared_emails, "email", "inner").select(
        "customer_id", "first_id"
    )
    roots = find_connected_components(edges, checkpoint).withColumnRenamed(
        "node", "customer_id"
    )
    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(roots, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(root, customer_id) AS group_id")
    )
    group_orders = lookup_join(orders, accounts, "customer_id", "inner").select(
        "group_id", "order_id"
    )
    group_stats = (
        accounts.unionByName(group_orders, allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            *aliased_columns(
                group_size="count(customer_id)", group_orders="count(DISTINCT order_id)"
            )
        )
    )
    return lookup_join(accounts, group_stats, "group_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it is smaller."""
    parents = (
        edges.groupBy("high")
        .agg(*aliased_columns(parent="min(low)"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, parents, "low").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    parents = edges.groupBy("high").agg(*aliased_columns(parent="min(low)"))
    return (
        lookup_join(edges, parents, "high")
        .selectExpr(
            "if(low = parent, high, low) AS high",
            "parent AS low",
            "moved OR low <> parent AS moved",
        )
        .groupBy("high", "low")
        .agg(*aliased_columns(moved="bool_or(moved)"))
    )
