from itertools import pairwise
from random import Random

from tests.support import collect_as_map, collect_rows, write_source
from tillworks.operators.identity import find_connected_components
from tillworks.plans.analysis import customer_identity_groups
from tillworks.sources.storage import ScratchSpace


def reference_connected_components(edges):
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return {node: find_root(node) for node in parent}


def test_connected_components_converge_quickly_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [
        *pairwise(range(1000)),
        *pairwise(rng.sample(range(1000, 2000), 1000)),
        *((2500, n) for n in range(2000, 3000)),
        *((rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(700)),
    ]
    checkpoint_row_counts = []
    with ScratchSpace(spark) as scratch:

        def checkpoint(df):
            checkpointed_df = scratch.save(df)
            checkpoint_row_counts.append(checkpointed_df.count())
            return checkpointed_df

        components = find_connected_components(
            spark.createDataFrame(edges, "a int, b int"), checkpoint
        )
        assert collect_as_map(
            components, "node", "root"
        ) == reference_connected_components(edges)
    assert len(checkpoint_row_counts) <= 14
    assert max(checkpoint_row_counts) <= len(edges)


def test_blank_and_placeholder_emails_do_not_link_customers(spark, tmp_path):
    # Synthetic email addresses.
    customer_emails = [
        ("b", "one@x.test"),
        ("c", " ONE@x.test"),
        ("c", "two@x.test"),
        ("a", "two@x.test"),
        *(
            (customer_id, email)
            for customer_id in "de"
            for email in (None, " ", "None@shop.invalid")
        ),
    ]
    source = write_source(
        tmp_path,
        raw_customers=[
            (customer_id, None, None, email) for customer_id, email in customer_emails
        ],
        raw_orders=[(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "A")],
    )
    assert set(collect_rows(customer_identity_groups(spark, source))) == {
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("d", "d", 1, 1),
        ("e", "e", 1, 0),
    }
