import random

import pytest

from basketline.operators import hierarchy, relaunches
from tests.rows import make_catalog_df, make_df, plain


def compute_reference_families(predecessors):
    families = {product_id: {product_id} for product_id in predecessors}
    for product_id, predecessor_id in predecessors.items():
        if predecessor_id in families:
            merged = families[product_id] | families[predecessor_id]
            families.update(dict.fromkeys(merged, merged))
    return sorted(
        (product_id, min(members), len(members))
        for product_id, members in families.items()
    )


def make_shuffled_chain(length, loop_to=None):
    ids = random.Random(length).sample(range(1000), length)
    return dict(zip(ids, [*ids[1:], None if loop_to is None else ids[loop_to]]))


@pytest.mark.parametrize(
    "replaces",
    [
        pytest.param(make_shuffled_chain(70), id="chain"),
        pytest.param(
            {product_id: product_id + 1 for product_id in range(40)},
            id="chain from its smallest id",
        ),
        pytest.param(make_shuffled_chain(37, loop_to=0), id="loop"),
        pytest.param(
            make_shuffled_chain(40, loop_to=37), id="long tail into a short loop"
        ),
        pytest.param(
            {
                product_id: random.Random(product_id).randrange(330)
                for product_id in range(300)
            },
            id="random",
        ),
    ],
)
def test_product_families_match_connected_components(spark, replaces):
    catalog_df = make_catalog_df(
        spark,
        *[
            {"product_id": new_id, "replaces_id": old_id}
            for new_id, old_id in replaces.items()
        ]
    )
    assert plain(
        relaunches.build_product_families(catalog_df)
    ) == compute_reference_families(replaces)


def test_find_ancestors_handles_deep_chains_and_cycles_without_duplicates(spark):
    chain, cycle = range(20), range(100, 105)
    parents = {node: node + 1 for node in chain} | {
        node: 100 + (node + 1) % 5 for node in cycle
    }
    tree_df = make_df(
        spark,
        "category_tree",
        [(node, parent, "", False, None) for node, parent in parents.items()],
    )
    expected = [(a, b) for a in chain for b in chain if a <= b] + [
        (a, b) for a in cycle for b in cycle
    ]
    assert plain(hierarchy.find_ancestors(tree_df)) == expected
