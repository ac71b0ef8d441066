"""Test connected components, fuzzy matching, frequent pairs and frequent itemsets against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from starsmith.mining.baskets import frequent_product_sets
from starsmith.operators.components import connected_components
from starsmith.operators.cooccurrence import frequent_pairs
from starsmith.operators.itemsets import frequent_sets
from starsmith.operators.similarity import find_single_edit_pairs
from tests.comparison import collect_rows
from tests.samples import create_dataframe, write_sources


@pytest.mark.parametrize("final_task_edges", [0, 100, 10_000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, final_task_edges):
    chain = random.Random(1).sample(range(-150, 150), 300)
    star = list(range(1000, 1100))
    ring = [2**62, 2001, 2002]
    edges = [
        *pairwise(chain),
        *((1050, leaf) for leaf in star),
        *pairwise(ring * 2),
        (5000, 5000),
    ]
    labels_df = connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges), "a", "b", final_task_edges
    )
    components = defaultdict(list)
    for node, component in labels_df.collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, ring])
    )


def is_one_edit_apart(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def test_single_edit_pairs_match_brute_force(spark):
    rng = random.Random(2)
    texts = {"".join(rng.choices("abé😀", k=rng.randint(0, 4))) for _ in range(150)}
    for length in (63, 64, 65, 128, 200):
        base = "".join(rng.choices("aab😀", k=length))
        texts.add(base)
        for pos in {0, 62, 63, 64, 65, 127, length - 1, length}:
            texts |= {
                base[:pos] + "x" + base[pos:],
                base[:pos] + "y" + base[pos + 1 :],
                base[:pos] + base[pos + 1 :],
            }
    rows = [(1, text) for text in texts] + [(2, "ab"), (2, "ba"), (3, "abb")]
    pairs_df = find_single_edit_pairs(
        create_dataframe(spark, "grp int, name string", rows), ["grp"], "name"
    )
    expected = Counter(
        (1, *pair)
        for pair in combinations(sorted(texts), 2)
        if is_one_edit_apart(*pair)
    )
    assert collect_rows(pairs_df.select("grp", "a.name", "b.name")) == expected


def create_basket_entries(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_dataframe(spark, "basket bigint, item bigint", rows)


def collect_frequent_pairs(spark, baskets, min_baskets, **options):
    entries_df = create_basket_entries(spark, baskets)
    sizes_df = entries_df.groupBy("basket").count().withColumnRenamed("count", "size")
    return collect_rows(frequent_pairs(entries_df, sizes_df, min_baskets, **options))


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(1, 4), (3, 4), (5, 12), (5, 1000)]
)
def test_pair_counts_are_exact_for_small_and_large_baskets(
    spark, min_baskets, block_size
):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [1, 2, 3, 4] * 20 + [9, 9, 15, 20, 20, 25, 30, 40]
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = Counter(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        collect_frequent_pairs(spark, baskets, min_baskets, block_size=block_size)
        == expected
    )


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    # Fully expanding the two large baskets would generate ten billion pairs.
    baskets = [range(100_000), range(100_000), [1, 2], [1, 2, 3], [1, 2, 3]]
    assert collect_frequent_pairs(spark, baskets, 5) == Counter([(1, 2, 5)])


def collect_frequent_itemsets(spark, baskets, min_baskets):
    itemsets_df = frequent_sets(create_basket_entries(spark, baskets), min_baskets)
    return Counter((tuple(items), count) for items, count in itemsets_df.collect())


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_frequent_itemsets_and_counts_match_brute_force(
    spark, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(-3, 9), size)) for size in [1, 2, 3, 5, 7] * 8 + [12]
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 13)
        for subset in combinations(basket, size)
    )
    assert collect_frequent_itemsets(spark, baskets, 4) == Counter(
        (subset, count) for subset, count in counts.items() if count >= 4
    )


def test_large_basket_of_frequent_items_contributes_to_support(spark):
    baskets = [
        range(3000),
        [1, 2, 3],
        [1, 2, 3],
        *([item] for item in range(4, 3000) for _ in range(2)),
    ]
    itemsets = [
        (1, 2),
        (1, 3),
        (2, 3),
        (1, 2, 3),
        *((item,) for item in range(1, 3000)),
    ]
    assert collect_frequent_itemsets(spark, baskets, 3) == Counter(
        (items, 3) for items in itemsets
    )


def test_min_support_threshold_is_inclusive(spark, tmp_path):
    baskets = (
        [[1, 2, 3]] * 7 + [[3, 4]] * 6 + [[item] for item in range(100, 187)] + [[None]]
    )
    lines = [
        (order_id, line_id, item, 1, "1", "1")
        for order_id, items in enumerate(baskets)
        for line_id, item in enumerate(items * 2)
    ]
    itemsets_df = frequent_product_sets(
        spark,
        write_sources(tmp_path, src_detail=lines),
        min_baskets=2,
        min_support=0.07,
    )
    expected = {
        subset: 7 for size in (1, 2, 3) for subset in combinations((1, 2, 3), size)
    } | {(3,): 13}
    assert {
        tuple(row.productids): row.baskets for row in itemsets_df.collect()
    } == expected
