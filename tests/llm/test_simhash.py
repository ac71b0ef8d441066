import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash

from starsmith.llm import queries
from starsmith.llm.simhash import link_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    edited,
    generate_text,
    read_texts,
    write_corpus,
)
from tests.samples import create_dataframe


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def find_pairs_within_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def test_near_duplicate_report_matches_brute_force(spark, tables, tmp_path):
    near_duplicates = [
        edited(generate_text(0, 300), seed, 1 + seed // 6) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "word " * 70_000,
        *near_duplicates,
        *read_texts(tables("sf0.001")).values(),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = reference_connected_components(
        len(texts), find_pairs_within_distance(fingerprints, 3)
    )
    report_df = queries.near_duplicate_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    expected = {
        doc_id: (f"{value:016x}", component_ids[doc_id])
        for doc_id, value in enumerate(fingerprints)
    }
    assert collect_by_doc_id(report_df, "fingerprint", "component_id") == expected


@pytest.mark.parametrize(("distance", "strangers"), [(3, 8000), (1, 0)])
def test_skewed_buckets_preserve_components_with_fewer_edges(
    spark, as_if_large, distance, strangers
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(600):
        values.append(
            rng.choice(values) ^ sum(1 << bit for bit in {*rng.choices(range(64), k=4)})
        )
        values.append(values[0] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(4))
        values.append(values[-2] ^ 1 << rng.randrange(64))
    values = sorted({*values, *(rng.getrandbits(64) for _ in range(strangers))})
    node_ids = {
        signed: i
        for i, signed in enumerate(np.array(values, np.uint64).view(np.int64).tolist())
    }
    edges_df = link_fingerprints(
        create_dataframe(spark, "fingerprint bigint", [(value,) for value in node_ids]),
        distance,
        60,
    )
    edges = {(node_ids[src], node_ids[dst]) for src, dst in edges_df.collect()}
    pairs = find_pairs_within_distance(values, distance)
    assert edges < set(map(tuple, pairs))
    assert reference_connected_components(
        len(values), edges
    ) == reference_connected_components(len(values), pairs)
