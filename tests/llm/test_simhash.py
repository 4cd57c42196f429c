import itertools
import random

import numpy as np
import pytest
import xxhash

from raincheck.llm.byte_index import find_near_duplicate_edges, expand_mask
from raincheck.llm.components import connected_components
from raincheck.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from raincheck.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows, settings

EDGES_SCHEMA = {"a": "long", "b": "long"}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        "A b",
        "a B c É",
        "a b c d e",
        "a " * 9 + "b",
        generate_text(1, 200),
    ],
)
def test_fingerprint_matches_brute_force(text):
    assert compute_simhash(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("max_distance", range(8))
def test_near_duplicate_pair_shares_bucket_after_every_split(max_distance):
    rng = random.Random(max_distance)
    for _ in range(100):
        differing_bits, mask = (
            sum(1 << bit for bit in rng.sample(range(64), max_distance)),
            0,
        )
        while 64 - mask.bit_count() > max_distance:
            mask = next(
                expanded_mask
                for expanded_mask in expand_mask(mask, max_distance)
                if not expanded_mask & differing_bits
            )


@pytest.mark.parametrize(
    ("max_distance", "max_list_length"), [(4, 2048), (7, 2048), (4, 100), (2, 12)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, max_list_length
):
    rng = random.Random(5)
    unsigned_fingerprints = {0, 2**64 - 1}
    for _ in range(20):
        fingerprint = rng.getrandbits(64)
        for _ in range(15):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
            unsigned_fingerprints.add(fingerprint)
    unsigned_fingerprints |= {rng.getrandbits(14) << 50 for _ in range(150)}
    fingerprints = (
        np.array(sorted(unsigned_fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_local_dataframe(
        spark, {"fingerprint": "long"}, [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, max_distance, max_list_length)
    )
    expected = compute_reference_components(
        fingerprints,
        find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints)), max_distance),
    )
    assert compute_reference_components(fingerprints, edges) == expected


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    edges = [
        *itertools.pairwise(range(300)),
        *((-1, -leaf) for leaf in range(2, 200)),
        (900, 900),
        (-1, -2),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        roots = dict(
            collect_sorted_rows(
                connected_components(create_local_dataframe(spark, EDGES_SCHEMA, edges))
            )
        )
    components = [
        {node for node in roots if roots[node] == root}
        for root in sorted(set(roots.values()))
    ]
    assert components == [set(range(-199, 0)), set(range(300)), {900}]


def test_near_duplicate_groups_match_brute_force(spark):
    words = generate_text(1, 600).split()
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 100) for seed in range(2, 12))]
    for edit_index in range(25):
        words[edit_index * 20] = "changed"
        texts.append(" ".join(words))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = list(
        compute_reference_components(
            fingerprints, find_near_duplicate_pairs(fingerprints, 4)
        ).values()
    )
    assert (
        column(
            find_near_duplicate_groups(create_documents_from_texts(spark, texts)),
            "component_id",
        )
        == expected
    )
    assert expected[:4] == [0] * 4 and expected[-1] == expected[-10]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs = create_documents_df(
        spark,
        [
            (None, text_a),
            (5, text_a),
            (3, text_a.upper()),
            (3, text_a.upper()),
            *[(None, text_b)] * 2,
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "text") == [
        (None, text_b),
        (3, text_a.upper()),
    ]


def test_rejects_hamming_distance_above_byte_index_limit(spark):
    with pytest.raises(ValueError, match="0 to 7"):
        find_near_duplicate_edges(
            create_local_dataframe(spark, {"fingerprint": "long"}), 8
        )
