from itertools import combinations

import numpy as np
import pytest
import xxhash

from sparkmine.llm.simhash import covering_masks, hamming_components, simhash_groups
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    lower_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal


def reference_simhash(text):
    words = lower_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints):
    """Label each fingerprint with the lowest index in its connected component."""
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    labels = np.arange(len(bits))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(bits)).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_every_bit_difference_within_radius_is_disjoint_from_some_mask(radius):
    masks = np.array(covering_masks(radius)).view(np.uint64)
    differences = np.array(
        list(map(sum, combinations([1 << bit for bit in range(64)], radius))), np.uint64
    )
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32
    assert np.logical_or.reduce([(differences & mask) == 0 for mask in masks]).all()


def test_components_match_brute_force_for_chains_and_skewed_buckets(frame):
    rng = np.random.default_rng(0)

    def flip_random_bits(fingerprint, count, bit_width=64):
        return fingerprint ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, count, replace=False)
        )

    chain = [2**63]
    for _ in range(300):
        chain.append(flip_random_bits(chain[-1], rng.choice([3, 4, 4, 4, 5])))
    dense_cluster = [
        flip_random_bits(2**62 + 12345, 10, bit_width=20) for _ in range(150)
    ]
    signed_fingerprints = (
        np.array(chain + dense_cluster, np.uint64).view(np.int64).tolist()
    )
    components = dict(
        hamming_components(
            frame("fingerprint bigint", zip(signed_fingerprints)), 4, tile_rows=2
        ).collect()
    )
    label_pairs = set(
        zip(
            map(components.get, signed_fingerprints),
            brute_force_groups(chain + dense_cluster),
        )
    )
    assert (
        len(label_pairs)
        == len(set(components.values()))
        == len({group for _, group in label_pairs})
        > 20
    )


def test_document_groups_match_brute_force(cluttered):
    near_duplicates = [
        f"{generate_text(1500, 'edited')} edit {index}" for index in range(10)
    ]
    rows = make_edge_case_documents() + make_documents(near_duplicates, first_id=1000)
    doc_ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    labels = brute_force_groups(fingerprints)
    members = {
        group: [doc_id for doc_id, label in zip(doc_ids, labels) if label == group]
        for group in labels
    }
    min_doc_ids = {
        group: min(set(member_ids) - {None}, default=None)
        for group, member_ids in members.items()
    }
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = [
        (
            doc_id,
            fingerprint,
            min_doc_ids[group],
            len(members[group]),
            doc_id == min_doc_ids[group],
        )
        for doc_id, fingerprint, group in zip(doc_ids, signed_fingerprints, labels)
    ]
    assert len(members[labels[-1]]) == 10
    assert_rows_equal(simhash_groups(cluttered(rows)).drop("text_hash"), expected)


def test_empty_input_returns_no_groups(frame):
    assert simhash_groups(frame(DOCUMENT_SCHEMA, [])).isEmpty()
