"""Test SimHash fingerprints and the trie join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from barlake.llm import hamming_trie
from barlake.llm.hamming_trie import find_hamming_edges
from barlake.llm.queries import near_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, prose, read_corpus_texts, write_corpus
from tests.support import data_folder, make_df, collect_sorted_rows


def fingerprint_of(text):
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def compute_reference_components(n_nodes, edges):
    parents = list(range(n_nodes))

    def find(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return [find(node) for node in range(n_nodes)]


def brute_force_near_pairs(fingerprints, distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance).tolist()


def flip_random_bits(rng, value, n_bits, candidate_bits=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(candidate_bits, n_bits))


def assert_links_match_brute_force(spark, fingerprints, distance, **options):
    fingerprints = list(dict.fromkeys(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_sorted_rows(
        find_hamming_edges(
            make_df(spark, "id long, fingerprint long", enumerate(signed)),
            distance,
            **options,
        )
    )
    expected = compute_reference_components(
        len(fingerprints), brute_force_near_pairs(fingerprints, distance)
    )
    assert compute_reference_components(len(fingerprints), edges) == expected
    return edges


def make_fingerprint_chains(distance):
    """Generate random walks from boundary and random values, flipping ``distance`` or ``distance + 1`` bits per step."""
    rng, values = random.Random(distance), []
    for value in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        for _ in range(8):
            values.append(value)
            value = flip_random_bits(rng, value, distance + rng.choice([0, 0, 1]))
    return values


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_edges_produce_same_components_as_brute_force(spark, distance):
    assert_links_match_brute_force(spark, make_fingerprint_chains(distance), distance)


def test_finer_blocks_for_large_corpus_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(hamming_trie, "CHANCE_LEAVES", 0)
    assert_links_match_brute_force(spark, make_fingerprint_chains(4), 4)


def test_splitting_oversized_subtrie_preserves_connectivity(spark):
    rng = random.Random(0)
    base_fingerprints = [2**63 + rng.getrandbits(30) for _ in range(150)]
    skewed_fingerprints = [
        *base_fingerprints,
        *(
            flip_random_bits(rng, base, rng.choice([2, 2, 3]), range(30))
            for base in base_fingerprints
        ),
    ]
    assert_links_match_brute_force(
        spark,
        [*skewed_fingerprints, *make_fingerprint_chains(2)],
        2,
        task_fingerprints=16,
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    rng = random.Random(0)
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 14)
    cluster = {
        flip_random_bits(rng, center, rng.randint(0, 5), variable_bits)
        for _ in range(4000)
    }
    edges = assert_links_match_brute_force(spark, cluster, 4)
    assert (
        len(edges) < 15 * len(cluster) < len(brute_force_near_pairs([*cluster], 4)) / 10
    )


@pytest.mark.parametrize("corpus", ["odd", "sf0.01"])
def test_document_components_match_brute_force(spark, tmp_path, corpus):
    similar_texts = [f"{prose(0, 600)} {prose(n, n % 7 + 1)}" for n in range(60)]
    edge_case_folder = write_corpus(
        tmp_path,
        documents=enumerate(
            [*EDGE_CASE_TEXTS, *similar_texts, *["A b c", "a  B\tc"] * 150, "a b c d e"]
        ),
    )
    folder = edge_case_folder if corpus == "odd" else data_folder(corpus)
    texts = read_corpus_texts(folder)
    ids = list(texts)
    fingerprints = list(map(fingerprint_of, texts.values()))
    components = compute_reference_components(
        len(ids), brute_force_near_pairs(fingerprints, 4)
    )
    assert len(set(components)) < len(set(fingerprints))
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, components)
    ]
    assert collect_sorted_rows(near_duplicates(spark, folder)) == expected
