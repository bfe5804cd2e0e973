"""Tests for SimHash grouping against a brute-force, all-pairs fingerprint comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from marketframe.llm import queries
from marketframe.llm.bit_slices import find_near_pairs
from marketframe.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_simhash_groups,
)
from marketframe.operators.components import label_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    make_prose,
)
from tests.support import make_df, collect_sorted_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int], radius=3):
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate in fingerprints.keys() - component_ids.keys():
                if (fingerprints[node] ^ fingerprints[candidate]).bit_count() <= radius:
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def make_clustered_fingerprints(count, centres, flips, bits=64):
    """Generate fingerprints within Hamming distance `flips` of random cluster centres."""
    rng = random.Random(count)
    centre_values = [rng.getrandbits(bits) for _ in range(centres)]
    flip_positions = (
        rng.sample(range(bits), rng.randint(0, flips)) for _ in range(count)
    )
    return [
        rng.choice(centre_values) ^ sum(1 << bit for bit in positions)
        for positions in flip_positions
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 64])
def test_bit_sliced_hamming_distances_match_popcount(radius):
    values = np.array(make_clustered_fingerprints(300, centres=3, flips=5), np.uint64)
    starts, ends = np.random.default_rng(radius).integers(0, 301, (2, 300))
    expected = [
        (probe, candidate)
        for probe in range(300)
        for candidate in range(starts[probe], ends[probe])
        if (values[probe] ^ values[candidate]).bit_count() <= radius
    ]
    assert list(zip(*find_near_pairs(values, starts, ends, values, radius))) == expected


@pytest.mark.parametrize(
    "radius, key_bands, tile", [(3, 2, 20), (3, 1, 1024), (5, 1, 50)]
)
def test_skewed_buckets_preserve_connected_components(radius, key_bands, tile):
    values = set(make_clustered_fingerprints(700, centres=2, flips=7, bits=63))
    nodes = make_df("fingerprint bigint", [(value,) for value in values])
    edges = link_fingerprints(nodes, radius, key_bands, tile)
    components = label_components(nodes.toDF("id"), edges)
    assert dict(collect_sorted_rows(components)) == reference_components(
        {value: value for value in values}, radius
    )


def test_groups_edge_case_rows():
    rows = make_document_rows(EDGE_CASE_TEXTS) + [
        (20, "two words"),
        (20, "two words"),
        (None, "ONE"),
    ]
    groups = find_simhash_groups(make_documents_df([*rows, (None, "alone here")]))
    group_ids = {1: 0, 2: 0, 20: 4, None: 3}
    expected = [
        (doc_id, reference_fingerprint(text), group_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    expected.append((None, reference_fingerprint("alone here"), None))
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_tied_majority_vote_leaves_bit_unset():
    (row,) = find_simhash_groups(make_documents_df([(1, "a b c d")])).collect()
    assert row.fingerprint % 2**64 == xxh64_intdigest(b"a b c", 42) & xxh64_intdigest(
        b"b c d", 42
    )


def test_keeps_one_complete_row_per_group():
    text = make_prose(1, 3_000)
    rows = [
        (7, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (None, text),
        (5, make_prose(2, 90)),
    ]
    docs = make_documents_df([*rows, (None, None), (None, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert {*collect_sorted_rows(deduped_df, "doc_id", "text")} == {
        rows[1],
        rows[4],
        (None, None),
    }
    assert deduped_df.filter(col("row") == "extra row").count() == 3


def test_empty_input_returns_no_groups():
    assert find_simhash_groups(make_documents_df([])).collect() == []


def test_query_matches_all_pairs_reference(spark, data_dir, sample):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample.items()
    }
    group_ids = reference_components(fingerprints)
    assert len(set(group_ids.values())) < len(sample)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_ids[doc_id]) for doc_id in sample
    ]
    assert collect_sorted_rows(queries.simhash_dedup(spark, data_dir)) == expected
