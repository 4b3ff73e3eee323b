import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_audit.llm import simhash
from ledger_audit.llm.gray_index import GrayIndex
from ledger_audit.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    id_order,
    sort_rows,
    prose,
)
from tests.samples import create_df, values

NEAR_DUPLICATES = [
    (100 + i, f"{prose('original', 301)} {i}".replace("the", "THE")) for i in range(25)
]
ROWS = [*((i, prose(i)) for i in range(30)), *NEAR_DUPLICATES, *EDGE_CASE_ROWS]
ROWS += [(200 + i, prose(3)) for i in range(30)]


def _reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def _reference_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def _random_walk_fingerprints(rng, count):
    """Yield fingerprints at Hamming distance 1 to 3 from the previous one, with occasional 30-bit jumps."""
    fingerprint = 0
    for _ in range(count):
        fingerprint ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 30]))
        )
        yield fingerprint


@pytest.fixture(scope="module")
def expected():
    fingerprints = [_reference_simhash(text) for _, text in ROWS]
    groups = _reference_components(fingerprints, _reference_pairs(set(fingerprints), 2))
    docs = [(doc_id, fp) for (doc_id, _), fp in zip(ROWS, fingerprints)]
    min_ids = {
        fp: min(
            (doc_id for doc_id, doc_fp in docs if doc_fp in groups[fp]), key=id_order
        )
        for fp in fingerprints
    }
    return [(doc_id, fp, min_ids[fp], groups[fp]) for doc_id, fp in docs]


def test_groups_match_all_pairs_comparison(spark, as_if_large, expected):
    groups_df = find_near_duplicate_groups(documents(spark, ROWS), block_size=20)
    actual = values(groups_df, "doc_id", "fingerprint", "component_id")
    actual_unsigned = [
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ]
    assert sort_rows(actual_unsigned) == sort_rows(row[:3] for row in expected)
    assert any(len(group) > 2 for *_, group in expected)


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduped_rows = collect_rows(drop_near_duplicates(documents(spark, ROWS)))
    min_id_by_group = {group: min_id for *_, min_id, group in expected}
    assert sort_rows(values(deduped_rows, "doc_id")) == sort_rows(
        min_id_by_group.values()
    )
    assert set(values(deduped_rows, "doc_id", "text")) <= set(ROWS)
    assert_conflicting_columns_preserved(deduped_rows)


def test_deduplication_shuffles_text_column_once(spark, as_if_large, capsys):
    drop_near_duplicates(documents(spark, ROWS[:5])).explain("formatted")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:text|valueSet)#", capsys.readouterr().out
            )
        )
        == 1
    )


def test_edges_span_blocks_and_dense_cluster_reduces_to_spanning_forest(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "_LINKS_PER_TASK", 5000)
    fingerprints = {
        fp - 2**63 for fp in _random_walk_fingerprints(random.Random(1), 500)
    } | {i << 20 for i in range(512)}
    fingerprints_df = create_df(spark, "fingerprint long", zip(fingerprints))
    edges = values(
        build_fingerprint_edges(fingerprints_df, 2, block_size=100), "high", "low"
    )
    pairs = _reference_pairs(fingerprints, 2)
    assert _reference_components(fingerprints, edges) == _reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(fingerprints) < len(pairs) / 20


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 2**63 - 1, 2**63, 2**64 - 1]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    ranked_df = create_df(spark, "code long", zip(codes)).select(
        simhash._gray_rank(F.col("code")).alias("rank")
    )
    assert values(ranked_df, "rank") == [rank - 2**63 for rank in ranks]


@given(count=st.integers(1, 90), distance=st.integers(0, 5), seed=st.integers(0, 99))
def test_gray_index_finds_all_pairs_within_hamming_distance(count, distance, seed):
    fingerprints = sorted(set(_random_walk_fingerprints(random.Random(seed), count)))
    bits = np.array(fingerprints, np.uint64)
    actual = [
        (fingerprints[a], fingerprints[b])
        for batch in GrayIndex(bits).search(bits, distance)
        for a, b in zip(*batch)
    ]
    assert sorted(actual) == _reference_pairs(fingerprints, distance)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []
