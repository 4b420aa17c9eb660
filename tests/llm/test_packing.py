"""Test that sequence packing preserves every document's token IDs and adds little padding."""

from collections import Counter

import numpy as np
import pytest

from feedscope.llm.cutting_stock import (
    solve_cutting_stock,
    greedy_plan,
    solve_lp_relaxation,
)
from feedscope.llm.packing import assemble_sequences, pack_documents
from tests.llm.samples import ROWS, table


def histogram(capacity, counts):
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(counts)] = list(counts.values())
    return demand


def padding_after_round_trip(packed_df, rows, tokenizer, capacity):
    chunks = packed_df.toArrow().sort_by("offset").to_pylist()
    assembled = assemble_sequences(packed_df, capacity).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    assert sorted(sequences) == list(range(len(sequences))) and {
        len(ids) for ids in sequences.values()
    } == {capacity}
    actual, used_capacity = Counter(), Counter()
    for chunk in chunks:
        assert chunk["offset"] == used_capacity[chunk["sequence_id"]]
        used_capacity[chunk["sequence_id"]] += chunk["length"]
        ids = sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ].tolist()
        actual.update(
            (chunk["doc_id"], chunk["doc_tokens"], *token)
            for token in enumerate(ids, chunk["start"])
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    return 1 - used_capacity.total() / (capacity * len(sequences))


def test_edge_cases_split_only_at_multiples_of_sequence_length(docs, tokenizer):
    packed_df = pack_documents(docs, 256, max_padding=0.1)
    assert padding_after_round_trip(packed_df, ROWS, tokenizer, 256) < 0.1
    assert packed_df.filter("start % 256 <> 0").isEmpty()


def test_splits_documents_further_to_limit_padding(spark, tokenizer):
    rows = [(i, " the" * 36) for i in range(300)]
    assert (
        padding_after_round_trip(
            pack_documents(table(spark, rows), 64), rows, tokenizer, 64
        )
        < 0.02
    )


def test_empty_table(spark):
    assert pack_documents(table(spark, [])).collect() == []


def test_column_generation_beats_first_fit_on_its_worst_case():
    demand = histogram(100, {51: 600, 27: 600, 26: 600, 23: 1200})
    assert sum(count for _, count in greedy_plan(demand, whole=True)) == 1100
    assert sum(amount for _, amount in solve_lp_relaxation(demand, 0)) == pytest.approx(
        900
    )
    assert sum(count for _, count in solve_cutting_stock(demand)) == 900


@pytest.mark.parametrize("seed", range(20))
def test_plans_satisfy_demand_exactly(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 90))
    demand = np.append(
        0,
        rng.integers(0, 10 ** rng.integers(1, 11), capacity)
        * (rng.random(capacity) < 0.6),
    )
    plan = solve_cutting_stock(demand)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()
    assert all(
        0 < pattern @ np.arange(capacity + 1) <= capacity and count > 0
        for pattern, count in plan
    )
