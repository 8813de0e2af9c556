import random
from collections import Counter

import pytest

from compsmith.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.support import as_multiset, words_of

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(frame):
    sources = ["b", None, "😀", "B", "～", "a10", "a2", "b"]
    documents_df = frame(
        [(1, "", source) for source in sources], SOURCED_DOCUMENTS_SCHEMA
    )
    expected = {"B": 5, "a10": 2, "a2": 1, "b": 5, "～": 2, "😀": 1, None: 5}
    assert dict(assign_cyclic_weights(documents_df, (5, 2, 1)).collect()) == expected


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(frame):
    # Of the 1,000-word budget, source a would get 500 but is capped at 30; b then gets 388, capped at 300.
    sizes = {"a": 10, "b": 100, "c": 400, None: 450, "unlisted": 40}
    documents_df = frame(
        [(1, "w " * size, source) for source, size in sizes.items()],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    weights_df = frame(
        [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 2.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan_rows = plan_mix(documents_df, weights_df).collect()
    expected_targets = {"a": 30, "b": 300, "c": 670 / 3, None: 1340 / 3, "unlisted": 0}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        expected_targets
    )
    assert all(row.taken == round(row.target) for row in plan_rows)


def test_word_budgets_are_met_exactly_on_edge_cases_regardless_of_partitioning(frame):
    rng = random.Random(10)
    sources = rng.choices(["hot", "mid", "rare", None], [30, 10, 1, 5], k=3000)
    rows = [
        (n, " w\tx\n" * rng.randint(1, 20), source) for n, source in enumerate(sources)
    ]
    rows += [
        (5000, None, "mid"),
        (5001, " ", "blank"),
        (None, "a\xa0b", "hot"),
        *[rows[0]] * 300,
    ]
    rows.append((5002, "long " * 200_000, "hot"))
    documents_df = frame(rows, SOURCED_DOCUMENTS_SCHEMA)
    weights_df = assign_cyclic_weights(documents_df, (5, 2, 1))
    plan_df = plan_mix(documents_df, weights_df)
    plan_rows = plan_df.collect()

    assert as_multiset(row[:4] for row in plan_rows) == as_multiset(
        (*r, len(words_of(r[1]))) for r in rows
    )
    assert all(row.taken <= 3 * row.size for row in plan_rows)
    assert (
        max(
            Counter(
                row.source for row in plan_rows if row.taken % max(row.size, 1)
            ).values()
        )
        == 1
    )
    assert as_multiset(
        plan_mix(documents_df.repartition(7), weights_df).collect()
    ) == as_multiset(plan_rows)

    words_by_source = Counter()
    for row in apply_mix(plan_df).collect():
        assert len(words_of(row.text)) == row.n_words and 0 <= row.epoch < 3
        words_by_source[row.source] += row.n_words
    assert words_by_source == Counter(
        {row.source: int(row.target + 0.5) for row in plan_rows}
    )


def test_seed_determines_which_documents_are_sampled(frame):
    documents_df = frame([(n, "w", "a") for n in range(400)], SOURCED_DOCUMENTS_SCHEMA)
    weights_df = frame([("a", 1.0)], WEIGHTS_SCHEMA)
    plan_dfs = (
        plan_mix(documents_df, weights_df, budget_share=0.5, seed=seed)
        for seed in (1, 2)
    )
    first_ids, second_ids = (
        {row.doc_id for row in plan_df.collect() if row.taken} for plan_df in plan_dfs
    )
    assert len(first_ids) == len(second_ids) == 200
    assert 70 < len(first_ids & second_ids) < 130
