"""Test the generic operators against brute-force reference implementations in plain Python."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, when

from compsmith.operators.constraints import (
    find_orphan_keys,
    count_references,
    find_duplicate_keys,
)
from compsmith.operators.dimensions import Dimension, VersionedDimension
from compsmith.operators.joins import MAX_BROADCAST_KEYS, join_summary, with_key_count
from compsmith.operators.ordering import (
    exact_quantiles,
    with_previous,
    with_rank,
    with_sequence_number,
)
from compsmith.operators.rows import literal_rows, repeat_rows
from compsmith.operators.upsert import Upsert
from tests.support import march, records, to_arrow, values

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)

KEYS = st.sampled_from([None, "", "a", "A"])
NUMBERS = st.one_of(
    st.sampled_from([None, 0.0, -0.0, 5.0, 5.000001, 5.000002, -5.0, 1e-300, 1e300]),
    st.floats(-100, 100),
)
KEYED_NUMBERS = st.lists(st.tuples(KEYS, NUMBERS), min_size=12, max_size=40)

UPSERT = Upsert(keys=["key"], updated=["value"], batch="batch")
UPSERT_COLUMNS = {"key": "string", "batch": "int", "value": "int", "origin": "int"}

SCD2_DIMENSION = VersionedDimension("id", "name", tracked=["colour"])
SCD2_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "colour": "string",
    "effective_from": "date",
    "effective_to": "date",
    "is_current": "boolean",
    "load_date": "date",
}
LOAD_COLUMNS = {"name": "string", "colour": "string", "load_date": "date"}


def table(spark, columns, rows):
    return spark.createDataFrame(
        to_arrow(columns, (dict(zip(columns, row, strict=True)) for row in rows))
    )


def make_key_value_df(spark, rows):
    return table(spark, {"key": "string", "value": "double"}, rows)


@few_examples
@given(rows=KEYED_NUMBERS, descending=st.booleans())
@example(rows=[], descending=True)
def test_rank_counts_preceding_rows_in_group(spark, rows, descending):
    def expected_rank(key, value):
        group_values = [
            other for group, other in rows if group == key and other is not None
        ]
        return 1 + sum(
            other > value if descending else other < value for other in group_values
        )

    ranked_df = with_rank(
        make_key_value_df(spark, rows), col("value"), ["key"], descending, "size"
    )

    group_sizes = Counter(key for key, _ in rows)
    assert Counter(values(ranked_df, "key", "value", "rank", "size")) == Counter(
        (
            key,
            value,
            None if value is None else expected_rank(key, value),
            group_sizes[key],
        )
        for key, value in rows
    )


@few_examples
@given(rows=KEYED_NUMBERS, quantile=st.sampled_from([0, 0.25, 0.5, 0.75, 1]))
def test_quantiles_match_numpy(spark, rows, quantile):
    result_df = exact_quantiles(
        make_key_value_df(spark, rows), col("value"), ["key"], {"q": quantile}
    )

    non_null_rows = [(key, value) for key, value in rows if value is not None]
    groups = {
        key: [value for group, value in non_null_rows if group == key]
        for key, _ in non_null_rows
    }
    expected = {key: np.quantile(group, quantile) for key, group in groups.items()}
    assert dict(values(result_df, "key", "q")) == pytest.approx(expected)


def test_quantiles_are_exact_for_tightly_clustered_values(spark):
    samples = np.random.default_rng(0).normal(0.2, 0.001, 20_002)
    df = make_key_value_df(spark, [("a", value) for value in samples])
    (actual,) = exact_quantiles(df, col("value"), [], {"q1": 0.25, "q2": 0.5}).collect()
    assert [actual.q1, actual.q2] == pytest.approx(
        np.quantile(samples, [0.25, 0.5]), abs=1e-15
    )


def test_sequence_numbers_are_contiguous_and_independent_of_partitioning(spark):
    results = [
        values(
            with_sequence_number(
                spark.range(0, 30_000, 1, num_partitions), ["id"], "n"
            ),
            "n",
            "id",
        )
        for num_partitions in (1, 7)
    ]
    assert results[0] == results[1]
    assert [number for number, _ in results[0]] == list(range(1, 30_001))


@few_examples
@given(rows=st.lists(st.tuples(KEYS, st.integers(-20, 20)), min_size=12, unique=True))
def test_previous_value_crosses_buckets_but_not_groups(spark, rows):
    value = col("value")
    df = table(spark, {"key": "string", "value": "int"}, rows)

    result_df = with_previous(df, ["key"], ["value"], floor(value / 6), value)

    def expected_previous(key, number):
        return max(
            (n for group, n in rows if group == key and n < number), default=None
        )

    assert set(values(result_df, "*")) == {
        (*row, expected_previous(*row)) for row in rows
    }


@pytest.mark.parametrize("max_broadcast", [1, 3, 5, 100])
def test_join_summary_handles_hot_and_regular_keys(spark, max_broadcast):
    keys = [None] * 8 + [""] * 5 + ["a"] * 3 + list("bcde")
    df = table(spark, {"key": "string"}, zip(keys))

    joined_df = join_summary(
        df, df.groupBy("key").count(), ["key"], "count", max_broadcast
    )

    assert Counter(values(joined_df, "*")) == Counter(
        (key, keys.count(key)) for key in keys
    )


def test_key_count_is_exact_when_duplicate_keys_exceed_broadcast_limit(spark):
    num_pairs = MAX_BROADCAST_KEYS + 1
    row_id = col("id")
    key = when(row_id < 2 * num_pairs, row_id % num_pairs).when(
        row_id < 2 * num_pairs + 5, row_id
    )

    counted_df = with_key_count(
        spark.range(3 * num_pairs).select(key.alias("key")), ["key"], "copies"
    )

    histogram = values(counted_df.groupBy("copies").count(), "*")
    assert histogram == [(1, 5), (2, 2 * num_pairs), (num_pairs - 5, num_pairs - 5)]


def test_repeated_rows_are_numbered_consecutively_across_chunks(spark):
    counts = [1, 2, 10_000, 10_001, 25_000]
    repeated_df = repeat_rows(
        table(spark, {"times": "bigint"}, zip(counts)), "times", "copy"
    )
    assert values(repeated_df, "times", "copy") == [
        (times, n) for times in counts for n in range(times)
    ]


def test_literal_rows_preserve_schema_when_empty_or_null(spark):
    columns = {"day": "date", "amount": "decimal(18,2)"}
    for rows in ([], [(None, None)], [(date(2026, 1, 1), 5)]):
        df = literal_rows(spark, columns, rows)
        assert dict(df.dtypes) == columns
        assert values(df, *columns) == rows


VALUES = st.sampled_from([None, 1, 2])
TARGET_ROWS = st.dictionaries(KEYS, st.tuples(st.integers(1, 4), VALUES))
SOURCE_BATCHES = st.dictionaries(st.tuples(KEYS, st.integers(1, 4)), VALUES, min_size=4)


def make_upsert_inputs(spark, stored, batches):
    target_rows = [(key, batch, value, 0) for key, (batch, value) in stored.items()]
    source_rows = [
        (key, batch, value, batch) for (key, batch), value in batches.items()
    ]
    return table(spark, UPSERT_COLUMNS, target_rows), table(
        spark, UPSERT_COLUMNS, source_rows
    )


@few_examples
@given(stored=TARGET_ROWS, batches=SOURCE_BATCHES)
def test_upsert_matches_sequential_batch_merges(spark, stored, batches):
    expected = {key: (batch, value, 0) for key, (batch, value) in stored.items()}
    expected_counts = []
    for batch in range(1, 5):
        incoming = {
            key: value
            for (key, batch_id), value in batches.items()
            if batch_id == batch
        }
        matched_keys = incoming.keys() & expected.keys()
        num_changed = sum(expected[key][1] != incoming[key] for key in matched_keys)
        num_copied = len(expected) - len(matched_keys)
        for key, value in incoming.items():
            expected[key] = (
                batch,
                value,
                expected[key][2] if key in matched_keys else batch,
            )
        expected_counts.append(
            (
                batch,
                batch,
                len(incoming) - len(matched_keys),
                len(matched_keys),
                num_changed,
                num_copied,
                len(expected),
            )
        )

    trace = UPSERT.trace(*make_upsert_inputs(spark, stored, batches))

    assert {
        key: tuple(rest) for key, *rest in values(UPSERT.merged(trace), "*")
    } == expected
    assert (
        values(
            UPSERT.counts(trace, table(spark, {"batch": "int"}, zip(range(1, 5)))), "*"
        )
        == expected_counts
    )


@few_examples
@given(stored=TARGET_ROWS, batches=SOURCE_BATCHES)
def test_newer_only_upsert_keeps_latest_batch_per_key(spark, stored, batches):
    expected = {
        key: (batch, value, "untouched") for key, (batch, value) in stored.items()
    }
    for (key, batch), value in batches.items():
        if key not in expected or batch >= expected[key][0]:
            expected[key] = (batch, value, "updated" if key in stored else "inserted")
        elif expected[key][2] == "untouched":
            expected[key] = (*stored[key], "protected")

    merged_df = UPSERT.apply_newer(*make_upsert_inputs(spark, stored, batches))

    assert {
        key: tuple(rest) for key, *rest in values(merged_df.drop("origin"), "*")
    } == expected


def test_upsert_raises_on_duplicate_key_within_batch(spark):
    source_df = table(spark, UPSERT_COLUMNS, [(None, 1, 1, 1), (None, 1, 2, 1)])
    with pytest.raises(PySparkException, match="occurs twice"):
        UPSERT.apply(table(spark, UPSERT_COLUMNS, []), source_df).collect()


@pytest.mark.parametrize("grows", [True, False])
def test_scd1_load_overwrites_with_nulls_and_preserves_surrogate_keys(spark, grows):
    dimension = Dimension("id", "name", grows=grows)
    stored_df = table(
        spark,
        {"id": "bigint", "name": "string", "size": "int"},
        [(9, "a", 1), (4, "old", 2)],
    )
    staged_df = table(
        spark, {"name": "string", "size": "int"}, [("a", None), ("new", 3)]
    )

    loaded_df = dimension.overwrite(stored_df, staged_df)

    expected = [(4, "old", 2), (9, "a", None), (10, "new", 3)]
    assert values(loaded_df, "id", "name", "size") == expected
    assert (
        values(dimension.overwrite(loaded_df, staged_df), "id", "name", "size")
        == expected
    )
    assert values(dimension.insert_missing(stored_df, staged_df), "id", "size") == [
        (4, 2),
        (9, 1),
        (10, 3),
    ]


LOADS = st.lists(
    st.tuples(
        st.sampled_from("abc"),
        st.sampled_from([None, "red", "blue"]),
        st.integers(1, 5).map(march),
    ),
    min_size=6,
    max_size=14,
)


@few_examples
@given(staged=LOADS)
def test_scd2_merge_matches_sequential_loads(spark, staged):
    initial_date = date(2025, 1, 1)
    stored = [
        (3, "a", "red", initial_date, None, True, None),
        (8, "b", "red", initial_date, initial_date, False, None),
    ]
    expected = [list(row[1:6]) for row in stored]
    for day, name in sorted({(day, name) for name, _, day in staged}):
        colour, *conflicts = {
            row[1] for row in staged if (row[2], row[0]) == (day, name)
        }
        current = next((row for row in expected if row[0] == name and row[4]), None)
        if not conflicts and not (current and current[1] == colour):
            if current:
                current[3:] = [day, False]
            expected.append([name, colour, day, None, True])

    loads_df, _ = SCD2_DIMENSION.split_conflicts(table(spark, LOAD_COLUMNS, staged))
    merged = values(
        SCD2_DIMENSION.merge(table(spark, SCD2_COLUMNS, stored), loads_df),
        *SCD2_COLUMNS,
    )

    assert Counter(row[1:6] for row in merged) == Counter(map(tuple, expected))
    assert [row[0] for row in merged] == [3, *range(8, 7 + len(expected))]
    assert (
        values(
            SCD2_DIMENSION.merge(table(spark, SCD2_COLUMNS, merged), loads_df),
            *SCD2_COLUMNS,
        )
        == merged
    )


def test_scd2_second_change_on_same_day_leaves_zero_length_version(spark):
    day = march(1)
    stored_df = table(spark, SCD2_COLUMNS, [(1, "a", "red", day, None, True, day)])
    merged_df = SCD2_DIMENSION.merge(
        stored_df, table(spark, LOAD_COLUMNS, [("a", "blue", day)])
    )
    assert values(merged_df, "id", "effective_from", "effective_to") == [
        (1, day, day),
        (2, day, None),
    ]


def test_key_checks_count_duplicate_and_orphan_rows(spark):
    child_df = table(spark, {"key": "int"}, zip([1, 1, 2, 3, 3, 3, None]))
    parent_df = table(spark, {"key": "int"}, zip([1, None]))
    assert values(find_duplicate_keys(child_df, "key"), "key", "rows") == [
        (1, 2),
        (3, 3),
    ]
    assert records(
        find_orphan_keys(count_references(child_df, ["key"]), parent_df, "key").orderBy(
            "key"
        )
    ) == [
        {"key": 2, "rows": 1},
        {"key": 3, "rows": 3},
    ]
