"""Mix sources according to target weights, with exact word counts.

Each document gets a pseudorandom sort key from a hash. Each source is range-partitioned on this key
and sorted in parallel, and per-range totals convert the running sums within each range into prefix
sums over the whole source. The mix takes full epochs of a source, followed by documents in key
order until the budget is exhausted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from compsmith.llm.keyed import KeyedTable
from compsmith.operators.ordering import running_totals
from compsmith.scratch import materialize

# Sort keys are uniformly distributed, so their leading bits split each source into equal ranges.
_RANGE_BITS = 12


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of words to sample from each document.

    The budget is ``budget_share`` of the total word count, allocated in proportion to the
    ``weight`` of each ``source`` in ``weights``. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed. Adds ``size`` (the word count, split on ASCII
    whitespace), ``source_size``, ``target`` and ``taken`` (words sampled, including repeats). A
    source's ``taken`` values sum to its rounded target, which requires truncating at most one of
    its documents. The result is deterministic given the rows and ``seed``.

    A null source is treated like any other source. Sources without a positive weight are not
    sampled, and the weights of a source listed more than once are summed. Null and empty texts
    have size 0, and long texts are counted in full. Duplicate rows are sampled consecutively. See
    ``keyed`` for the handling of null ids, empty tables and column name collisions.
    """
    table = KeyedTable(documents, id_column, text=text_column, source=source_column)
    sort_key = xxhash64(lit(seed), "key")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source")
    rows = table.rows.withColumns(
        {
            "pool": source_key,
            "draw": sort_key,
            "range": shiftright(sort_key, 64 - _RANGE_BITS),
            "size": regexp_count(coalesce("text", lit("")), lit(r"\S+")).cast("bigint"),
        }
    )
    range_totals = materialize(
        rows.groupBy("pool", "range").agg(F.sum("size").alias("words"))
    )
    weights_by_source = weights.filter(col("weight") > 0).groupBy(
        source_key.alias("pool")
    )
    sources = materialize(
        range_totals.groupBy("pool")
        .agg(F.sum("words").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "pool",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    target = _source_target_words(sources, budget_share, max_epochs)
    range_offset = F.sum("words").over(
        Window.partitionBy("pool").orderBy("range")
    ) - col("words")
    offsets = range_totals.select("pool", "range", range_offset.alias("offset")).join(
        sources.select("pool", "source_size", target.alias("target")), "pool"
    )

    range_window = Window.partitionBy("pool", "range").orderBy("draw", "key")
    running_size = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_with_offsets = rows.join(offsets, ["pool", "range"]).withColumn(
        "before", col("offset") + running_size - col("size")
    )
    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", budget, epoch_size)
    remaining_budget = greatest(budget % epoch_size - col("before"), lit(0))
    return table.restore(
        rows_with_offsets,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=full_epochs * col("size") + least("size", remaining_budget),
    )


def apply_mix(
    plan: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Expand a ``plan_mix`` result into one row per document and zero-based ``epoch`` sampling it.

    ``n_words`` is the word count of each copy, and a partial copy is truncated to that many words.
    Documents that are not sampled, including those without words, produce no rows.
    """
    table = KeyedTable(plan, id_column, text=text_column, size="size", taken="taken")
    size, taken = col("size"), col("taken")
    copies = (
        table.rows.filter(taken > 0)
        .withColumn(
            "epoch", explode(sequence(lit(0), ceil(taken / size).cast("int") - 1))
        )
        .withColumn("n_words", least(size, taken - col("epoch") * size))
    )
    words = split("text", r"(?<=\S)(?=\s)")
    truncated_text = array_join(F.slice(words, 1, col("n_words").cast("int")), "")
    text = when(col("n_words") < size, truncated_text).otherwise(col("text"))
    return table.restore(
        copies.withColumn("text", text), epoch=col("epoch"), n_words=col("n_words")
    )


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = documents.select(col(source_column).alias("source")).distinct()
    partitioned = sources.repartitionByRange(asc_nulls_last("source")).withColumns(
        {"range": spark_partition_id(), "one": lit(1)}
    )
    ranked = running_totals(
        materialize(partitioned), (), ["source"], col("range"), ["one"]
    )
    weight_index = (col("one_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, cycle)))[weight_index].alias("weight")
    )


def _source_target_words(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> Column:
    """Return each source's target word count after redistributing the excess of capped sources."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    is_capped, prev_capped_count = lit(False), -1
    while True:
        total_words, capped_words, uncapped_weight, capped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        remaining_budget = (
            max(0.0, total_words * budget_share - capped_words)
            if uncapped_weight
            else 0.0
        )
        allocation = weight * remaining_budget / (uncapped_weight or 1.0)
        if capped_count == prev_capped_count or not uncapped_weight:
            return when(is_capped, cap).otherwise(allocation)
        is_capped = is_capped | (allocation > cap)
        prev_capped_count = capped_count
