"""Mixing sources to target weights by systematic sampling.

Each document has a fractional expected number of copies. Within a source, the cumulative sum of
these values, shifted by one random offset, assigns each document an interval, and the document is
emitted once per integer in that interval. Because documents are sorted by size, each source's
sampled size differs from its target by less than its largest document. Independent sampling gives
no such guarantee.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.documents import (
    ROW_KEY_COLUMNS,
    select_with_id,
    row_key,
    join_source_rows,
    word_count,
)
from pollhouse.llm.prefix_sums import with_prefix_sum
from pollhouse.operators.frames import left_join_null_safe
from pollhouse.scratch import materialize

# Expected copies are fixed-point numbers, so that their sums don't depend on the partitioning.
_FRACTION_BITS = 24
_FIXED_POINT_SCALE = 1 << _FRACTION_BITS


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    The mix targets `volume` times the total `size` (word count by default), allocated across
    sources according to `weights` (`source`, `weight`). Each source is capped at `max_epochs` times
    its own size, and any shortfall is redistributed by weight to sources with spare capacity.
    Returns one row per input row: `doc_id`, `size`, `source_size`, the source's `target`, the
    sampled size `taken`, `source`, `copies`, and a `row_key` to distinguish rows with the same id.

    Null is treated as a regular source. Sources with no positive weight or zero size contribute
    nothing, and a source's duplicate weights are summed. Null or empty texts have size 0 and are
    sampled like the rest of their source. Size ties are broken by id. The result is deterministic
    for a given seed.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    size = word_count() if size is None else F.coalesce(size.cast("bigint"), F.lit(0))
    doc_sizes = materialize(
        select_with_id(docs, "source", size.alias("size"), row_key("source"))
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = _compute_source_targets(
        doc_sizes, weights, volume, max_epochs
    ).withColumn("expected", F.round(sampling_rate * _FIXED_POINT_SCALE).cast("bigint"))
    with_targets = left_join_null_safe(doc_sizes, materialize(sources), ["source"])
    order_by = ["size", *ROW_KEY_COLUMNS]
    with_offsets = with_prefix_sum(
        with_targets, "before", F.col("expected"), ["source"], order_by
    )

    start = F.col("before") + F.pmod(
        F.xxhash64("source", F.lit(seed)), F.lit(_FIXED_POINT_SCALE)
    )
    end = start + F.col("expected")
    copies = F.shiftright(end, _FRACTION_BITS) - F.shiftright(start, _FRACTION_BITS)
    return with_offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.cast("int").alias("copies"),
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as `plan` specifies, preserving all columns.

    Rows that share an id keep their own text and source. If id, text and source all match, the row
    whose remaining columns sort first is used for every copy.
    """
    copies = plan.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sum("copies").cast("int").alias("copies")
    )
    joined = join_source_rows(copies, docs, row_key("source"))
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(select_with_id(docs, "source").select("source").distinct())
    ranked = with_prefix_sum(
        sources, "rank", F.lit(1), [], [F.asc_nulls_last("source")]
    )
    cycle_idx = (F.col("rank") % len(cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_idx)
    return ranked.select("source", weight.alias("weight"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate target sizes by weight, redistributing until no more sources reach their cap."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        left_join_null_safe(source_sizes, source_weights, ["source"]).fillna(
            {"weight": 0.0}
        )
    )

    size_cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= size_cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_scale = (
            (volume * total_size - max_epochs * capped_size) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            target = F.least(F.col("weight") * scale, size_cap)
            return sources.select("source", "source_size", target.alias("target"))
        scale = next_scale
