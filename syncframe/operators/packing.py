"""Next-fit bin packing of a weighted queue into consecutive batches within a weight budget.

A batch's start depends on all earlier batches, but the end of a candidate batch starting at any
given row can be computed in parallel. Each candidate is a *hop* from its start to its end, and the
actual batch starts are the chain of hops from the first row. Offsets are cumulative weights,
bucketed into *layers* one budget wide, so a hop ends in its own layer or the next. Pointer doubling
composes hops to span 2, 4, 8, ... layers, on half as many rows each time, and the chain is then
expanded from the longest hop down. The total work is linear and balanced across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    getbit,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
)

from syncframe.functions.times import floor_div
from syncframe.operators.frames import save_measured, save_scratch, union_all
from syncframe.operators.joins import lookup_join
from syncframe.operators.scan import running_max, with_running_aggregates


def pack_in_order(queue: DataFrame, budget: int) -> DataFrame:
    """Add `batch_no`, `batch_pos` and `batch_weight` to a queue from `selection.running_weight`.

    The budget is raised to the maximum row weight if necessary, so every row fits in a batch.
    """
    queue = queue.withColumn("start", col("running_weight") - col("weight"))
    queue, max_values = save_measured(
        queue, weight=F.max("weight"), start=F.max("start")
    )
    budget = max(budget, max_values["weight"] or 1)
    candidates = _compute_batch_stops(queue, budget)
    starts = _find_batch_starts(
        candidates, budget, last_layer=(max_values["start"] or 0) // budget
    )

    layers = sequence(
        _layer_index("start", budget), _layer_index(col("stop") - 1, budget)
    )
    batches_by_layer = (
        starts.join(candidates, "start")
        .select(explode(layers).alias("layer"), struct("*").alias("batch"))
        .groupBy("layer")
        .agg(
            collect_list("batch").alias("batches")
        )  # At most three batches overlap a layer.
    )
    start, batch = col("start"), col("batch")
    matching_batches = F.filter(
        "batches", lambda b: (b["start"] <= start) & (start < b["stop"])
    )
    return (
        lookup_join(
            queue.withColumn("layer", _layer_index(start, budget)),
            batches_by_layer,
            ["layer"],
        )
        .withColumn("batch", matching_batches[0])
        .select(
            *queue.drop("start").columns,
            batch["batch_no"].alias("batch_no"),
            (col("queue_pos") - batch["queue_pos"] + 1).alias("batch_pos"),
            (batch["stop"] - batch["start"]).alias("batch_weight"),
        )
    )


def _layer_index(offset: Column | str, budget: int) -> Column:
    return floor_div(col(offset) if isinstance(offset, str) else offset, budget)


def _compute_batch_stops(queue: DataFrame, budget: int) -> DataFrame:
    """Compute the `stop` offset of the largest batch that can begin at each row's `start`."""
    row_ends = queue.select(col("running_weight").alias("offset"), "running_weight")
    limits = queue.select((col("start") + budget).alias("offset"), "start", "queue_pos")
    offsets = with_running_aggregates(
        union_all([row_ends, limits]),
        (),
        ["offset", "running_weight"],
        stop=running_max("running_weight"),
    )
    return save_scratch(
        offsets.filter(isnotnull("start")).select("start", "stop", "queue_pos")
    )


def _find_batch_starts(
    candidates: DataFrame, budget: int, last_layer: int
) -> DataFrame:
    """Return the `start` offset and `batch_no` of every batch."""
    single_hops = candidates.select(
        "start", "stop", lit(1).cast("long").alias("batches")
    )
    is_same_layer = _layer_index("stop", budget) == _layer_index("start", budget)
    same_layer_hops = single_hops.filter(is_same_layer)
    # Two consecutive batches together exceed the budget, so a second hop always leaves the layer.
    hops = union_all(
        [
            single_hops.filter(~is_same_layer),
            _compose_hops(same_layer_hops, single_hops),
        ]
    )
    hops_by_level = []
    for level in range(last_layer.bit_length()):
        hops = save_scratch(hops)
        hops_by_level.append(hops)
        hops = _compose_hops(
            hops.filter(getbit(_layer_index("start", budget), lit(level)) == 0), hops
        )

    starts = single_hops.filter(col("start") == 0).select(
        "start", col("batches").alias("batch_no")
    )
    for hops in [*reversed(hops_by_level), same_layer_hops]:
        source = struct("start", "batch_no")
        target = struct(
            col("stop").alias("start"),
            (col("batch_no") + col("batches")).alias("batch_no"),
        )
        starts = (
            starts.join(hops, "start", "left")
            .select(inline(array(source, target)))
            .dropna()
        )
    return starts


def _compose_hops(first: DataFrame, second: DataFrame) -> DataFrame:
    """Extend each hop in `first` with the hop in `second` whose `start` equals its `stop`."""
    next_hops = second.select(
        col("start").alias("stop"), struct("stop", "batches").alias("on")
    )
    return lookup_join(first, next_hops, ["stop"], "inner").select(
        "start", "on.stop", (col("batches") + col("on.batches")).alias("batches")
    )
