"""Mix sources to target weights with pivotal sampling (dependent rounding) in pure Spark SQL.

A source's target implies a fractional number of copies of each document. Rounding these
independently would miss the target by many documents. Instead, each step randomly transfers mass
(in words) between two documents until one has an integer copy count, and carries the other forward.
Every step preserves the total and all expected values, so each source ends with a single fractional
document (Deville and Tille, 1998). Sampling runs in small blocks, whose residual documents are
merged at the next level of a reduction tree.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from aerotally.llm.corpus import document_key, read_corpus, sanitize_text
from aerotally.llm.frames import (
    unused_column_name,
    null_safe_join,
    repartition_fixed,
    uniform,
)
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.multisets import expand_copies
from aerotally.operators.ranking import with_global_rank
from aerotally.workspace import materialize, materialize_columnar

SOURCE_WEIGHTS = (5, 2, 1)

_WORD = r"[^\x20\x09-\x0D]+"
# Number of copies of one document written by a single task.
_COPIES_PER_TASK = 10_000


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked_df = with_global_rank(
        docs.select("source").distinct(), [isnull("source"), "source"]
    )
    weight = lit([float(value) for value in weights])[(col("rank") - 1) % len(weights)]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute each document's copy count for a mix sized at ``fraction`` of the total word count.

    ``weights`` has one ``weight`` per ``source``. Null is a valid source, and unlisted sources get
    weight 0. Each target is capped at ``max_repeats`` times the source's word count, and the excess
    is redistributed to the other sources by weight. Each source misses its target by at most half
    of one of its documents. The plan depends only on the rows and ``seed``, not on row order.

    Rows with the same ``doc_id``, ``source`` and ``text`` are grouped. The result has each group's
    ``key``, ``doc_id``, ``source``, ``size`` in words, number of ``rows``, ``source_size``,
    ``target`` and total ``copies``. Null or blank texts have size 0 and are never sampled. Other
    columns are ignored, and empty input produces an empty plan.
    """
    if fan_in < 2:
        raise ValueError(f"a reduction tree needs a fan-in of at least 2, not {fan_in}")
    word_count = regexp_count(sanitize_text(), lit(_WORD)).cast("long").alias("size")
    sizes_df = docs.select(
        document_key("source").alias("key"), "doc_id", "source", word_count
    )
    grouped_df = materialize_columnar(
        sizes_df.groupBy(*sizes_df.columns).agg(count("*").alias("rows"))
    )
    totals_df = grouped_df.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / fan_in).alias("blocks"),
    )
    weighted_df = null_safe_join(
        totals_df, weights.select("source", "weight"), ["source"], "left"
    )
    sources_df = _with_targets(
        materialize(weighted_df.fillna(0, "weight")), fraction, max_repeats
    )

    sampling_rate = when(
        col("size") > 0, try_divide("target", "source_size")
    ).otherwise(0.0)
    expected_copies = col("rows") * sampling_rate
    allocations_df = null_safe_join(
        grouped_df, broadcast_if_small(sources_df), ["source"]
    ).withColumns(
        {
            "whole": floor(expected_copies),
            "mass": (expected_copies - floor(expected_copies)) * col("size"),
        }
    )
    max_blocks = sources_df.agg(F.max("blocks")).first()[0] or 1
    rounded_up_df = _select_rounded_up_keys(
        allocations_df.filter("mass > 0"), max_blocks, fan_in, seed
    )
    copies = col("whole") + coalesce("extra", lit(0))
    return allocations_df.join(
        rounded_up_df.withColumn("extra", lit(1)), "key", "left"
    ).select(*grouped_df.columns, "source_size", "target", copies.alias("copies"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as specified by ``plan``, adding a 1-based ``copy`` index.

    Rows grouped in the plan are deduplicated before replication. An existing ``copy`` column is
    overwritten; all other columns are preserved.
    """
    key_col, copies_col, start_col = (
        unused_column_name(name, docs) for name in ("key", "copies", "first")
    )
    selected_df = plan.filter("copies > 0").select(
        col("key").alias(key_col), col("copies").alias(copies_col)
    )
    chunk_starts = sequence(lit(1), col(copies_col), lit(_COPIES_PER_TASK))
    chunks_df = selected_df.withColumn(start_col, explode(chunk_starts))
    deduped_df = docs.withColumn(key_col, document_key("source")).dropDuplicates(
        [key_col]
    )
    is_skewed = col(copies_col) > _COPIES_PER_TASK
    joined_df = deduped_df.join(chunks_df.filter(~is_skewed), key_col).union(
        repartition_fixed(
            deduped_df.join(chunks_df.filter(is_skewed), key_col), key_col, start_col
        )
    )
    chunk_end = least(col(start_col) + _COPIES_PER_TASK - 1, col(copies_col))
    return joined_df.withColumn("copy", explode(sequence(start_col, chunk_end))).drop(
        key_col, copies_col, start_col
    )


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per input row, with its words across all repeats as ``taken``."""
    base_repeats = expr("copies div rows")
    remainder = col("copies") % col("rows")
    allocations = array(
        struct((base_repeats + 1).alias("repeats"), remainder.alias("copies")),
        struct(
            base_repeats.alias("repeats"), (col("rows") - remainder).alias("copies")
        ),
    )
    passthrough_cols = ["doc_id", "size", "source_size", "target"]
    expanded_df = expand_copies(
        plan.select(*passthrough_cols, "source", inline(allocations)).filter(
            "copies > 0"
        )
    )
    sampled_words = (col("repeats") * col("size")).alias("taken")
    return expanded_df.select(*passthrough_cols, sampled_words, "source", "repeats")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 5, 2 and 1."""
    docs = read_corpus(spark, data_dir)
    return expand_plan_to_rows(plan_mix(docs, assign_cyclic_weights(docs)))


def _with_targets(
    sources_df: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until uncapped sources absorb the remaining budget.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_words = F.sum("source_size") * fraction - F.sum(
            when(is_capped, capacity).otherwise(0.0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", least(weight * level, capacity))
        level = next_level


def _select_rounded_up_keys(
    fractional_df: DataFrame, num_blocks: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``key`` of each document whose fractional ``mass`` rounds up to a full copy."""
    leaf_block = pmod(xxhash64(lit(seed), "key"), "blocks")
    pending_df = fractional_df.withColumn("block", leaf_block)
    selected_dfs = []
    while True:
        random_draw = uniform(lit(seed), lit(len(selected_dfs)), "key").alias("luck")
        # Process long documents first so that the residual document tends to be short.
        queue = sort_array(
            collect_list(struct("size", random_draw, "key", "mass")), asc=False
        )
        queues_df = pending_df.groupBy("source", "block").agg(queue.alias("queue"))
        sampled_df = materialize(
            queues_df.select(
                "source", "block", _run_pivotal_sampling("queue").alias("end")
            )
        )
        selected_dfs.append(sampled_df.select(explode("end.won").alias("key")))
        parent_block = floor(col("block") / fan_in).alias("block")
        pending_df = sampled_df.select("source", parent_block, "end.open.*")
        if num_blocks == 1:
            selected_dfs.append(pending_df.filter("2 * mass >= size").select("key"))
            return reduce(DataFrame.union, selected_dfs)
        num_blocks = math.ceil(num_blocks / fan_in)


def _run_pivotal_sampling(queue_col: str) -> Column:
    """Reduce a document queue to its selected keys (``won``) and residual document (``open``)."""
    queue = col(queue_col)
    initial_state = struct(
        queue[0].alias("open"), F.slice(queue["key"], 1, 0).alias("won")
    )
    return aggregate(F.slice(queue, 2, size(queue)), initial_state, _pivotal_step)


def _pivotal_step(state: Column, newcomer: Column) -> Column:
    pivot = state["open"]
    total_mass = pivot["mass"] + newcomer["mass"]
    min_mass = greatest(total_mass - newcomer["size"], lit(0.0))
    max_mass = least(total_mass, pivot["size"])
    # Move the pivot's mass to one of its bounds, with probabilities that preserve its expectation.
    pivot_gains = newcomer["luck"] * (max_mass - min_mass) < pivot["mass"] - min_mass

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("open"),
            array_append(state["won"], recipient["key"]).alias("won"),
        )
        donor_rounded_down = state.withField(
            "open", recipient.withField("mass", total_mass)
        )
        return when(total_mass >= recipient["size"], recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    return when(pivot_gains, transfer_mass(pivot, newcomer)).otherwise(
        transfer_mass(newcomer, pivot)
    )
