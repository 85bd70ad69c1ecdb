"""Partition LSH candidates so that each candidate pair lands in a size-bounded task, without enumerating pairs.

The *leader* of an LSH bucket is its smallest document ID. A leader and the members of all its buckets form a *cell*.
Cells are split into *blocks*, and a *tile* is a pair of blocks to compare. Each assignment row has the ``leader``,
the ``doc_id``, the ``label`` of the document's current connected component, its ``block``, and the ``other_block``
to compare it with. A single cell may hold much of the corpus, so every join on ``leader`` goes through
``leader_salting``, the salting plan for large cells, to mitigate skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from caseflow.llm.salting import SaltingPlan
from caseflow.runtime import materialize

#: Above this many non-core blocks, pruning a cell costs less than processing the tiles it may eliminate.
_SMALL_CELL_MAX_BLOCKS = 8


def build_cells(sketches: DataFrame) -> DataFrame:
    """Return (``leader``, ``doc_id``, ``weight``) for each member of a multi-document bucket, including the leader."""
    entries = sketches.select("doc_id", "weight", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1"))
    members = SaltingPlan.of(shared_buckets, ["bucket"]).join(
        entries, shared_buckets, ["bucket"]
    )
    return members.select("leader", "doc_id", "weight").distinct()


def find_large_cells(cells: DataFrame, block_weight: int) -> DataFrame:
    """Return the ``leader``, ``size`` and number of ``blocks`` for each cell that needs more than one block."""
    n_blocks = ceil(F.sum("weight") / block_weight).alias("blocks")
    return (
        cells.groupBy("leader")
        .agg(count("*").alias("size"), n_blocks)
        .filter("blocks > 1")
    )


def assign_to_blocks(
    cells: DataFrame, large_cells: DataFrame, leader_salting: SaltingPlan
) -> DataFrame:
    """Assign each member to one block of its cell, and replicate the leader to every block."""
    n_blocks = coalesce("blocks", lit(1))
    leader_blocks = when(col("doc_id") == col("leader"), sequence(lit(0), n_blocks - 1))
    block = explode(leader_blocks.otherwise(array(_hash_to_block(n_blocks)))).alias(
        "block"
    )
    cells_with_sizes = leader_salting.join(cells, large_cells, ["leader"], "left")
    assignments = cells_with_sizes.select(
        "leader", "doc_id", col("doc_id").alias("label"), block
    )
    return assignments.withColumn("other_block", col("block"))


def assign_to_tiles(
    members: DataFrame,
    leader_salting: SaltingPlan,
    block_weight: int,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign the labeled members of large cells to tiles that cover every pair, except pairs within the core.

    The *core* is the cell's largest component. Core blocks are numbered from -1 down and non-core blocks from 0 up.
    Cells with many non-core blocks are first passed to ``prune``, which may drop members that cannot gain a new match.
    """
    layouts = _plan_tile_layout(members, block_weight)
    oversized = layouts.filter(col("outer") > _SMALL_CELL_MAX_BLOCKS).select(
        "leader", "core"
    )
    if not oversized.isEmpty():
        matchable = prune(leader_salting.join(members, oversized, ["leader"])).select(
            members.columns
        )
        members = materialize(
            leader_salting.join(
                members, oversized, ["leader"], "left_anti"
            ).unionByName(matchable)
        )
        layouts = _plan_tile_layout(members, block_weight)
    is_core = col("label") == col("core")
    n_core_blocks = col("inner")
    n_non_core_blocks = col("outer")
    return leader_salting.join(members, layouts, ["leader"]).select(
        "leader",
        "doc_id",
        "label",
        when(is_core, -1 - _hash_to_block(n_core_blocks))
        .otherwise(_hash_to_block(n_non_core_blocks))
        .alias("block"),
        explode(
            sequence(when(is_core, 0).otherwise(-n_core_blocks), n_non_core_blocks - 1)
        ).alias("other_block"),
    )


def prune_unmatchable_members(
    members: DataFrame,
    leader_salting: SaltingPlan,
    shingles: DataFrame,
    threshold: float,
) -> DataFrame:
    """Drop members that provably cannot reach the similarity threshold with any member of another component.

    ``shingles`` holds each member's ``doc_id``, ``text_hash``, ``label`` and ``shingle``. A text's *excess* is the
    ratio of its shingles found only in its own component to those shared with another component. The similarity of
    two texts from different components is at most 1 / (1 + excess_a + excess_b). This bound prunes pages generated
    from the same template, as well as entire clusters that are only loosely similar to each other.
    """
    shingles = materialize(shingles)
    is_shared = (F.min("label") < F.max("label")).alias("crosses")
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(is_shared, count("*").alias("size"))
        .filter("crosses")
    )
    excess_by_doc = (
        SaltingPlan.of(shared_shingles, ["shingle"])
        .join(shingles, shared_shingles, ["shingle"], "left")
        .groupBy("doc_id", "text_hash")
        .agg((try_divide(count("*"), count("crosses")) - 1).alias("excess"))
        .groupBy("doc_id")
        .agg(F.min("excess").alias("excess"))
    )
    scored_members = materialize(members.join(excess_by_doc, "doc_id"))
    is_non_core = col("label") != col("core")
    min_excess_by_cell = scored_members.groupBy("leader").agg(
        F.min("excess").alias("of_all"),
        F.min(when(is_non_core, col("excess"))).alias("of_outsiders"),
    )
    min_candidate_excess = when(is_non_core, col("of_all")).otherwise(
        col("of_outsiders")
    )
    can_match = F.round(threshold * (1 + col("excess") + min_candidate_excess), 9) <= 1
    return leader_salting.join(
        scored_members, materialize(min_excess_by_cell), ["leader"]
    ).filter(can_match)


def _plan_tile_layout(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the ``core`` label and the core (``inner``) and non-core (``outer``) block counts for each cell.

    Cells with no non-core blocks are omitted.
    """
    component_weights = members.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        ceil(F.max("weight") / block_weight).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
    )
    return materialize(layouts.filter(col("outer") > 0))


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), n_blocks)
