"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification of shingle sets.

Candidate pairs are never materialized:

1. Documents with identical shingle sets are linked directly, and only the one with the smallest id is processed further.
2. The candidates around one document form a cell, which is split into blocks of bounded size. Each task verifies one
   block and emits at most one edge per member.
3. The blocks of a large cell are then compared pairwise in tiles, skipping pairs within its largest component, which
   are already connected. The cost of a very large duplicate cluster is therefore linear in its size. Only near
   misses that an exact bound can't rule out are compared with the whole cluster.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from caseflow.functions.columns import columns
from caseflow.llm.arrays import distinct_per_row, mix64
from caseflow.llm.bayes_lsh import SimilaritySpec, SimilarityVerifier
from caseflow.llm.cells import (
    prune_unmatchable_members,
    build_cells,
    find_large_cells,
    assign_to_blocks,
    assign_to_tiles,
)
from caseflow.llm.components import connected_components
from caseflow.llm.corpus import annotate_documents, fetch_texts, split_by_ids
from caseflow.llm.kernels import to_list_array, make_text_udf
from caseflow.llm.salting import SaltingPlan
from caseflow.llm.words import NON_BLANK, split_words
from caseflow.runtime import materialize

#: Target number of shingles per block. Each document counts as at least ``_MIN_DOC_WEIGHT`` shingles.
BLOCK_SHINGLES = 1 << 19
_MIN_DOC_WEIGHT = 512
_FINGERPRINT_COLUMNS = ["set_sum", "set_check"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySpec = SimilaritySpec(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Texts are split on ASCII whitespace and A-Z is lowercased; a text shorter than one shingle becomes a single
    shingle. The output has one row per input row, and other columns are ignored. Null texts and texts without words
    match nothing. Rows that share an id are a single graph node. Rows with a null id have no component and are kept.
    Texts are never truncated, and empty input produces empty output.
    """
    sketches = materialize(
        annotate_documents(docs, _compute_sketch(col("text"), similarity))
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    representatives = materialize(
        valid_sketches.groupBy(_FINGERPRINT_COLUMNS).agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("size"),
            greatest(first("n_shingles"), lit(_MIN_DOC_WEIGHT)).alias("weight"),
            first("bands").alias("bands"),
        )
    )
    cells = materialize(build_cells(representatives))
    large_cells = materialize(find_large_cells(cells, block_shingles))
    leader_salting = SaltingPlan.of(large_cells, ["leader"])
    texts = materialize(fetch_texts(docs, cells))

    block_edges = _verify(
        assign_to_blocks(cells, large_cells, leader_salting), texts, similarity
    )
    components = connected_components(
        block_edges.union(_link_exact_duplicates(valid_sketches, representatives))
    )
    if not large_cells.isEmpty():
        with_components = leader_salting.join(
            cells, large_cells, ["leader"], "left_semi"
        ).join(components, "doc_id", "left")
        members = materialize(
            with_components.select(
                *cells.columns, coalesce("linked_id", "doc_id").alias("label")
            )
        )
        member_texts, _ = split_by_ids(texts, members)
        tiles = assign_to_tiles(
            members,
            leader_salting,
            block_shingles,
            partial(_prune_candidates, leader_salting, member_texts, similarity),
        )
        components = connected_components(
            components.union(_verify(tiles, member_texts, similarity))
        )

    component_id = coalesce("linked_id", "doc_id").alias("component_id")
    labelled = sketches.join(components, "doc_id", "left")
    return labelled.select(
        "doc_id", "n_shingles", component_id, isnull("linked_id").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated, keeping the one whose remaining columns sort first when
    serialized as JSON. Rows with a null id are always kept.
    """
    id_counts = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    candidate_docs, unaffected_docs = split_by_ids(docs, duplicate_ids)
    retained_docs = candidate_docs.join(
        duplicate_ids.filter(~col("kept")).select("doc_id"), "doc_id", "left_anti"
    )
    extra_columns = struct(columns(docs.drop("doc_id", "text").columns))
    deduplicated = retained_docs.groupBy("doc_id", "text").agg(
        min_by(extra_columns, to_json(extra_columns)).alias("rest")
    )
    return unaffected_docs.unionByName(deduplicated.select("doc_id", "text", "rest.*"))


def _build_shingle_sets(
    texts: pa.Array, similarity: SimilaritySpec
) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_row(
        *split_words(texts, NON_BLANK).shingles(similarity.shingle_words)
    )


def _compute_sketch(text: Column, similarity: SimilaritySpec) -> Column:
    """Return a struct with the size, 128-bit fingerprint and LSH band keys of the text's shingle set."""
    banding = similarity.banding

    def sketch_batch(texts: pa.Array) -> tuple:
        hashes, offsets = _build_shingle_sets(texts, similarity)
        checksums = [
            np.diff(np.cumulative_sum(values, include_initial=True)[offsets])
            for values in (hashes, mix64(hashes))
        ]
        bands = to_list_array(
            banding.keys(hashes, offsets).ravel(),
            np.arange(len(offsets)) * banding.bands,
        )
        return (
            np.diff(offsets),
            *(checksum.view(np.int64) for checksum in checksums),
            bands,
        )

    return make_text_udf(
        sketch_batch, "n_shingles long, set_sum long, set_check long, bands array<long>"
    )(text)


def _link_exact_duplicates(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Link documents with identical shingle sets to their representative, the one with the smallest id."""
    duplicate_groups = representatives.filter("size > 1").select(
        *_FINGERPRINT_COLUMNS, col("doc_id").alias("linked_id")
    )
    duplicates = SaltingPlan.of(representatives, _FINGERPRINT_COLUMNS).join(
        sketches.select(*_FINGERPRINT_COLUMNS, "doc_id"),
        duplicate_groups,
        _FINGERPRINT_COLUMNS,
    )
    return duplicates.select("doc_id", "linked_id")


def _prune_candidates(
    leaders: SaltingPlan,
    texts: DataFrame,
    similarity: SimilaritySpec,
    members: DataFrame,
) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list:
        hashes, offsets = _build_shingle_sets(batch, similarity)
        return [to_list_array(hashes.view(np.int64), offsets)]

    shingles = make_text_udf(shingle_batch, "hashes array<long>")("text")["hashes"]
    labelled = members.select("doc_id", "label").distinct().join(texts, "doc_id")
    shingled = labelled.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        "label",
        shingles.alias("shingle"),
    )
    return prune_unmatchable_members(
        members,
        leaders,
        shingled.withColumn("shingle", explode("shingle")),
        similarity.threshold,
    )


def _verify(
    seats: DataFrame, texts: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Compare each ``block`` of a cell with its ``other_block`` (possibly itself) and return edges between labels."""
    verifier = SimilarityVerifier(similarity)

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        blocks = tile["block"].to_numpy()
        labels = tile["label"].to_numpy()
        is_same_block = tile["low"][0] == tile["high"][0]
        candidate_counts = (
            np.arange(len(tile)) if is_same_block else np.searchsorted(blocks, blocks)
        )
        merged = verifier.merge(
            *_build_shingle_sets(tile["text"].combine_chunks(), similarity),
            labels,
            candidate_counts,
        )
        changed_labels, first_indices = np.unique(
            labels[merged != labels], return_index=True
        )
        return pa.table(
            {
                "doc_id": changed_labels,
                "linked_id": merged[merged != labels][first_indices],
            }
        )

    block_pair = {
        "low": least("block", "other_block"),
        "high": greatest("block", "other_block"),
    }
    tiles = seats.withColumns(block_pair).drop("other_block").join(texts, "doc_id")
    return tiles.groupBy("leader", *block_pair).applyInArrow(
        verify_tile, "doc_id long, linked_id long"
    )
