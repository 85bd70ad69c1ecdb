"""Check that shards contain each document exactly once, are balanced by bytes and match an in-memory k-d tree."""

import math
from collections import Counter, defaultdict
from datetime import date
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, date_add, lit, when

from caseflow.llm.kd_tree import GRID_SIZE, TIEBREAK_BITS, KdTree
from caseflow.llm.queries import document_shards
from caseflow.llm.sharding import shard_documents, write_shards
from caseflow.runtime import local_table, materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    read_shared_rows,
)
from tests.support import get_data_dir, to_sorted_tuples


def build_reference_leaves(points: list[tuple], n_leaves: int) -> list[list[tuple]]:
    """Partition (coordinates, tiebreaker, size) points into k-d tree leaves by sorting and trying every split."""
    if n_leaves == 1 or not points:
        return [points] + [[]] * (n_leaves - 1)
    widths = [
        max(values) - min(values)
        for values in zip(*(coordinates for coordinates, _, _ in points))
    ]
    points = sorted(
        points, key=lambda point: (point[0][widths.index(max(widths))], point[1])
    )
    sizes = [size for _, _, size in points]
    n_left_leaves = n_leaves - n_leaves // 2
    split_index = min(
        range(len(points), -1, -1),
        key=lambda i: abs(sum(sizes[:i]) - sum(sizes) * n_left_leaves // n_leaves),
    )
    return build_reference_leaves(
        points[:split_index], n_left_leaves
    ) + build_reference_leaves(points[split_index:], n_leaves // 2)


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard, asserting that each shard's slots are consecutive from 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_kd_tree_splits_at_exact_weighted_medians(spark):
    rng = Random(0)
    points = [
        (
            [rng.randrange(GRID_SIZE), rng.choice([0, 77, GRID_SIZE - 1]), 5],
            tiebreaker << TIEBREAK_BITS,
            int(rng.paretovariate(1.5)),
        )
        for tiebreaker in rng.sample(range(1 << 31), 900)
    ]
    points_df = materialize(
        local_table(
            spark, points, "coordinates array<bigint>, tie bigint, size bigint"
        ).repartition(3)
    )
    expected = {
        tiebreaker: leaf
        for leaf, leaf_points in enumerate(build_reference_leaves(points, 7))
        for _, tiebreaker, _ in leaf_points
    }
    assert (
        dict(KdTree.grow(points_df, 7).route(points_df).select("tie", "node").collect())
        == expected
    )


def test_skewed_source_and_large_duplicate_group_are_spread_across_shards(spark):
    texts = ["the same page " * 3] * 1000 + [
        f"a page of its own {i // 2}" * 2 for i in range(2000)
    ]
    source = when(col("doc_id") % 2 == 0, "hot").otherwise(
        (col("doc_id") % 14).cast("string")
    )
    docs = make_documents_df(spark, enumerate(texts)).withColumn("source", source)
    sharded_df = shard_documents(docs, ["source"], target_bytes=17_000)
    shards = group_by_shard(sharded_df.collect())
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert len(sizes) == math.ceil(sum(sizes) / 17_000) and max(sizes) - min(
        sizes
    ) < 4 * len(texts[-1])
    shard_count_by_text = Counter(
        text
        for text, _ in {
            (row.text, shard) for shard, rows in shards.items() for row in rows
        }
    )
    assert shard_count_by_text.pop(texts[0]) > 2 and set(
        shard_count_by_text.values()
    ) == {1}
    assert to_sorted_tuples(
        shard_documents(docs.repartition(5), ["source"], n_shards=len(sizes))
    ) == to_sorted_tuples(sharded_df)


def test_edge_case_rows_and_columns_round_trip_through_parquet(spark, tmp_path):
    doc_id = col("doc_id")
    edge_case_columns = {
        "ratio": when(doc_id == 900, math.nan)
        .when(doc_id == 901, -1.7e308)
        .when(doc_id == 902, 1.7e308),
        "day": date_add(lit(date(2020, 1, 1)), doc_id.cast("int")),
        "no.thing": lit(None).cast("int"),
        "tags": create_map(lit("a"), doc_id),
        **dict.fromkeys(
            ["node", "tie", "ticket", "salt", "lane", "kept_0", "Shard"], lit("extra")
        ),
    }
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumns(edge_case_columns)
    sharded_df = shard_documents(docs, ["ratio", "day", "no.thing", "tags"], n_shards=3)
    assert all(
        row.size == len((row.text or "").encode()) + 1
        for row in sum(group_by_shard(sharded_df.collect()).values(), [])
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4)
    written_df = spark.read.parquet(str(tmp_path / "shards")).drop(
        "size", "shard", "slot", "part"
    )
    assert repr(to_sorted_tuples(written_df)) == repr(
        to_sorted_tuples(docs.drop("Shard"))
    )
    for path in tmp_path.rglob("*.parquet"):
        slots = pq.read_table(path, columns=["slot"])["slot"].to_pylist()
        assert slots == list(
            range(4 * int(path.parent.name.removeprefix("part=")), slots[-1] + 1)
        )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert shard_documents(
        make_documents_df(spark, []), ["doc_id"], n_shards=4
    ).isEmpty()
    for kwargs in ({}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 10}):
        with pytest.raises(ValueError, match="shards"):
            shard_documents(make_documents_df(spark, []), ["doc_id"], **kwargs)


def test_shared_documents_form_sixteen_balanced_clustered_shards(spark):
    report_df = document_shards(spark, get_data_dir("sf0.01"))
    source_docs = {
        doc_id: (text.encode(), lang)
        for doc_id, text, lang in read_shared_rows(
            "documents", "doc_id", "text", "lang"
        )
    }
    shards = group_by_shard(report_df.collect())
    actual = sorted(
        (row.doc_id, row.size, row.text_crc32)
        for rows in shards.values()
        for row in rows
    )
    assert actual == sorted(
        (doc_id, len(text) + 1, crc32(text))
        for doc_id, (text, _) in source_docs.items()
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(16)]
    assert max(sizes) < 1.15 * min(sizes) and "Python" not in get_physical_plan(
        report_df
    )
    assert (
        sum(
            len({source_docs[row.doc_id][1] for row in rows})
            for rows in shards.values()
        )
        < 16 * 2.5
    )
