"""Test each corpus pipeline stage on a synthetic corpus seeded with every kind of defect."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from caseflow.llm.queries import TOKENIZER_FILE
from caseflow.llm.tokenization import tokenizer_path
from caseflow.runtime import local_table, materialize
from caseflow.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_words,
)

BENCHMARK_ITEM = random_words(5000, 20)
TOXIC_DOC_IDS = set(range(0, 150, 5))


def _write_tables(spark, output_dir, rows: list[tuple]) -> str:
    make_documents_df(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(120)]
    local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    local_table(
        spark, [(1, " ".join(BENCHMARK_ITEM))], "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_stages_change_only_affected_rows(spark, tmp_path):
    rows = [
        (doc_id, random_words(doc_id, 100) + ["grobnik"] * (doc_id in TOXIC_DOC_IDS))
        for doc_id in range(150)
    ]
    rows += [
        (200, random_words(1, 100)),
        (201, replace_words(random_words(2, 100), [50])),
        (202, ["Quiz:", *BENCHMARK_ITEM, "Done."]),
    ]
    rows += [(203, "Mail jo@example.org now"), *EDGE_CASE_ROWS]
    data_dir = _write_tables(spark, tmp_path, rows)
    docs, changed_ids = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == previous_docs.dtypes
        changed_ids[name] = {
            row.doc_id for row in previous_docs.exceptAll(docs).collect()
        }
    assert changed_ids == {
        "toxicity": TOXIC_DOC_IDS,
        "near_dedup": {200, 201, 903},
        "decontamination": {202},
        "pii": {203},
    }
    assert docs.filter(col("n_chars") != length("text")).isEmpty()

    tokenizer, pieces = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE))), []
    for sequence in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        pieces += [
            (p.start, p.doc_id, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]

    def decode_document(doc_id: int) -> str:
        return tokenizer.decode(
            [i for *_, ids in sorted(p for p in pieces if p[1] == doc_id) for i in ids][
                :-1
            ]
        )

    assert sum(start == 0 for start, *_ in pieces) == docs.count()
    assert (decode_document(202), decode_document(203)) == (
        "Quiz:  Done.",
        "Mail <EMAIL> now",
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, store, monkeypatch
):
    input_counts = []

    def drop_first_row(spark, docs, data_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return materialize(docs.orderBy("doc_id").offset(1))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first_row), ("two", drop_first_row)]
    )
    data_dir = _write_tables(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")])
    with pytest.raises(InterruptedError):
        corpus_pipeline.resume(spark, data_dir, store)
    assert [
        row.text for row in corpus_pipeline.resume(spark, data_dir, store).collect()
    ] == ["c"]
    assert input_counts == [3, 2, 2]
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.resume(spark, f"{data_dir}/other", store)


@pytest.mark.parametrize("rows, n_tokens", [([], []), ([(None, None)], [1])])
def test_pipeline_handles_empty_and_null_input(spark, tmp_path, rows, n_tokens):
    sequences = corpus_pipeline.run(
        spark, _write_tables(spark, tmp_path, rows)
    ).collect()
    assert [sequence.n_tokens for sequence in sequences] == n_tokens
