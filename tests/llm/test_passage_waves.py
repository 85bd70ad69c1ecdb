"""Test that a corpus with many chance seed matches is processed in batches without changing the result."""

from random import Random
from unittest.mock import Mock

from caseflow.llm import passages, seeds
from caseflow.runtime import local_table


def test_batched_joins_and_alignments_find_same_passages(spark, monkeypatch):
    # Use a vocabulary so small that the synthetic texts produce many seed pairs by chance.
    rng = Random(0)
    texts = [[f"w{rng.randrange(11)}" for _ in range(110)] for _ in range(30)]
    for source_id in range(30):
        texts.append(
            [
                "edit" if position % 9 == 8 else word
                for position, word in enumerate(texts[source_id][5:105])
            ]
        )
    docs_df = local_table(
        spark, enumerate(map(" ".join, texts)), "doc_id long, text string"
    )
    expected = sorted(passages.remove_repeated_passages(docs_df).collect())
    assert sum(row.n_removed_words > 0 for row in expected) == 30

    join_spy = Mock(wraps=seeds.first_holders)
    align_spy = Mock(wraps=passages._align)
    monkeypatch.setattr(seeds, "first_holders", join_spy)
    monkeypatch.setattr(passages, "_align", align_spy)
    monkeypatch.setattr(seeds, "_LEAST_WAVE_BYTES", 1)
    assert sorted(passages.remove_repeated_passages(docs_df).collect()) == expected
    assert join_spy.call_count > 2 and align_spy.call_count > 2
