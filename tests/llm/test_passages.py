"""Tests for chaining (against quadratic dynamic programming) and passage removal (against injected duplicates and brute force)."""

from collections import defaultdict
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from caseflow.llm import chaining, exchange, matching, passages, queries
from caseflow.llm.chaining import Alignment, align_chain, chain, find_exact_matches
from caseflow.llm.exchange import KEYS
from caseflow.llm.passage_spec import PassageSpec
from caseflow.llm.passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    replace_words,
    random_words,
    read_shared_rows,
)
from tests.support import get_data_dir


@pytest.fixture
def aligned(monkeypatch):
    """Return a function that collects the source spans passed to ``passages._align`` so far."""
    align_spy = Mock(wraps=passages._align)
    monkeypatch.setattr(passages, "_align", align_spy)
    return lambda: [
        row for call in align_spy.call_args_list for row in call.args[1].collect()
    ]


def _edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_highest_score(seed):
    rng = Random(seed)
    start_positions = {(rng.randrange(80), rng.randrange(80)) for _ in range(60)}
    matches = sorted(Alignment(x, x + 2, y, y + 2) for x, y in start_positions)

    def gap_penalty(before: Alignment, after: Alignment) -> float:
        gaps = after.start - before.end, after.source_start - before.source_end
        return 0.1 * sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for match in matches:
        best_scores[match] = 2 + max(
            [
                0,
                *(
                    score - gap_penalty(before, match)
                    for before, score in best_scores.items()
                ),
            ]
        )
    first_chain, *other_chains = chain(matches)
    assert 2 * len(first_chain) - sum(
        map(gap_penalty, first_chain, first_chain[1:])
    ) == pytest.approx(max(best_scores.values()))
    assert (
        sorted(
            match
            for match_chain in (first_chain, *other_chains)
            for match in match_chain
        )
        == matches
    )


@pytest.mark.parametrize("seed", range(20))
def test_alignment_covers_copy_and_reports_edit_distance(seed):
    rng, source = Random(seed), list(range(300))
    copy = source[50:250]
    for pos in range(180, 10, -20):
        copy[pos : pos + rng.randint(0, 3)] = [-1] * rng.randint(0, 3)
    words = [*range(1000, 1030), *copy, *range(2000, 2030)]
    anchors = [(words.index(word), word) for word in (96, 156, 216)]
    (match_chain,) = chain(find_exact_matches(words, source, [*anchors, (0, 0)], 8))
    (alignment,) = align_chain(words, source, match_chain, 0.8)
    assert alignment == (
        30,
        30 + len(copy),
        50,
        250,
        _edit_distance(copy, source[50:250]),
    )


def _find_retained_duplicates(
    texts: dict[int, str], spans: dict[int, list[tuple]]
) -> list[tuple]:
    """Return the document IDs for each 50-word window that is at least partly retained in multiple documents."""
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in texts.items():
        masked = list(text)
        for start, end in spans[doc_id]:
            masked[start:end] = [
                character if character.isspace() else "\0"
                for character in text[start:end]
            ]
        words = text.encode().lower().split()
        is_retained = [word[0] != "\0" for word in "".join(masked).split()]
        for pos in range(len(words) - 49):
            if any(is_retained[pos : pos + 50]):
                doc_ids_by_window[hash(tuple(words[pos : pos + 50]))].add(doc_id)
    return [tuple(ids) for ids in doc_ids_by_window.values() if len(ids) > 1]


def test_removes_injected_passages_and_preserves_other_text(spark):
    passage = random_words(1, 120)
    other_passage = random_words(2, 60)
    rows = {
        1: random_words(11, 70) + passage + random_words(12, 300) + other_passage,
        2: ["😀", *passage[:50], "end"],
        3: ["start", *passage[:49], "stop"],
        4: random_words(13, 20)
        + replace_words(passage, [35, 70, 71, 100])
        + random_words(14, 20),
        5: other_passage
        + random_words(15, 200)
        + [word.replace("a", "A") for word in passage],
        6: random_words(16, 60) * 2,
    }
    long_copy = (908, EDGE_CASE_ROWS[-1][1])
    result = remove_repeated_passages(
        make_documents_df(spark, [*rows.items(), *EDGE_CASE_ROWS, long_copy, long_copy])
    ).collect()
    rows_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows) + len(EDGE_CASE_ROWS) + 2
    assert [rows_by_id[doc_id].n_removed_words for doc_id in rows] == [
        0,
        50,
        0,
        120,
        180,
        0,
    ]
    assert rows_by_id[2].text == "😀  end" and rows_by_id[
        4
    ].text.split() == random_words(13, 20) + random_words(14, 20)
    assert [passage[2:] for passage in rows_by_id[4].passages] == [
        (20, 140, 1, 70, 190, 4)
    ]
    assert [row.text for row in result if row.doc_id == 908] == ["", ""]
    unchanged_rows = [
        (row.doc_id, row.text) for row in result if row.doc_id not in (*rows, 908)
    ]
    assert sorted(unchanged_rows, key=repr) == sorted(EDGE_CASE_ROWS, key=repr)


def test_finds_duplicates_despite_fragments_hot_keys_and_periodic_text(spark):
    fragmented_passage = random_words(1, 70)
    common_passage = random_words(2, 55)
    rows = [
        (
            pos,
            random_words(100 + pos, 30)
            + fragmented_passage[pos : pos + 35]
            + random_words(200 + pos, 30),
        )
        for pos in range(0, 36, 5)
    ]
    rows += [
        (
            doc_id,
            random_words(doc_id, 10)
            + fragmented_passage
            + random_words(doc_id + 1000, 10),
        )
        for doc_id in (50, 51, 52)
    ]
    rows += [
        (60, ["ha"] * 30 + random_words(60, 30)),
        (61, ["ha"] * 55),
        (62, ["ha"] * 400),
    ]
    rows += [
        (doc_id, [*random_words(doc_id, doc_id % 40), f"own{doc_id}", *common_passage])
        for doc_id in range(300, 600)
    ]
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, rows))
    )
    texts = {doc_id: " ".join(words) for doc_id, words in rows}
    assert (
        _find_retained_duplicates(
            texts,
            {
                i: [passage[:2] for passage in row.passages]
                for i, row in rows_by_id.items()
            },
        )
        == []
    )
    removed_counts = {
        doc_id: row.n_removed_words
        for doc_id, row in rows_by_id.items()
        if row.n_removed_words
    }
    assert removed_counts == {
        51: 70,
        52: 70,
        62: 400,
        **dict.fromkeys(range(301, 600), 55),
    }


def test_finds_edited_duplicates_despite_earlier_partial_matches(spark):
    fragmented_passage = random_words(1, 70)
    prefix = random_words(2, 60)
    suffix = random_words(3, 30)
    rows = [
        (
            pos,
            random_words(100 + pos, 30)
            + fragmented_passage[pos : pos + 35]
            + random_words(200 + pos, 30),
        )
        for pos in range(0, 36, 5)
    ]
    rows += [(50, random_words(50, 10) + fragmented_passage + random_words(1050, 10))]
    rows += [
        (
            51,
            random_words(51, 10)
            + replace_words(fragmented_passage, [35])
            + random_words(1051, 10),
        )
    ]
    # Twelve documents contain every seed of a passage, but in out-of-order fragments.
    reordered_passage = random_words(4, 60)
    fragments = [reordered_passage[pos : pos + 20] for pos in range(40, -1, -10)]
    rows += [
        (i, [word for fragment in fragments for word in (*fragment, *[f"own{i}"] * 25)])
        for i in range(60, 72)
    ]
    rows += [
        (72, reordered_passage),
        (73, replace_words(reordered_passage, range(4, 56, 6))),
    ]
    # The earliest source matches the passage's prefix, but only a later source also covers its suffix.
    rows += [
        (80, prefix),
        (81, random_words(81, 30) + prefix[-8:] + suffix),
        (82, prefix + suffix),
    ]
    rows += [(83, replace_words(prefix + suffix, [30, 68, 80]))]
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, rows))
    )
    assert [passage[2:] for passage in rows_by_id[51].passages] == [
        (10, 80, 50, 10, 80, 1)
    ]
    assert [passage[2:] for passage in rows_by_id[73].passages] == [
        (0, 60, 72, 0, 60, 9)
    ]
    removed_counts = {
        doc_id: row.n_removed_words
        for doc_id, row in rows_by_id.items()
        if row.n_removed_words
    }
    assert removed_counts == {51: 70, 73: 60, 82: 60, 83: 90}


def _mutate_words(words: list[str], n_edits: int, rng: Random) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions at interior positions."""
    mutated = list(words)
    for pos in sorted(rng.sample(range(1, len(words) - 1), n_edits), reverse=True):
        mutated[pos : pos + 1] = rng.choice([[f"x{pos}"], [], [words[pos], f"x{pos}"]])
    return mutated


def test_removes_short_edited_passages_within_edit_distance_threshold(spark):
    rng, cases = Random(0), []
    for n_words in (50, 60, 75, 100):
        for edit_percent in (5, 10, 15, 20):
            for _ in range(20):
                source = random_words(len(cases), n_words)
                cases.append(
                    (source, _mutate_words(source, n_words * edit_percent // 100, rng))
                )
            source = random_words(len(cases), n_words)
            cases.append(
                (
                    source,
                    replace_words(source, range(3, n_words - 1, 100 // edit_percent)),
                )
            )
    cases = [
        (a, b) for a, b in cases if len(b) >= 50 and 5 * _edit_distance(a, b) <= len(b)
    ]
    rows = [
        (i, random_words(2000 + i, 30) + source + random_words(3000 + i, 30))
        for i, (source, _) in enumerate(cases)
    ]
    rows += [
        (1000 + i, [f"before{i}", *copy, f"after{i}"])
        for i, (_, copy) in enumerate(cases)
    ]
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, rows))
    )
    missed = [i for i in range(len(cases)) if rows_by_id[1000 + i].n_removed_words < 50]
    assert len(cases) == 298 and not missed, f"{len(missed)} of {len(cases)} missed"
    texts = dict(rows)
    for doc_id, row in rows_by_id.items():
        for (
            _,
            _,
            start,
            end,
            source_id,
            source_start,
            source_end,
            edits,
        ) in row.passages:
            assert source_id == doc_id - 1000 and end - start >= max(50, 5 * edits)
            assert (
                _edit_distance(
                    texts[doc_id][start:end], texts[source_id][source_start:source_end]
                )
                <= edits
            )


def test_fetches_only_quoted_spans_of_long_source(spark, aligned):
    book = random_words(1, 20_000)
    quotes = [
        *book[-70:],
        "and",
        *book[:60],
        "also",
        *replace_words(book[9000:9100], [50]),
    ]
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, [(1, book), (2, quotes)]))
    )
    assert (
        rows_by_id[2].text.split() == ["and", "also"]
        and rows_by_id[1].n_removed_words == 0
    )
    assert [passage.source_first_word for passage in rows_by_id[2].passages] == [
        19_930,
        0,
        9000,
    ]
    assert sorted((row.start, row.end) for row in aligned()) == [
        (0, 60),
        (9000, 9100),
        (19_930, 20_000),
    ]


def _brute_force_repeated_words(words: list[str], source: list[str]) -> set[int]:
    """Return the word positions in repeated passages, using the edit distance between every span and every source span."""
    match_matrix = np.equal.outer(words, source)
    starts, source_starts = np.nonzero(match_matrix)
    columns = np.arange(len(source) + 1)
    repeated_positions = set()
    distances = np.where(columns == source_starts[:, None], 0, 999)
    for pos, matches in enumerate(match_matrix):
        is_active = starts <= pos
        lengths = pos + 1 - starts
        is_passage = (lengths >= 50) & (
            5 * distances[:, :-1][:, matches].min(axis=1, initial=999) <= lengths
        )
        repeated_positions.update(
            range(starts[is_passage].min(initial=pos + 1), pos + 1)
        )
        next_distances = distances[is_active] + 1
        next_distances[:, 1:] = np.minimum(
            next_distances[:, 1:], distances[is_active, :-1] + ~matches
        )
        distances[is_active] = (
            np.minimum.accumulate(next_distances - columns, axis=1) + columns
        )
    return repeated_positions


def test_corpus_of_common_lines_agrees_with_brute_force_alignment(spark):
    lines = [
        [f"l{line}w{pos}" for pos in range(size)]
        for line, size in enumerate([9, 13, 18, 24, 31])
    ]
    rng, texts = Random(1), []
    for doc_id in range(70):
        words = [word for line in rng.sample(lines, rng.randint(2, 4)) for word in line]
        texts.append(
            [
                word + str(doc_id) * (word[0] == "x")
                for word in _mutate_words(words, rng.randint(0, 7), rng)
            ]
        )
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_documents_df(spark, enumerate(texts)))
    )
    expected = [
        set().union(
            *(_brute_force_repeated_words(words, source) for source in texts[:i])
        )
        for i, words in enumerate(texts)
    ]
    removed = [
        {
            pos
            for passage in rows_by_id[i].passages
            for pos in range(passage.first_word, passage.end_word)
        }
        for i in range(70)
    ]
    assert (
        list(map(bool, removed)) == list(map(bool, expected))
        and 10 < sum(map(bool, expected)) < 60
    )
    assert all(map(set.issubset, removed, expected)) and sum(
        map(len, removed)
    ) > 0.97 * sum(map(len, expected))


def test_alignment_count_is_linear_for_shared_footer(spark, aligned):
    rows = [
        (doc_id, [*random_words(doc_id, 40), *random_words(-1, 30)])
        for doc_id in range(2, 10_002)
    ]
    assert (
        remove_repeated_passages(make_documents_df(spark, rows))
        .filter("n_removed_words > 0")
        .isEmpty()
    )
    # Each document is compared with the first that contains the footer, and the first with the same word before the footer.
    assert len(aligned()) < 2 * len(rows)


def test_long_logs_are_matched_along_best_diagonals(monkeypatch):
    def make_log(seed: int, n_lines: int) -> np.ndarray:
        lines = np.tile(np.arange(1000, 1010, dtype=np.uint32), (n_lines, 1))
        lines[:, 4] = np.random.default_rng(seed).integers(1000, size=n_lines)
        return lines.ravel()

    chain_spy = Mock(wraps=chain)
    monkeypatch.setattr(matching, "chain", chain_spy)
    target = matching.TargetText(make_log(0, 18_000), PassageSpec())
    target.compare(1, 0, make_log(1, 17_000))
    assert (
        sum(passage.end_word - passage.first_word for passage in target.passages)
        >= 180_000
    )
    assert sum(len(call.args[0]) for call in chain_spy.call_args_list) < 3 * 18_000


def test_anchor_batches_contain_each_matching_kmer_pair_once():
    kmers, source_kmers = np.random.default_rng(0).integers(6, size=(2, 90))
    batches = matching.iter_anchor_batches(
        kmers, source_kmers, np.arange(90), np.arange(90) < 10, size=1
    )
    pairs = sorted(pair for batch in batches for pair in zip(*batch))
    assert pairs == [
        (pos, source_pos)
        for pos in range(10, 90)
        for source_pos in range(90)
        if kmers[pos] == source_kmers[source_pos]
    ]


@pytest.mark.parametrize("seed", range(20))
def test_dense_regions_match_brute_force(seed):
    is_shared = np.random.default_rng(seed).random(60) < seed / 20
    positions = np.flatnonzero(is_shared)
    dense_spans = [
        (a, b)
        for a in positions
        for b in positions + 1
        if b - a >= 10 and 5 * is_shared[a:b].sum() >= 4 * (b - a)
    ]
    expected = [
        pos
        for pos in positions
        if any(start <= pos < end for start, end in dense_spans)
    ]
    assert matching._find_dense_regions(is_shared, 10, 0.8).tolist() == expected


@pytest.mark.parametrize("penalty", [1.5, 2.0, 5.0, 10.0])
def test_chain_end_extension_matches_full_search(penalty):
    rng = Random(0)
    for _ in range(500):
        source, mutation_rate = rng.choices(range(40), k=60), rng.random()
        words = [
            new
            for old in source
            for new in (
                [old] if rng.random() > mutation_rate else [-1] * rng.randrange(3)
            )
        ]
        max_lengths = len(words), len(source)
        for origin, direction in (((0, 0), 1), ((len(words) - 1, len(source) - 1), -1)):
            search_args = words, source, origin, max_lengths, direction, penalty
            assert (
                chaining._extend_chain_end(*search_args)
                == chaining._search_extension(*search_args, chaining._END_PATIENCE)[0]
            )


@pytest.mark.parametrize("size", [1, 2, 700])
def test_block_pack_unpack_round_trip(size):
    rng = np.random.default_rng(size)
    values = rng.integers(-(2**63), 2**63, size)
    mixed_table = np.stack([values, 0 * values, values % 300 << 32, values % 3 - 1])
    for table in (mixed_table, 0 * mixed_table):
        np.testing.assert_array_equal(exchange._unpack(exchange._pack(table)), table)


def test_finds_first_occurrences_with_multistage_shuffle_and_skewed_keys(spark):
    rng = np.random.default_rng(0)
    shuffle = exchange.Exchange(first_bits=1, bits=3)
    keys = rng.integers(-(2**63), 2**63, 300)[
        np.minimum(rng.integers(450, size=3000), 299)
    ]
    entries = np.stack([keys, rng.integers(-500, 500, 3000), np.arange(3000)])

    def partition_entries(batches):
        return shuffle.deal(
            KEYS, (entries[:, batch["id"].to_numpy()] for batch in batches)
        )

    partitioned_df = spark.range(3000, numPartitions=3).mapInArrow(
        partition_entries, exchange.BLOCK_SCHEMA
    )
    blocks = exchange.first_holders(shuffle, partitioned_df).collect()
    first_by_key = {
        key: occurrence for key, *occurrence in sorted(entries.T.tolist(), reverse=True)
    }
    expected = [
        [*occurrence, *first_by_key[key]]
        for key, *occurrence in entries.T.tolist()
        if first_by_key[key][0] < occurrence[0]
    ]
    assert sorted(
        record for row in blocks for record in exchange._unpack(row.data).T.tolist()
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_no_duplicate_passages_remain_in_shared_tables(spark):
    rows_by_id = collect_by_doc_id(
        queries.repeated_passages(spark, get_data_dir("sf0.01"))
    )
    spans = {
        i: [tuple(map(int, s.split(":")[1:])) for s in row.spans.split(",") if s]
        for i, row in rows_by_id.items()
    }
    assert (
        _find_retained_duplicates(
            dict(read_shared_rows("documents", "doc_id", "text")), spans
        )
        == []
    )
    assert 50 < sum(row.n_removed_words > 0 for row in rows_by_id.values()) < 300
    source_ids = {
        int(span.split(":")[0])
        for row in rows_by_id.values()
        for span in row.spans.split(",")
        if span
    }
    assert {i for i, row in rows_by_id.items() if row.has_duplicate} == source_ids | {
        i for i in spans if spans[i]
    }
