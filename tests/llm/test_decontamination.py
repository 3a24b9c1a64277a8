"""Test the FM-index and benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowloom.llm import decontamination, queries
from flowloom.llm.decontamination import decontaminate, find_contamination
from flowloom.llm.fm_index import FmIndex, WaveletTree, build_suffix_array
from tests.llm.support import (
    make_documents,
    reference_tokenize,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, get_executed_plan, read_table

sequences = st.lists(st.sampled_from([0, 1, 1, 1, 5, 70_000]), min_size=1, max_size=150)


def brute_force_contamination(docs, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - window + 1, 1 if words else 0)):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        counts = dict(n_words=len(words), n_hit=len(hit_positions))
        yield dict(
            doc_id=doc_id,
            **counts,
            item_ids=sorted(matched_ids),
            contaminated=contaminated,
        )


@settings(deadline=None)
@given(sequences)
def test_suffix_array_and_wavelet_ranks_match_brute_force(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    actual_symbols, ranks = WaveletTree(np.array(symbols)).symbol_and_rank(
        np.arange(len(symbols))
    )
    assert actual_symbols.tolist() == symbols
    assert ranks.tolist() == [
        symbols[:position].count(symbol) for position, symbol in enumerate(symbols)
    ]


@settings(deadline=None)
@given(
    sequences,
    st.lists(st.sampled_from([-1, 0, 1, 1, 1, 2, 5, 10**6]), min_size=1, max_size=4),
)
def test_search_locates_every_occurrence(symbols, phrase):
    index = FmIndex(np.array(symbols))
    _, starts, ends = index.search(np.array(phrase), np.array([0]), len(phrase))
    offsets = [
        offset
        for start, end in zip(starts, ends)
        for offset in index.locate(np.arange(start, end))
    ]
    assert sorted(offsets) == [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


def test_contamination_matches_brute_force_on_sample_data(spark):
    docs = [(row["doc_id"], row["text"]) for row in read_table(data_dir(), "documents")]
    expected = list(
        brute_force_contamination(
            docs,
            [tuple(row.values()) for row in read_table(data_dir(), "benchmark")],
            13,
        )
    )
    for row in expected:
        item_ids = row.pop("item_ids")
        row.update(
            n_items=len(item_ids),
            items_sha256=hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir()), expected)


@pytest.mark.parametrize("shard_words, block_bytes", [(2**20, 2**20), (97, 70)])
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(
    spark, monkeypatch, shard_words, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 8 * shard_words)
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(3, 8))) for n in (2, 2, 10, 100, 7)]
    items += [(None, "solo"), (3, None), (4, "?!"), (5, "x y")]
    docs = list(
        enumerate(
            [
                None,
                "",
                ".",
                "x",
                "y",
                "Solo",
                "solo",
                "x y " * 500,
                *map(make_text, range(0, 400, 9)),
            ]
        )
    )
    docs_df = with_conflicting_columns(table(spark, "documents", docs * 2))
    benchmark_df = table(spark, "benchmark", items * 2)
    result_df = find_contamination(
        docs_df, benchmark_df, window=5, block_bytes=block_bytes
    )
    expected = list(brute_force_contamination(docs * 2, items, 5))
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_drops_contaminated_documents_and_removes_remaining_matches(spark):
    filler = "Ünï " + f"{generate_text(0, 1000)} " * 300
    benchmark_df = table(
        spark, "benchmark", [(1, "what is two plus two"), (2, "plus two is four")]
    )
    texts = [
        None,
        "clean",
        "What is two plus two?",
        filler + "What is two plus two, is FOUR! End",
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    clean_df = decontaminate(docs_df, benchmark_df, length="n_chars")
    expected_text = filler + "\n! End"
    assert clean_df.columns == docs_df.columns
    assert [(row.text, row.n_chars, row.spans) for row in clean_df.collect()] == [
        (None, None, "mine"),
        ("clean", None, "mine"),
        (expected_text, len(expected_text), "mine"),
    ]
    plan = get_executed_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
