"""Test license scanning against brute-force phrase search and edit distance. Misspellings are synthetic."""

import random

import pytest

from flowloom.llm import queries
from flowloom.llm.licenses import Notice, NoticeScanner, scan_licenses
from tests.llm.support import (
    make_documents,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_dir, read_table, collect_rows

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force_licenses(docs):
    for doc_id, text in docs:
        words = reference_tokenize(text)
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and " ".join(words[start : start + len(phrase.split())]) == phrase
        ]
        starts = [start for start, _ in matches]
        yield dict(
            doc_id=doc_id,
            n_words=len(words),
            n_base=len(matches),
            first_word=min(starts, default=None),
            last_word=max(starts, default=None),
            base_labels=",".join(sorted({label for _, label in matches})),
        )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_exact_matches_agree_with_brute_force_on_sample_data_and_edge_cases(
    spark, tmp_path
):
    edge_cases = [
        None,
        "",
        "CC-BY-NC cc by nc cc_by_nc",
        "CC-BY-NC cc by nc cc_by_nc",
        "thunder the MIT licenses, acc by nc, cc by ncé, cc\xa0by nc",
        "é a under the MIT license under the mit license a; Apache License, Version 2.0",
        f"{generate_text(0, 1000)} " * 200 + "under\nthe MIT\tLicense",
    ]
    docs = list(
        enumerate(
            edge_cases + [row["text"] for row in read_table(data_dir(), "documents")]
        )
    )
    rows = collect_rows(
        queries.license_notices(spark, write_corpus(tmp_path, documents=docs))
    )
    for row in rows:
        labels = row.pop("labels")
        score = row.pop("score")
        assert set(row["base_labels"].split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(score) == bool(labels)
    assert_same_rows(rows, brute_force_licenses(docs))


def test_seed_search_finds_all_matches_within_max_edit_distance():
    phrase = "under the free license"
    rng = random.Random(0)
    scanner = NoticeScanner([Notice("free", phrase, 2)])
    for _ in range(400):
        chars = list(phrase)
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "e", "x", " "]
            )
        words = f"a the {''.join(chars)} e under".split()
        spans = (
            " ".join(words[start:end])
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        )
        min_edits = min(
            (
                edit_distance(phrase, span)
                for span in spans
                if abs(len(span) - len(phrase)) <= 2
            ),
            default=3,
        )
        actual_edits = [
            edits for _, _, edits, *_ in scanner.scan(" ".join(words).encode())[1]
        ]
        assert actual_edits == ([min_edits] if min_edits <= 2 else []), words


def test_overlapping_exact_matches_are_all_reported():
    matches = NoticeScanner([Notice("echo", "a a a", 2)]).scan(b"a a a a a")[1]
    assert [(edits, first_word) for _, _, edits, first_word, *_ in matches] == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


def test_fuzzy_matching_reports_spans_and_edits_but_rejects_similar_licenses(spark):
    texts = [
        "Ünï 😀: Undr the MIT Licence.",
        "Apache License, Version 1.1, under the MPL license",
    ]
    misspelled, unmatched = (
        scan_licenses(with_conflicting_columns(make_documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    (notice,) = misspelled.notices
    assert (notice.label, notice.edits, notice.first_word) == ("mit", 2, 2)
    assert texts[0][notice.start : notice.end] == "Undr the MIT Licence"
    assert misspelled.score == pytest.approx(1 - 2 / 21) and (
        unmatched.labels,
        unmatched.score,
    ) == ([], 0)


def test_rejects_notice_too_short_for_max_edits():
    with pytest.raises(ValueError, match="fewer edits"):
        NoticeScanner([Notice("any", "ab", 2)])
