"""Detect license notices in texts, using fuzzy matching to tolerate minor misspellings.

A notice that allows k edits is split into k + 1 seeds. Any match within k edits leaves one seed
intact, so an exact multi-pattern search for the seeds finds every candidate. The ``regex`` library's
fuzzy matching then verifies only a small window around each candidate. Scanning is a single pass
with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from flowloom.llm.texts import (
    WORD_BYTES,
    map_texts,
    normalize_whitespace,
    with_struct_fields,
    find_word_spans,
)

_RESULT_SCHEMA = """
    n_words long,
    notices array<struct<label: string, phrase: string, edits: int, first_word: long, start: long, end: long>>,
    labels array<string>,
    score double
"""


class Notice(NamedTuple):
    """A phrase that identifies a license. ``exact_words`` distinguish it from similar ones and must match exactly."""

    label: str
    phrase: str
    max_edits: int = 0
    exact_words: str = ""


# Standard short notices for common licenses. Abbreviations are too short for fuzzy matching.
COMMON_NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
    Notice("apache-2", "apache license version 2", 2, "2"),
    Notice("apache-2", "spdx license identifier apache 2 0", 2, "2"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "under the bsd license", 2, "bsd"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0", 3, "4"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "creative commons attribution noderivatives", 4),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 4),
    Notice("cc0", "cc0 1 0"),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl-2", "gnu general public license version 2", 3, "2"),
    Notice("gpl-3", "gnu general public license version 3", 3, "3"),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person", 5),
    Notice("mit", "spdx license identifier mit", 2, "mit"),
    Notice("mpl", "mozilla public license", 2),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
)


def _normalize_words(data: bytes) -> str:
    return normalize_whitespace(data.translate(WORD_BYTES))


class NoticeScanner:
    """A notice matcher with one Aho-Corasick automaton for all seeds and one fuzzy regex per notice."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = [
            notice._replace(phrase=_normalize_words(notice.phrase.encode()).strip(" "))
            for notice in notices
        ]
        if not self.notices or any(
            not 0 <= notice.max_edits < len(notice.phrase) for notice in self.notices
        ):
            raise ValueError(
                "give at least one notice, each with fewer edits than its phrase has characters"
            )
        self.patterns = [
            regex.compile(
                f" (?:{regex.escape(notice.phrase)}){{e<={notice.max_edits}}} ",
                regex.BESTMATCH,
            )
            for notice in self.notices
        ]
        seed_ends = defaultdict(list)
        for notice_idx, (_, phrase, max_edits, _) in enumerate(self.notices):
            boundaries = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                seed_ends[phrase[start:end]].append((notice_idx, end))
        self.seeds = ahocorasick.Automaton()
        for seed, ends in seed_ends.items():
            self.seeds.add_word(seed, ends)
        self.seeds.make_automaton()

    def scan(self, data: bytes) -> tuple[int, list[tuple], list[str], float]:
        """Return the word count, the matched notices in text order, their labels, and the best match score."""
        text = _normalize_words(data)
        matches = sorted(self._best_matches(text))
        word_spans = find_word_spans(data.decode(errors="replace")) if matches else None
        results, word_idx, prev_start = [], 0, 0
        for start, end, edits, notice_idx in matches:
            word_idx = word_idx + text.count(" ", prev_start, start)
            prev_start = start
            last_word_idx = word_idx + text.count(" ", start, end) - 2
            label, phrase = self.notices[notice_idx][:2]
            results.append(
                (
                    label,
                    phrase,
                    edits,
                    word_idx,
                    word_spans[word_idx, 0],
                    word_spans[last_word_idx, 1],
                )
            )
        score = max(
            (1 - edits / len(phrase) for _, phrase, edits, *_ in results), default=0.0
        )
        return (
            text.count(" ") - 1,
            results,
            sorted({label for label, *_ in results}),
            score,
        )

    def _best_matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield all exact matches, plus fuzzy matches that do not overlap a better match of the same notice."""
        candidates = defaultdict(set)
        for last_char_idx, ends in self.seeds.iter(text):
            for notice_idx, seed_end in ends:
                candidates[notice_idx].add(last_char_idx - seed_end)
        for notice_idx, starts in candidates.items():
            covered = bytearray(len(text))
            for edits, start, end in sorted(
                {self._verify(text, notice_idx, start) for start in starts} - {None}
            ):
                if not edits or not any(covered[start + 1 : end - 1]):
                    covered[start + 1 : end - 1] = b"\1" * (end - start - 2)
                    yield start, end, edits, notice_idx

    def _verify(
        self, text: str, notice_idx: int, start: int
    ) -> tuple[int, int, int] | None:
        """Return the edit count and span of a match near ``start``, or None if there is no match.

        ``start`` is the offset of the leading space implied by a seed. The span includes both enclosing spaces.
        """
        notice = self.notices[notice_idx]
        pattern = self.patterns[notice_idx]
        end = start + len(notice.phrase) + 2
        # Try the seed's alignment first so that overlapping exact matches are all reported.
        match = pattern.fullmatch(text, max(start, 0), end)
        if not match or any(match.fuzzy_counts):
            match = pattern.search(
                text, max(start - notice.max_edits, 0), end + notice.max_edits
            )
        if match and all(
            f" {word} " in match[0] for word in notice.exact_words.split()
        ):
            return sum(match.fuzzy_counts), *match.span()
        return None


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = COMMON_NOTICES, text: str = "text"
) -> DataFrame:
    """Annotate every row, including duplicates, with the license notices found in its full text.

    Texts and phrases are tokenized into words of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased. Matches cover whole words, and edit distance is measured in characters. Null texts
    are treated as empty, and empty input returns an empty DataFrame. The following columns are added,
    replacing any existing columns with the same names:

    - ``n_words``: the word count.
    - ``notices``: the label, phrase, edit count, zero-based first word index and half-open character
      span of each match, in text order. When fuzzy matches of a notice overlap, the one with the
      fewest edits is kept, with ties going to the earliest.
    - ``labels``: the sorted distinct labels of the matches.
    - ``score``: ``1 - edits / len(phrase)`` for the best match; 0 if there are no matches.
    """
    return with_struct_fields(
        docs, map_texts(NoticeScanner(notices).scan, _RESULT_SCHEMA, text)
    )
