"""Detect and remove benchmark contamination in training texts.

Each task splits its texts into shards and builds a word-level FM-index for each shard. Every
benchmark window (word n-gram) is located by backward search, and the matched words are merged into
removal spans. The corpus is never shuffled, and task memory scales with the shard size and the
longest text.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from flowloom.llm.fm_index import FmIndex, expand_ranges
from flowloom.llm.texts import (
    WORD_BYTES,
    map_batches,
    encode_utf8,
    with_struct_fields,
    find_word_spans,
)
from flowloom.sources.tables import materialize

# Building an index uses about 30x the shard size in memory. However, every shard is searched for the
# whole benchmark block, so the shard size scales with the block, up to MAX_SHARD_GROWTH times this size.
SHARD_BYTES = 2**19
SHARD_WORDS = 2**17
MAX_SHARD_GROWTH = 8

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"


class TokenizedTexts:
    """Texts encoded as one sequence of token IDs. Each text ends with a separator that matches no word."""

    def __init__(self, texts: Sequence[bytes]):
        terminated = pa.array(
            [(text.translate(WORD_BYTES) + b" .").lstrip() for text in texts],
            pa.large_binary(),
        )
        token_lists = pc.ascii_split_whitespace(terminated.view(pa.large_string()))
        encoded = token_lists.flatten().view(pa.large_binary()).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = encoded.indices.to_numpy()
        offsets = token_lists.offsets.to_numpy()
        self.starts = offsets[:-1]
        self.counts = np.diff(offsets) - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


class BenchmarkBlock:
    """A block of tokenized benchmark items with precomputed window offsets for searching shards."""

    def __init__(self, item_ids: Sequence[str], texts: Sequence[bytes], window: int):
        self.item_ids = item_ids
        self.words = TokenizedTexts(texts)
        self.window = window
        growth = min(
            1 + MAX_SHARD_GROWTH * len(self.words.symbols) // SHARD_WORDS,
            MAX_SHARD_GROWTH,
        )
        self.shard_bytes = growth * SHARD_BYTES
        self.shard_words = growth * SHARD_WORDS
        lengths = np.minimum(self.words.counts, window)
        self.window_starts = {
            int(length): expand_ranges(
                self.words.starts,
                (self.words.counts - length + 1) * (lengths == length),
            )
            for length in np.unique(lengths[lengths > 0])
        }

    def find_in(self, shard: TokenizedTexts) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Return a mask of the shard words covered by a window match, and the matched item IDs per text."""
        query_ids = (
            pc.index_in(self.words.vocabulary, shard.vocabulary)
            .fill_null(-1)
            .to_numpy()[self.words.symbols]
        )
        is_hit = np.zeros(len(shard.symbols), bool)
        items_by_text = defaultdict(set)
        # A text too long for one index is split across several, overlapping by window - 1 words.
        for offset in range(0, len(shard.symbols), self.shard_words):
            index = FmIndex(
                shard.symbols[offset : offset + self.shard_words + self.window - 1]
            )
            for length, starts in self.window_starts.items():
                matched_starts, first_rows, end_rows = index.search(
                    query_ids, starts, length
                )
                # Identical windows map to the same rows, so deduplicate to locate each shared phrase only once.
                phrase_rows, first_indices, phrase_ids = np.unique(
                    first_rows, return_index=True, return_inverse=True
                )
                counts = end_rows[first_indices] - phrase_rows
                positions = offset + index.locate(expand_ranges(phrase_rows, counts))
                for word_offset in range(length):
                    is_hit[positions + word_offset] = True

                items_by_phrase = defaultdict(set)
                for phrase_id, item_idx in zip(
                    phrase_ids.tolist(), self.words.text_at(matched_starts).tolist()
                ):
                    items_by_phrase[phrase_id].add(self.item_ids[item_idx])
                hit_keys = np.repeat(np.arange(len(phrase_rows)), counts) * len(
                    shard.starts
                ) + shard.text_at(positions)
                for phrase_id, text_idx in zip(
                    *np.divmod(np.unique(hit_keys), len(shard.starts))
                ):
                    items_by_text[text_idx] |= items_by_phrase[phrase_id]
        return is_hit, items_by_text


def _search_batch(
    block: BenchmarkBlock, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> list[tuple]:
    """Return the match results for each text, merged with the item IDs and spans from earlier blocks."""
    shard_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        // block.shard_bytes
    )
    _, starts, sizes = np.unique(shard_ids, return_index=True, return_counts=True)
    shards = (
        [column.slice(*rows).to_pylist() for column in (texts, item_ids, spans)]
        for rows in zip(starts, sizes)
    )
    return [result for shard in shards for result in _search_shard(block, *shard)]


def _search_shard(
    block: BenchmarkBlock,
    texts: list[bytes],
    prior_item_ids: list[list[str]],
    prior_spans: list[list[dict]],
) -> Iterator[tuple]:
    shard = TokenizedTexts(texts)
    is_hit, items_by_text = block.find_in(shard)
    for text_idx, (start, count) in enumerate(
        zip(shard.starts.tolist(), shard.counts.tolist())
    ):
        if text_idx not in items_by_text and not prior_item_ids[text_idx]:
            yield count, 0, [], [], None
            continue
        hits = is_hit[start : start + count]
        for span in prior_spans[text_idx]:
            hits[span["first_word"] : span["end_word"]] = True
        item_ids = sorted(items_by_text[text_idx].union(prior_item_ids[text_idx]))
        yield count, int(hits.sum()), item_ids, *_cut(
            texts[text_idx].decode(errors="replace"), hits
        )


def _cut(text: str, hits: np.ndarray) -> tuple[list[tuple], str]:
    """Return the spans of consecutive matched words, and the text with each span replaced by a newline."""
    first_words, end_words = (
        np.flatnonzero(np.diff(hits, prepend=False, append=False)).reshape(-1, 2).T
    )
    word_spans = find_word_spans(text)
    starts = word_spans[first_words, 0].tolist()
    ends = word_spans[end_words - 1, 1].tolist()
    clean_segments = (
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return list(zip(first_words.tolist(), end_words.tolist(), starts, ends)), "\n".join(
        clean_segments
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    text: str = "text",
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Annotate every row, including duplicates, with its full text's overlap with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; a null text
    has no words. A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    The following columns are added, replacing any existing columns with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a window match.
    - ``item_ids``: the matched item IDs as sorted distinct strings; a null ID becomes an empty string.
    - ``spans``: half-open word and character ranges, with overlapping and adjacent matches merged.
    - ``clean_text``: the text with each span replaced by a newline; null if there are no spans.
    - ``contaminated``: true if there is a match and at least one in ``words_per_hit`` words is matched.

    The benchmark size is computed first, and it is sent to tasks in blocks of up to roughly
    ``block_bytes``. Each additional block costs another pass over the corpus but does not affect the
    results. An empty benchmark matches nothing, and an empty corpus returns an empty DataFrame.
    """
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        encode_utf8("text").alias("text"),
    ).distinct()
    n_blocks = math.ceil(
        (items_df.select(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 1)
        / block_bytes
    )
    docs = docs.withColumns(
        {"item_ids": array().cast("array<string>"), "spans": array().cast(_SPANS_TYPE)}
    )
    for block_idx in range(n_blocks):
        block_table = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()
        block = BenchmarkBlock(
            block_table["item_id"].to_pylist(), block_table["text"].to_pylist(), window
        )
        search_fn = functools.partial(_search_batch, block)
        result_col = map_batches(
            search_fn, _RESULT_SCHEMA, encode_utf8(text), col("item_ids"), col("spans")
        )
        docs = with_struct_fields(materialize(docs) if block_idx else docs, result_col)
    return docs.withColumn(
        "contaminated",
        (col("n_hit") > 0) & (col("n_hit") * words_per_hit >= col("n_words")),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Drop contaminated rows and remove benchmark passages from the remaining texts.

    ``length`` names a character count column to recompute for the modified texts.
    Everything else is preserved, including null texts, duplicate rows and other columns.
    """
    packed_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    filtered_df = find_contamination(
        packed_df, benchmark, window, words_per_hit
    ).filter("NOT contaminated")
    cleaned = col("row").withField(f"`{text}`", col("clean_text"))
    if length:
        cleaned = cleaned.withField(
            f"`{length}`", F.length("clean_text").cast(docs.schema[length].dataType)
        )
    return filtered_df.select(
        when(col("n_hit") > 0, cleaned).otherwise(col("row")).alias("row")
    ).select("row.*")
