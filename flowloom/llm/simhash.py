"""Near-duplicate detection using SimHash fingerprints, a Hamming distance threshold and connected components."""

from __future__ import annotations

import itertools

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from flowloom.llm.popcount_grid import build_spanning_edges
from flowloom.llm.texts import map_texts, iter_word_blocks
from flowloom.operators.components import find_connected_components
from flowloom.operators.scaling import LookupTable, top_k_per_group
from flowloom.sources.tables import materialize

HASH_SEED = 42


def compute_simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text with fewer than ``shingle_words``
    words is treated as a single shingle. Returns 0 if the text is null or has no words.
    """
    return map_texts(lambda data: _simhash_bytes(data, shingle_words), "long", text)


def _simhash_bytes(data: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in iter_word_blocks(data.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), HASH_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _materialize_fingerprints(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int
) -> DataFrame:
    return materialize(
        docs.select(doc_id, compute_simhash(text, shingle_words)).toDF(
            "doc_id", "fingerprint"
        )
    )


def _build_group_lookup(fingerprints: DataFrame, max_distance: int) -> LookupTable:
    """Map each fingerprint in a multi-row group to the group's minimum fingerprint (root) and minimum ID.

    Fingerprints are deduplicated first, so a text with millions of duplicates is a single graph node.
    """
    by_fingerprint = fingerprints.groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("first_id"), count("*").alias("rows"))
    )
    components = find_connected_components(
        build_spanning_edges(nodes.select("fingerprint"), max_distance)
    )
    roots = components.selectExpr(
        "explode(array(high, low)) AS fingerprint", "low AS root"
    ).distinct()
    members = materialize(
        nodes.join(roots, "fingerprint", "left")
        .filter("rows > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS root")
    )
    component_ids = LookupTable.of(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return LookupTable.of(component_ids.join_to(members, ["root"]).drop("first_id"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each input row, reading only the ID and text columns.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is
    the minimum ID in the connected component. Null and empty texts share fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. Null IDs are ignored when choosing
    ``component_id``, so it is null only if all IDs in the group are null. Texts are never truncated,
    and empty input returns no rows.
    """
    fingerprints = _materialize_fingerprints(docs, doc_id, text, shingle_words)
    grouped = _build_group_lookup(fingerprints, max_distance).join_to(
        fingerprints, ["fingerprint"], "left"
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ID, unchanged, in each group from :func:`find_near_duplicate_groups`.

    Null IDs sort last. Ties are broken by text in code point order, and exactly one row per group is kept.
    """
    fingerprints = _materialize_fingerprints(docs, doc_id, text, shingle_words)
    groups = _build_group_lookup(fingerprints, max_distance)
    is_canonical = expr("root IS NULL OR doc_id <=> component_id")
    join_key = struct("doc_id").alias("key")
    by_id = groups.join_to(fingerprints, ["fingerprint"], "left").groupBy(join_key)
    id_stats = by_id.agg(count("*").alias("rows"), F.max(is_canonical).alias("leads"))
    flagged_ids = LookupTable.of(id_stats.filter("rows > 1 OR NOT leads"))

    packed = docs.select(struct("*").alias("row"), col(doc_id).alias("doc_id")).select(
        "*", join_key
    )
    canonical_docs = flagged_ids.join_to(packed, ["key"], "left_anti").select("row.*")
    shared_ids = LookupTable(flagged_ids.rows.filter("leads"), flagged_ids.size)
    if shared_ids.rows.isEmpty():
        return canonical_docs

    # A non-unique ID cannot identify the canonical row, so recompute the fingerprints of these rows.
    ambiguous = shared_ids.join_to(packed, ["key"], "left_semi")
    fingerprinted = ambiguous.withColumn(
        "fingerprint", compute_simhash(col("row")[text], shingle_words)
    )
    candidates = groups.join_to(fingerprinted, ["fingerprint"], "left").filter(
        is_canonical
    )
    with_root = candidates.withColumn("root", coalesce("root", "fingerprint"))
    return canonical_docs.union(
        top_k_per_group(with_root, ["root"], [col("row")[text]], 1).select("row.*")
    )
