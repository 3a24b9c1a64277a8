"""Mix sources to target weights using balanced sampling.

Each document in a source has an expected copy count of target / source size. The integer part is always
taken, and the fractional part is an inclusion probability sampled with the cube method (Deville and Tillé,
Biometrika 2004). The flight phase runs a random walk in the null space of two constraints, the source's
word count and document count, until at most two probabilities are fractional. Only the landing phase,
which rounds those, can deviate from the target.

The flight phase runs on blocks of bounded size, and unresolved units are merged for the next round. This
spreads a skewed source across all tasks while still applying the landing phase only once per source.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import random
from collections import deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flowloom.operators.scaling import LookupTable
from flowloom.sources.tables import materialize, materialize_with_metric

BLOCK_UNITS = 8192
NUM_CONSTRAINTS = 2

# Maximum number of copies of a row generated in a single chunk.
PIECE_COPIES = 2**14

# Small sources can exceed this relative error. Resample them up to the round limit and keep the best result.
LANDING_TOLERANCE = 0.005
MAX_FLIGHT_ROUNDS = 32

_WORD = r"[^\x20\x09-\x0D]+"
_EPSILON = 1e-9


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    ordered = (
        docs.select(col(source).alias("source"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    # The id's low 33 bits are the row index within a partition, so numbering needs no single-partition sort.
    position_cols = {
        "part": spark_partition_id(),
        "row": monotonically_increasing_id() % 2**33,
    }
    indexed = materialize(ordered.withColumns(position_cols))
    sizes = dict(indexed.groupBy("part").count().collect())
    offsets = itertools.accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    index = (lit(list(offsets))[col("part")] + col("row")) % len(cycle)
    return indexed.select(
        "source",
        lit([float(weight) for weight in cycle])[index.cast("int")].alias("weight"),
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_repeats)
    words_per_weight, prev_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total, num_capped, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (total * budget_share - capped_words) / uncapped_weight
        )
        prev_capped = num_capped


def run_flight_phase(
    sizes: Sequence[int], probs: Sequence[float], rng: random.Random
) -> list[float]:
    """Run the flight phase on units sorted by ascending size, leaving at most two fractional probabilities.

    Each step moves three probabilities in the direction that preserves both their sum and their
    size-weighted sum, until one reaches 0 or 1. The sign of the step is randomized to preserve every
    expectation. Steps use the two largest unresolved units and the smallest, so large documents are
    resolved early and only small ones remain for the landing phase.
    """
    probs = [prob if _is_fractional(prob) else float(round(prob)) for prob in probs]
    pending = deque(unit for unit, prob in enumerate(probs) if _is_fractional(prob))
    while len(pending) > NUM_CONSTRAINTS:
        selected = large, middle, small = (
            pending.pop(),
            pending.pop(),
            pending.popleft(),
        )
        direction = (
            sizes[middle] - sizes[small],
            sizes[small] - sizes[large],
            sizes[large] - sizes[middle],
        )
        active = [
            (unit, coeff)
            for unit, coeff in zip(
                selected, direction if any(direction) else (1, -1, 0)
            )
            if coeff
        ]
        max_forward = min(((coeff > 0) - probs[unit]) / coeff for unit, coeff in active)
        max_backward = min(
            (probs[unit] - (coeff < 0)) / coeff for unit, coeff in active
        )
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, coeff in active:
            probs[unit] += step * coeff
        for unit in selected:
            if _is_fractional(probs[unit]):
                bisect.insort(pending, unit)
            else:
                probs[unit] = float(round(probs[unit]))
    return probs


def run_landing_phase(
    sizes: Sequence[int], probs: Sequence[float]
) -> tuple[float, list[float]]:
    """Round probabilities to minimize word count error, then document count error. Return (word error, outcomes)."""
    fractional_units = [unit for unit, prob in enumerate(probs) if _is_fractional(prob)]

    def compute_errors(outcomes: Sequence[float]) -> tuple[float, float]:
        deltas = [
            (outcome - probs[unit], sizes[unit])
            for unit, outcome in zip(fractional_units, outcomes)
        ]
        return abs(sum(delta * size for delta, size in deltas)), abs(
            sum(delta for delta, _ in deltas)
        )

    best = min(
        itertools.product((1.0, 0.0), repeat=len(fractional_units)), key=compute_errors
    )
    rounded = dict(zip(fractional_units, best))
    return compute_errors(best)[0], [
        rounded.get(unit, prob) for unit, prob in enumerate(probs)
    ]


def _is_fractional(chance: float) -> bool:
    return _EPSILON < chance < 1 - _EPSILON


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on one block, followed by the landing phase if it is the source's only block."""
    block = block.sort_by([("size", "ascending"), ("draw", "ascending")])
    sizes = block["size"].to_pylist()
    probs = block["chance"].to_pylist()
    first = block.slice(0, 1).to_pylist()[0]
    rng = random.Random(f"{first['draw']} {first['blocks']}")
    outcomes = run_flight_phase(sizes, probs, rng)
    if first["blocks"] == 1:
        attempts = [run_landing_phase(sizes, outcomes)]
        while (
            attempts[-1][0] > LANDING_TOLERANCE * first["target"]
            and len(attempts) < MAX_FLIGHT_ROUNDS
        ):
            attempts.append(
                run_landing_phase(sizes, run_flight_phase(sizes, probs, rng))
            )
        outcomes = min(attempts, key=lambda attempt: attempt[0])[1]
    return block.set_column(
        block.schema.get_field_index("chance"),
        "chance",
        pa.array(outcomes, pa.float64()),
    )


def _sampling_unit_columns(
    doc_id: str, text: str, source: str, seed: int
) -> list[Column]:
    """Return the key columns of a sampling unit. Wrapping values in structs makes joins null-safe."""
    return [
        xxhash64(lit(seed), doc_id, coalesce(text, lit("")), isnull(text)).alias(
            "draw"
        ),
        struct(col(doc_id).alias("doc_id")).alias("document"),
        struct(col(source).alias("source")).alias("stratum"),
    ]


def _sample_units(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    unit: Sequence[Column],
    text: str,
) -> DataFrame:
    """Return one row per distinct document, with its input row count (``rows``) and total sampled ``copies``."""
    size = coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("long").alias("size")
    units = materialize(docs.groupBy(*unit, size).agg(count("*").alias("rows")))
    totals = units.groupBy("stratum").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / BLOCK_UNITS).alias("blocks"),
    )
    source_weights = weights.groupBy(struct("source").alias("stratum")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "stratum", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    targets = LookupTable.of(
        _with_targets(sources, budget_share, max_repeats).drop("weight")
    )

    expected = col("rows") * coalesce(try_divide("target", "source_size"), lit(0.0))
    pending = targets.join_to(units, ["stratum"]).withColumns(
        {"copies": floor(expected), "chance": expected % 1}
    )
    is_resolved = col("chance").isin(0, 1)
    resolved = []
    all_resolved = False
    while not all_resolved:
        blocks = pending.withColumn("block", pmod("draw", "blocks"))
        sampled = blocks.groupBy("stratum", "block").applyInArrow(
            _sample_block, blocks.schema
        )
        result, num_unresolved = materialize_with_metric(
            sampled, count_if(~is_resolved)
        )
        resolved.append(result.filter(is_resolved))
        pending = result.filter(~is_resolved).withColumn(
            "blocks", ceil(col("blocks") * NUM_CONSTRAINTS / BLOCK_UNITS)
        )
        all_resolved = not num_unresolved
    return functools.reduce(DataFrame.unionByName, resolved).withColumn(
        "copies", expr("copies + bigint(chance)")
    )


def _replicate_rows(rows: DataFrame, max_copies: int | None) -> DataFrame:
    """Replicate each row ``copy_no`` times (1 to ``max_copies``), replacing that column with a 1-based copy index.

    A heavily duplicated row is a single sampling unit, so its copies are repartitioned in chunks to avoid skew.
    """
    starts = sequence(lit(1), "copy_no", lit(PIECE_COPIES))
    bounds = transform(
        starts, lambda start: array(start, least(start + PIECE_COPIES - 1, "copy_no"))
    )
    chunks = rows.withColumn("copy_no", explode(bounds))
    if (max_copies or 0) > PIECE_COPIES:
        chunks = chunks.repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    return chunks.withColumn(
        "copy_no", expr("explode(sequence(array_min(copy_no), array_max(copy_no)))")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return one row (doc_id, source, size, source_size, target, copies, taken) per input row.

    Sizes count words delimited by ASCII whitespace; null text has size 0. A ``budget_share`` fraction of
    all words is allocated by ``weights`` (source, weight). Null is treated as a regular source, and sources
    without a positive weight are not sampled. Targets are capped at ``max_repeats`` times the source size,
    and each row at ``max_repeats`` copies. Documents are sampled whole, so ``taken`` is ``copies`` times
    ``size``. Duplicate rows each count and split their copies evenly. No other columns are read.

    The result depends only on the rows and ``seed``, not on row order or partitioning; a document hash
    breaks ties in size. Texts are not truncated, and empty input returns no rows.
    """
    units = _sample_units(
        docs,
        weights,
        budget_share,
        max_repeats,
        _sampling_unit_columns(doc_id, text, source, seed),
        text,
    )
    rows = _replicate_rows(
        units.withColumn("copy_no", col("rows")), units.select(F.max("rows")).first()[0]
    )
    allocated = rows.withColumn("copies", expr("(copies + copy_no - 1) DIV rows"))
    plan = allocated.select(
        "document.*", "stratum.*", "size", "source_size", "target", "copies"
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the mix described by :func:`plan_mix`: one row per sampled copy, with sources interleaved.

    ``copy_no`` numbers a document's copies from 1, replacing any existing column of that name. Rows with
    the same id, text and source are treated as interchangeable.
    """
    unit_cols = _sampling_unit_columns(doc_id, text, source, seed)
    join_keys = ["draw", "document", "stratum"]
    sampled = _sample_units(
        docs, weights, budget_share, max_repeats, unit_cols, text
    ).filter("copies > 0")
    distinct = docs.select(*unit_cols, struct("*").alias("row")).dropDuplicates(
        join_keys
    )
    counted = distinct.join(sampled, join_keys).select(
        col("row").withField("copy_no", col("copies")).alias("row")
    )
    return _replicate_rows(
        counted.select("row.*"), sampled.select(F.max("copies")).first()[0]
    )
