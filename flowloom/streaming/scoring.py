"""Online anomaly scoring with a per-host memory that adapts to the host's normal traffic."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from flowloom.functions.flows import FEATURE_COUNT, feature_vector
from flowloom.operators.anomaly.model import AdaptiveMemory, Model
from flowloom.operators.anomaly.scoring import ModelSet
from flowloom.sources.sinks import BatchId, append_once
from flowloom.sources.tables import materialize
from flowloom.streaming.runner import Pace, run_batches, read_table_stream
from flowloom.streaming.state import KeyedState

ABSORB_THRESHOLD = 3.0
SCORED_FLOW_SCHEMA = (
    "flow_id bigint, sid string, model_name string, score double, absorbed boolean"
)
MEMORY_SCHEMA = "sid string, saddr string, own_entries binary"

# Limits the number of host memories in a single Arrow output batch.
SCORING_CHUNK_ROWS = 2048

# Each row is either a scored flow or a host memory.
_RESULT_SCHEMA = pa.schema(
    {
        "flow_id": pa.int64(),
        "sid": pa.string(),
        "model_name": pa.string(),
        "score": pa.float64(),
        "absorbed": pa.bool_(),
        "saddr": pa.string(),
        "own_entries": pa.binary(),
    }
)


def start_scoring(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    models: DataFrame,
    absorb_below: float = ABSORB_THRESHOLD,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that scores new flows under ``source`` and appends the scores to ``output``.

    Each score depends on the host's earlier flows, so a single task processes all of a host's flows
    in a micro-batch, in order. Use :meth:`ModelSet.score` when a fixed memory is sufficient.
    """
    model_set = ModelSet(models)
    memory_state = KeyedState(
        spark, f"{checkpoint}/memories", MEMORY_SCHEMA, ["sid", "saddr"]
    )

    def score_batch(flows: DataFrame, batch_id: BatchId) -> None:
        if not memory_state.includes(batch_id):
            previous_memories = memory_state.fetch(
                model_set.with_names(flows).where("has_model")
            )
            scores, updated_memories = score_adaptively(
                flows, model_set, previous_memories, absorb_below
            )
            append_once(scores, output, batch_id)
            memory_state.update(previous_memories, updated_memories, batch_id)

    return run_batches(
        read_table_stream(spark, source, "flows"), checkpoint, pace, score_batch
    )


def score_adaptively(
    flows: DataFrame,
    models: ModelSet,
    memories: DataFrame,
    absorb_below: float = ABSORB_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Score flows in time order against one memory per sensor and source address; return scores and updated memories.

    Each memory is initialized from the sensor's model. A flow scoring below ``absorb_below`` replaces the
    oldest entry; outliers are not added. ``MEMORY_SCHEMA`` rows store only the host-specific entries.

    Spark sorts each model before its hosts, and each host's memory before its flows, so the Python worker
    holds only one model, one host memory and one batch of rows at a time.
    """
    flows_with_model_name = models.with_names(flows)
    num_partitions = flows.sparkSession.sparkContext.defaultParallelism * 4
    features = flows_with_model_name.where("has_model").select(
        "sid",
        "saddr",
        "flow_id",
        "model_name",
        "stime",
        feature_vector().alias("numbers"),
    )
    # Use empty arrays for missing values: Spark's Arrow writer is very slow on consecutive null arrays.
    host_rows = features.unionByName(
        memories.withColumn("numbers", array()), allowMissingColumns=True
    )
    bucketed = host_rows.withColumn(
        "task", pmod(xxhash64("sid", "saddr"), lit(num_partitions)).cast("int")
    )
    replicas = models.packed.join(bucketed.select("sid", "task").distinct(), "sid")
    rows = bucketed.unionByName(
        replicas.selectExpr("sid", "task", "packed_model AS numbers"),
        allowMissingColumns=True,
    )
    sorted_rows = rows.repartitionById(num_partitions, "task").sortWithinPartitions(
        "sid", "saddr", "stime", "flow_id"
    )
    score_fn = functools.partial(_score_partition, absorb_below=absorb_below)
    results = materialize(
        sorted_rows.drop("task", "stime").mapInArrow(
            score_fn, from_arrow_schema(_RESULT_SCHEMA)
        )
    )
    unscored = flows_with_model_name.where("NOT has_model").withColumns(
        {"score": lit(0.0), "absorbed": lit(False)}
    )
    scored = results.where("own_entries IS NULL").drop("saddr", "own_entries")
    scores = scored.union(unscored.select(scored.columns))
    return scores, results.where("own_entries IS NOT NULL").select(*memories.columns)


def _score_partition(
    batches: Iterator[pa.RecordBatch], absorb_below: float
) -> Iterator[pa.RecordBatch]:
    """Process sorted models, memories and flows, yielding a row per flow and per memory with host-specific entries."""
    scorer = _HostScorer(absorb_below)
    for batch in batches:
        for offset in range(0, len(batch), SCORING_CHUNK_ROWS):
            yield scorer.score(batch.slice(offset, SCORING_CHUNK_ROWS))
            yield scorer.take_memories()
    scorer.leave_host()
    yield scorer.take_memories()


class _HostScorer:
    def __init__(self, absorb_below: float):
        self._absorb_below = absorb_below
        self._model = self._host = self._memory = None
        self._left: list[dict] = []

    def score(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Score the flows in the next chunk of sorted rows."""
        is_model = np.logical_and(
            rows["model_name"].is_null(), rows["own_entries"].is_null()
        )
        boundaries = [-1, *np.flatnonzero(is_model).tolist(), len(rows)]
        scores = []
        for model_index, end in zip(boundaries, boundaries[1:]):
            if model_index >= 0:
                self._model = Model.unpack(rows["numbers"][model_index].values)
            if end > model_index + 1:
                scores += self._score_hosts(rows[model_index + 1 : end])
        flows = rows.select(["flow_id", "sid", "model_name"]).filter(
            rows["model_name"].is_valid()
        )
        nulls = [None] * len(scores)
        return pa.record_batch(
            [*flows.columns, scores, np.less(scores, self._absorb_below), nulls, nulls],
            _RESULT_SCHEMA,
        )

    def _score_hosts(self, rows: pa.RecordBatch) -> Iterator[float]:
        sid = rows["sid"][0].as_py()
        features = (
            rows["numbers"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, FEATURE_COUNT)
        )
        encodings = iter(self._model.encode(features).copy())
        host_columns = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("saddr", "own_entries")
        )
        for saddr, own_entries in zip(*host_columns):
            if (sid, saddr) != self._host:
                self.leave_host()
                self._host, self._memory = (sid, saddr), AdaptiveMemory(
                    self._model, own_entries or b""
                )
            if own_entries is None:
                yield self._memory.score(next(encodings), self._absorb_below)

    def leave_host(self) -> None:
        if self._memory and (own_entries := self._memory.own_entries()):
            self._left.append(
                {
                    "sid": self._host[0],
                    "saddr": self._host[1],
                    "own_entries": own_entries,
                }
            )

    def take_memories(self) -> pa.RecordBatch:
        """Return and clear the buffered memories of hosts completed since the last call."""
        completed_memories, self._left = self._left, []
        return pa.RecordBatch.from_pylist(completed_memories, _RESULT_SCHEMA)
