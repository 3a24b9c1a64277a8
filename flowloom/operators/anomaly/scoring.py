"""Loading stored models and scoring flows with them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    isnotnull,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from flowloom.functions.flows import FEATURE_COUNT, feature_vector
from flowloom.operators.anomaly.model import (
    ENCODING_WIDTH,
    NUM_NEIGHBORS,
    PACKED_MODEL,
    Model,
    split_by_sensor,
)
from flowloom.operators.scaling import LookupTable, evaluate_once, estimate_row_bytes

FLOWS_PER_SHARD = 50_000

_VALID_MODEL_CONDITION = f"""
    sid IS NOT NULL AND model_name IS NOT NULL
    AND size(means) = {FEATURE_COUNT} AND size(stds) = {FEATURE_COUNT} AND size(bias) = {ENCODING_WIDTH}
    AND size(weights) = {ENCODING_WIDTH} AND forall(weights, row -> size(row) = {FEATURE_COUNT})
    AND size(memory_rows) >= {NUM_NEIGHBORS} AND forall(memory_rows, row -> size(row) = {ENCODING_WIDTH})
    AND forall({PACKED_MODEL}, number -> abs(number) < double('inf'))"""


class ModelSet:
    """Validated models for all sensors, reusable across scoring batches.

    Models within the broadcast limit are broadcast to every executor, which avoids shuffling flows.
    Otherwise, each sensor's flows are split into bounded shards, each cogrouped with a copy of its model.
    """

    def __init__(self, models: DataFrame):
        model_stats = models.groupBy("sid").agg(
            F.sum(estimate_row_bytes(models)).alias("size"),
            expr(f"count(*) = 1 AND every(({_VALID_MODEL_CONDITION}) IS TRUE)").alias(
                "usable"
            ),
        )
        summary = model_stats.selectExpr(
            "coalesce(sum(size), 0)", "min(IF(usable, NULL, coalesce(sid, 'null')))"
        )
        total_bytes, invalid_sid = summary.first()
        if invalid_sid is not None:
            raise ValueError(
                f"sensor {invalid_sid!r} needs exactly one model, of the right shape and with finite numbers"
            )
        self.packed = models.selectExpr(
            "sid", "model_name", f"{PACKED_MODEL} AS packed_model"
        )
        self._names = LookupTable(self.packed.drop("packed_model"), total_bytes)
        self._shared = None
        if self._names.is_small:
            models_by_sid = {
                row.sid: np.array(row.packed_model) for row in self.packed.collect()
            }
            self._shared = models.sparkSession.sparkContext.broadcast(models_by_sid)

    def with_names(self, flows: DataFrame) -> DataFrame:
        """Add ``has_model`` and ``model_name``; the name is empty for sensors without a model."""
        joined = self._names.join_to(flows.drop("model_name", "score"), ["sid"], "left")
        return joined.withColumn("has_model", isnotnull("model_name")).fillna(
            "", ["model_name"]
        )

    def score(self, flows: DataFrame, modelled_only: bool = False) -> DataFrame:
        """Add ``model_name`` and ``score``. Flows without a model score 0, or are dropped if ``modelled_only``."""
        scored_flows = (
            self._score_in_place(flows)
            if self._shared
            else self._score_in_shares(flows)
        )
        return (
            scored_flows.where("has_model") if modelled_only else scored_flows
        ).drop("has_model")

    def _score_in_place(self, flows: DataFrame) -> DataFrame:
        broadcast_models = self._shared

        def score_batch(sids: pa.Array, features: pa.Array) -> pa.Array:
            scores = np.zeros(len(sids))
            for sid, row_indices, matrix in split_by_sensor(sids, features):
                if sid in broadcast_models.value:
                    scores[row_indices] = Model.unpack(
                        broadcast_models.value[sid]
                    ).score(matrix)
            return pa.array(scores)

        score = arrow_udf(score_batch, DoubleType())("sid", feature_vector())
        scored_flows = self.with_names(flows).withColumn("computed_score", score)
        return evaluate_once(scored_flows, score=col("computed_score")).drop(
            "computed_score"
        )

    def _score_in_shares(self, flows: DataFrame) -> DataFrame:
        unscored = flows.drop("model_name", "score")
        result_schema = f"flow {unscored.schema.simpleString()}, model_name string, has_model boolean, score double"
        # Input timestamps carry the session time zone, but output timestamps must be tagged as UTC.
        arrow_schema = to_arrow_schema(StructType.fromDDL(result_schema))

        def score_shard(rows: pa.Table, models: pa.Table) -> pa.Table:
            name, scores = "", np.zeros(len(rows))
            if len(models) and len(rows):
                features = (
                    rows["features"]
                    .combine_chunks()
                    .flatten()
                    .to_numpy()
                    .reshape(-1, FEATURE_COUNT)
                )
                name = models["model_name"][0].as_py()
                model = Model.unpack(models["packed_model"][0].values)
                scores = model.score(features)
            constants = {
                "model_name": pa.repeat(name, len(rows)),
                "has_model": pa.repeat(len(models) > 0, len(rows)),
            }
            return pa.table({"flow": rows["flow"], **constants, "score": scores}).cast(
                arrow_schema
            )

        shard_counts = LookupTable.of(
            unscored.groupBy("sid").agg(
                ceil(count("*") / FLOWS_PER_SHARD).alias("shares")
            )
        )
        rows = unscored.select(
            "sid", struct("*").alias("flow"), feature_vector().alias("features")
        )
        sharded_flows = shard_counts.join_to(rows, ["sid"]).withColumn(
            "share", pmod(xxhash64("flow"), "shares")
        )
        replicated_models = self.packed.join(shard_counts.rows, "sid").withColumn(
            "share", expr("explode(sequence(0L, shares - 1))")
        )
        cogrouped = (
            sharded_flows.drop("shares")
            .groupBy("sid", "share")
            .cogroup(replicated_models.drop("shares").groupBy("sid", "share"))
        )
        return cogrouped.applyInArrow(score_shard, result_schema).select(
            "flow.*", "model_name", "has_model", "score"
        )
