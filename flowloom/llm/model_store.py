"""Save and load trained text models, so later crawls are filtered with the same model that was reviewed.

A model is stored as a single-row Parquet table containing its class name, its settings as JSON, and its
arrays in NumPy's compressed format. Pickle is not used, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from flowloom.llm.language import LanguageModel
from flowloom.llm.quality import QualityModel
from flowloom.llm.toxicity import Lexicon
from flowloom.sources.storage import escape_glob

TextModel = LanguageModel | Lexicon | QualityModel


def save_model(spark: SparkSession, model: TextModel, folder: str) -> None:
    """Write a model to a new folder. Fails if the folder already exists."""
    arrays = {
        name: value
        for name, value in vars(model).items()
        if isinstance(value, np.ndarray)
    }
    settings = {
        name: value for name, value in vars(model).items() if name not in arrays
    }
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    row = {
        "kind": type(model).__name__,
        "settings": json.dumps(settings),
        "arrays": buffer.getvalue(),
    }
    spark.createDataFrame(pa.Table.from_pylist([row])).coalesce(1).write.parquet(folder)


def load_model[Model: TextModel](
    spark: SparkSession, model_cls: type[Model], folder: str
) -> Model:
    """Load a model written by :func:`save_model`. Raises ``ValueError`` if the folder has no ``model_cls`` model."""
    row = spark.read.parquet(escape_glob(folder)).first()
    if row is None or row.asDict().get("kind") != model_cls.__name__:
        raise ValueError(f"{folder} holds no {model_cls.__name__}")
    return model_cls(
        **json.loads(row.settings),
        **np.load(io.BytesIO(row.arrays), allow_pickle=False),
    )
