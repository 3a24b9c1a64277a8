"""Test that models round-trip exactly through save and load. Model parameters are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from flowloom.llm.language import LanguageModel
from flowloom.llm.model_store import load_model, save_model
from flowloom.llm.quality import QualityModel
from flowloom.llm.toxicity import STARTER_LEXICON, Lexicon

RANDOM_WEIGHTS = np.random.default_rng(0).normal(size=(64, 2)).astype(np.float32)
MODELS = [
    LanguageModel(["de", "zh-漢"], RANDOM_WEIGHTS[:, 0], RANDOM_WEIGHTS, 1 / 3),
    LanguageModel([], RANDOM_WEIGHTS[:, 0], RANDOM_WEIGHTS[:, :0], 1.0),
    QualityModel(RANDOM_WEIGHTS[:, 0], RANDOM_WEIGHTS[:, 1], -0.1),
    STARTER_LEXICON,
]


@pytest.mark.parametrize("model", MODELS)
def test_round_trip(spark, tmp_path, model):
    save_model(spark, model, f"{tmp_path}/model[1]")
    np.testing.assert_equal(
        vars(load_model(spark, type(model), f"{tmp_path}/model[1]")), vars(model)
    )


def test_rejects_existing_path_and_mismatched_model_type(spark, tmp_path):
    model_path = f"{tmp_path}/model"
    save_model(spark, STARTER_LEXICON, model_path)
    with pytest.raises(AnalysisException):
        save_model(spark, Lexicon({}), model_path)
    with pytest.raises(ValueError, match="holds no QualityModel"):
        load_model(spark, QualityModel, model_path)
    assert list(load_model(spark, Lexicon, model_path).weights) == list(
        STARTER_LEXICON.weights
    )
