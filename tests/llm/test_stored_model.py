from __future__ import annotations

import numpy as np
import pytest

from gridloom.llm.convnet import chunks_of, fit
from gridloom.llm.quality import load_quality_model, save_quality_model


def test_saved_model_preserves_scores_and_is_not_overwritten(spark, tmp_path):
    texts = [b"BUY!! NOW!! " * 20, b"The tank was full by morning.", b""]
    model = fit(list(map(chunks_of, texts)), [0, 1, 0], steps=20, seed=0)
    model_dir = str(tmp_path / "model")
    save_quality_model(spark, model, model_dir)
    with pytest.raises(FileExistsError):
        save_quality_model(spark, fit([], [], steps=0, seed=1), model_dir)
    assert np.array_equal(
        load_quality_model(spark, model_dir).probabilities(texts),
        model.probabilities(texts),
    )
