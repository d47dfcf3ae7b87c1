"""Scores and limits of the language models are calibrated on every training text."""

import numpy as np
import pytest

from gridlens.llm.language_id import _calibrate


def test_limits_follow_from_all_texts(spark):
    own = np.linspace(1.0, 2.0, 6001)
    rows = [("en", [float(e), 9.0]) for e in own] + [("fr", [9.0, 3.0])]
    sharpness, limits = _calibrate(spark.createDataFrame(rows, "lang string, entropies array<double>"), ["en", "fr"])
    assert limits == pytest.approx([1.1 * 1.999, 3.3], abs=5e-4)
    assert sharpness > 1
