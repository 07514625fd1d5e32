"""Calibrated confidences against the max-min formula of the best never-falling fit, and sensors held out from training."""

import numpy as np
import pytest

from flowscope.operators import calibration


def fitted(confidences, hits):
    """Best never-falling fit at each distinct confidence: over all starts before it, the largest of the smallest means."""
    x, at = np.unique(confidences, return_inverse=True)
    n, right = np.bincount(at), np.bincount(at, hits)
    ends, sums = np.concatenate(([0], np.cumsum(n))), np.concatenate(([0], np.cumsum(right)))
    best = np.full(len(x), -1.0)
    for a in range(len(x)):
        means = (sums[a + 1:] - sums[a]) / (ends[a + 1:] - ends[a])
        best[a:] = np.maximum(best[a:], np.minimum.accumulate(means[::-1])[::-1])
    return x, best


def test_scores_beyond_and_between_judged_ones(spark):
    judged = [("a", 0.2, True), ("a", 0.2, False), ("a", 0.4, False), ("a", 0.4, True), ("a", 0.8, True), ("b", 0.5, True)]
    curve = calibration.calibration_curve(spark.createDataFrame(judged, "run_id string, confidence double, hit boolean"))
    asked = [("a", 0.0), ("a", 0.3), ("a", 0.6), ("a", 0.8), ("a", 1.0), ("b", 0.0), ("b", 1.0), ("c", 0.5)]
    scores = spark.createDataFrame([(r, i, "BENIGN", c) for i, (r, c) in enumerate(asked)] * 2,
                                   "run_id string, flow_id long, predicted_class string, confidence double")
    found = [r.calibrated for r in calibration.calibrate(scores, curve).orderBy("flow_id").collect()]
    assert found == [0.5, 0.5, pytest.approx(0.75), 1.0, 1.0, 1.0, 1.0, None]
