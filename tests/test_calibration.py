from __future__ import annotations

import random

from pytest import approx

from staycast.operators import calibration
from staycast.operators.calibration import calibrate, fit_calibration
from staycast.sources.tables import create_small_df, stage


def fit_reference_isotonic(scores: list[tuple[int, float]]) -> dict[float, float]:
    """Compute the isotonic regression value for each logit using the max-min formula."""
    logits = sorted({logit for _, logit in scores})
    interval_means = {}
    for low in logits:
        for high in logits[logits.index(low) :]:
            labels = [label for label, logit in scores if low <= logit <= high]
            interval_means[low, high] = sum(labels) / len(labels)
    return {
        logit: max(
            min(interval_means[low, high] for high in logits[i:])
            for low in logits[: i + 1]
        )
        for i, logit in enumerate(logits)
    }


def test_range_partitioned_calibration_matches_reference_isotonic_fit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(calibration, "RANGES_PER_MERGE", 4)
    rng, rows = random.Random(0), []
    for run, scale in ((1, 1), (None, 1e12)):
        labels = rng.choices([0, 1], k=300)
        rows += [
            (run, label, round(rng.gauss(label, 1), 1) * scale) for label in labels
        ]
    scored_df = create_small_df(spark, rows, "run long, label int, logit double")
    actual = calibrate(
        scored_df, stage(fit_calibration(scored_df, ["run"])), ["run"]
    ).collect()
    reference_fits = {
        run: fit_reference_isotonic([row[1:] for row in rows if row[0] == run])
        for run in (1, None)
    }
    assert len(actual) == len(rows)
    assert [row.calibrated for row in actual] == approx(
        [reference_fits[row.run][row.logit] for row in actual]
    )
