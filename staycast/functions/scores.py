"""Binary classification expressions: probabilities, predictions, loss and F1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.numbers import ratio_or_zero


def sigmoid(logit: Column) -> Column:
    """Convert a logit to the positive-class probability. Infinite logits map to 0 and 1."""
    return 1 / (1 + F.exp(-logit))


def is_predicted_positive(logit: Column) -> Column:
    """Return true where the predicted probability is at least 0.5."""
    return logit >= 0


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow. This is a logit's cross-entropy for label 0."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def cross_entropy(label: Column, logit: Column) -> Column:
    """Compute the unweighted binary cross-entropy per row, in nats."""
    return softplus((1 - 2 * label) * logit)


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1 from true positive, false positive and false negative counts; 0 if all are zero."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)
