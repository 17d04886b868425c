"""Naive reference implementations for checking the library's optimized code."""

from __future__ import annotations

import numpy as np


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    u_statistic = (positives > negatives).sum() + (positives == negatives).sum() / 2
    return float(u_statistic / (positives.size * negatives.size))


def forward(tensors: dict[str, np.ndarray], features: np.ndarray) -> np.ndarray:
    """Compute the network's logits with a layer-by-layer forward pass."""
    params = {name: tensor.astype(np.float64) for name, tensor in tensors.items()}
    x = features.astype(np.float64)
    for layer in (1, 2, 3):
        x = x @ params[f"dense{layer}.weight"].T + params[f"dense{layer}.bias"]
        if layer < 3:
            x -= params[f"norm{layer}.running_mean"]
            x /= np.sqrt(params[f"norm{layer}.running_var"] + 1e-5)
            x = x * params[f"norm{layer}.weight"] + params[f"norm{layer}.bias"]
        x = np.maximum(x, 0)
    return (x @ params["dense4.weight"].T + params["dense4.bias"])[:, 0]
