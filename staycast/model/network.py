"""NumPy implementation of the classifier that runs inside a Spark task.

The network is dense(128), batch norm, ReLU, dropout, dense(64), batch norm, ReLU, dropout,
dense(32), ReLU, dense(1). All parameters and running statistics are stored in one flat vector, so
Spark can average models across tasks by summing vectors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

LAYER_WIDTHS = {"dense1": 128, "dense2": 64, "dense3": 32, "dense4": 1}
NORM_AFTER = {"dense1": "norm1", "dense2": "norm2"}
NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
SCORING_TILE = 384
# Up to this many slots, dense multiplication of a one-hot matrix is faster than sparse.
DENSE_SLOTS = 512


def tensor_shapes(input_dim: int) -> dict[str, tuple[int, ...]]:
    """Return the 16 tensor shapes in flat vector order: trainable, then running statistics."""
    trainable, running_stats = {}, {}
    fan_in = input_dim
    for dense, width in LAYER_WIDTHS.items():
        trainable |= {f"{dense}.weight": (width, fan_in), f"{dense}.bias": (width,)}
        if norm := NORM_AFTER.get(dense):
            trainable |= {f"{norm}.weight": (width,), f"{norm}.bias": (width,)}
            running_stats |= {
                f"{norm}.running_mean": (width,),
                f"{norm}.running_var": (width,),
            }
        fan_in = width
    return trainable | running_stats


@dataclass(frozen=True)
class Inputs:
    """Encoded rows in sparse form: values of the leading dense slots and one-hot slot indices.

    A category without a slot is encoded as -1 in ``hot``.
    """

    dense: np.ndarray
    hot: np.ndarray

    def __len__(self) -> int:
        return len(self.dense)

    def matrix(
        self, rows: slice | np.ndarray, width: int, dtype: type = np.float32
    ) -> np.ndarray:
        """Expand the selected rows into a dense feature matrix."""
        dense, hot = (
            array[rows] if isinstance(rows, slice) else array.take(rows, axis=0)
            for array in (self.dense, self.hot)
        )
        # Slot -1 writes to the previous row's padding column, wrapping around for the first row.
        padded = np.zeros((len(dense), width + 1), dtype)
        padded[:, : dense.shape[1]] = dense
        padded.reshape(-1)[
            (np.arange(0, padded.size, width + 1)[:, None] + hot).ravel()
        ] = 1
        return padded[:, :width]

    def occupied(
        self, rows: np.ndarray, width: int
    ) -> tuple[np.ndarray, slice | np.ndarray]:
        """Return the rows' feature matrix and its slots, dropping unused slots for wide inputs."""
        if width <= DENSE_SLOTS:
            return self.matrix(rows, width), slice(None)
        hot = self.hot[rows]
        slots = np.union1d(np.arange(self.dense.shape[1]), hot[hot >= 0])
        reindexed = Inputs(
            self.dense[rows], np.where(hot >= 0, np.searchsorted(slots, hot), -1)
        )
        return reindexed.matrix(slice(None), len(slots)), slots

    def times(self, rows: slice, weights: np.ndarray) -> np.ndarray:
        """Multiply the selected rows by ``weights`` (one row per slot) without densifying them."""
        product = np.zeros((len(self.dense[rows]), weights.shape[1]))
        for values, weight in zip(self.dense[rows].T, weights):
            product += values[:, None] * weight
        for slots in self.hot[rows].T:
            product += (slots >= 0)[:, None] * weights[slots]
        return product


class Network:
    """A flat vector of weights, with a named view of each tensor in ``tensors``."""

    def __init__(self, input_dim: int, values: np.ndarray | None = None):
        shapes = tensor_shapes(input_dim)
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
        self.input_dim = input_dim
        self.values = (
            np.zeros(end_offsets[-1], np.float32) if values is None else values
        )
        parts = np.split(self.values, end_offsets[:-1])
        self.tensors = {
            name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)
        }
        self.n_trained = sum(
            t.size for name, t in self.tensors.items() if "running" not in name
        )

    def __reduce__(self):
        return Network, (self.input_dim, self.values)

    @classmethod
    def fresh(cls, input_dim: int, seed: int) -> Network:
        """Initialize dense layers uniformly in +/- 1 / sqrt(fan-in) and batch norms to identity."""
        network = cls(input_dim)
        rng = np.random.default_rng(seed)
        for dense in LAYER_WIDTHS:
            weight, bias = network.layer(dense)
            bound = weight.shape[1] ** -0.5
            weight[:] = rng.uniform(-bound, bound, weight.shape)
            bias[:] = rng.uniform(-bound, bound, bias.shape)
        for norm in NORM_AFTER.values():
            network.tensors[f"{norm}.weight"][:] = 1
            network.tensors[f"{norm}.running_var"][:] = 1
        return network

    @classmethod
    def from_tensors(cls, input_dim: int, tensors: Mapping[str, np.ndarray]) -> Network:
        """Build a network, raising a ValueError if a tensor is missing or has the wrong shape."""
        network = cls(input_dim)
        for name, view in network.tensors.items():
            actual_shape = tensors[name].shape if name in tensors else "no such tensor"
            if actual_shape != view.shape:
                raise ValueError(
                    f"input_dim {input_dim} needs {name} of shape {view.shape}, found {actual_shape}"
                )
            view[:] = tensors[name]
        return network

    def layer(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and bias of a dense or batch norm layer."""
        return self.tensors[f"{name}.weight"], self.tensors[f"{name}.bias"]

    def running(self, norm: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the running mean and variance of a batch norm layer."""
        return self.tensors[f"{norm}.running_mean"], self.tensors[f"{norm}.running_var"]

    def logits(self, inputs: Inputs) -> np.ndarray:
        """Compute float64 logits in inference mode, using running statistics and no dropout.

        Rows are processed in fixed-shape tiles because matmul rounding varies with shape, and a
        row's score must not depend on the batch size.
        """
        *hidden_layers, (last_weight, last_bias) = self._scoring_layers()
        (first_weight, *weights), biases = zip(*hidden_layers)
        logits = np.empty(len(inputs))
        is_dense = self.input_dim <= DENSE_SLOTS
        tile = np.zeros((SCORING_TILE, self.input_dim if is_dense else 0))
        # Preallocate buffers, since NumPy is fastest in place and on operands of the same shape.
        biases = [np.tile(bias, (SCORING_TILE, 1)) for bias in biases]
        activations = [np.zeros_like(bias) for bias in biases]
        zeros = np.zeros(biases[0].size)
        relu_zeros = [zeros[: bias.size].reshape(bias.shape) for bias in biases]
        for start in range(0, len(inputs), SCORING_TILE):
            tile_slice = slice(start, start + SCORING_TILE)
            if is_dense:
                rows = inputs.matrix(tile_slice, self.input_dim)
                tile[: len(rows)] = rows
                np.matmul(tile, first_weight, activations[0])
            else:
                rows = inputs.times(tile_slice, first_weight)
                activations[0][: len(rows)] = rows
            for i, activation in enumerate(activations):
                activation += biases[i]
                np.maximum(activation, relu_zeros[i], out=activation)
                if i < len(weights):
                    np.matmul(activation, weights[i], activations[i + 1])
            scores = np.einsum("ij,j->i", activation, last_weight[:, 0]) + last_bias
            logits[start : start + len(rows)] = scores[: len(rows)]
        return logits

    def _scoring_layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each dense layer's weight (inputs x outputs) and bias, with batch norm folded in."""
        network_f64 = Network(self.input_dim, self.values.astype(np.float64))
        layers = []
        for dense in LAYER_WIDTHS:
            weight, bias = network_f64.layer(dense)
            if norm := NORM_AFTER.get(dense):
                (gain, shift), (mean, variance) = network_f64.layer(
                    norm
                ), network_f64.running(norm)
                scale = gain / np.sqrt(variance + NORM_EPSILON)
                weight = weight * scale[:, None]
                bias = (bias - mean) * scale + shift
            layers.append((np.ascontiguousarray(weight.T), bias))
        return layers
