"""Mini-batch gradient descent on blocks of rows: the part of an epoch that runs in a Spark task.

Batches are small enough that array allocation and scalar conversion would cost as much as the
arithmetic, so all steps run in place on preallocated buffers. NumPy call overhead is just as
costly, so calls are vectorized across a task's blocks: every array has a leading block axis. Blocks
still train independently, with exactly the same results as if each ran alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice, pairwise, starmap

import numpy as np

from staycast.model.network import (
    DENSE_SLOTS,
    LAYER_WIDTHS,
    NORM_AFTER,
    NORM_EPSILON,
    NORM_MOMENTUM,
    Inputs,
    Network,
)

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
BETA_1, BETA_2, ADAM_EPSILON = 0.9, 0.999, 1e-8

# Weight decay keeps shrinking unused weights towards zero, and CPUs are many times slower on
# subnormal floats, so values below these thresholds are periodically flushed to zero.
NEGLIGIBLE_WEIGHT = 1e-12
NEGLIGIBLE_MOMENT = 1e-30
FLUSH_EVERY = 32

BATCHES_PER_EXPANSION = 16
ROWS_MASKED_AT_ONCE = 1024
# At or above this row count, the matmul speedup from contiguous weights outweighs the transpose.
TRANSPOSE_ROW_THRESHOLD = 64
CACHE_LINE_BYTES = 64
# Number of weights that fit in a core's cache, with gradients and moments, during an Adam step.
CACHED_WEIGHTS = 20 * 2**10

Batch = tuple[np.ndarray, np.ndarray, slice | np.ndarray]


@dataclass(frozen=True)
class OptimizerConfig:
    """Hyperparameters for mini-batch weight updates."""

    learning_rate: float = 1e-3
    weight_decay: float = 1e-4
    batch_size: int = 64
    dropout: float = 0.3

    def __post_init__(self):
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"The dropout must be from 0 to below 1, not {self.dropout}"
            )
        if self.batch_size < 2:
            raise ValueError("Batch normalization needs batches of two rows or more")


@dataclass(frozen=True)
class TrainState:
    """A network together with Adam's two moment vectors and its step count."""

    network: Network
    moments: np.ndarray
    steps: int = 0

    @classmethod
    def of(cls, network: Network) -> TrainState:
        """Create the initial training state for a network, with zeroed moments."""
        return cls(network, np.zeros((2, network.n_trained), np.float32))

    def to_vector(self) -> np.ndarray:
        """Flatten the state to float64. A weighted mean of such vectors is also a valid state."""
        return np.concatenate(
            [self.network.values, self.moments.ravel(), [float(self.steps)]]
        )

    @classmethod
    def from_vector(cls, input_dim: int, vector: np.ndarray) -> TrainState:
        """Restore a state from the output of ``to_vector``."""
        size = Network(input_dim).values.size
        values, moments = np.split(vector[:-1].astype(np.float32), [size])
        return cls(
            Network(input_dim, values), moments.reshape(2, -1), round(vector[-1])
        )


def train_block(
    state: TrainState,
    inputs: Inputs,
    labels: np.ndarray,
    rule: OptimizerConfig,
    pos_weight: float,
    rng: np.random.Generator,
) -> tuple[TrainState, float]:
    """Train on every row once, in random order. Return the new state and the summed loss."""
    return train_blocks(state, [(inputs, labels, rng)], rule, pos_weight)[0]


def train_blocks(
    state: TrainState,
    blocks: Sequence[tuple[Inputs, np.ndarray, np.random.Generator]],
    rule: OptimizerConfig,
    pos_weight: float,
) -> list[tuple[TrainState, float]]:
    """Return the ``train_block`` result for each block, given as inputs, labels and its own RNG.

    Steps are vectorized across blocks while batch shapes match, then each block finishes separately.
    """
    input_dim = state.network.input_dim
    batch_size = rule.batch_size
    batch_iters = [
        batches(inputs, labels, input_dim, batch_size, rng)
        for inputs, labels, rng in blocks
    ]
    masks = [_DropoutMasks(rule.dropout, rng, len(labels)) for _, labels, rng in blocks]
    results = [(state, 0.0)] * len(blocks)
    n_shared_steps = min(len(labels) - 2 for _, labels, _ in blocks) // batch_size
    if len(blocks) > 1 and n_shared_steps > 0 and input_dim <= DENSE_SLOTS:
        results = _run_steps(
            results, islice(zip(*batch_iters), n_shared_steps), masks, rule, pos_weight
        )
    return [
        _run_steps([result], zip(batch_iter), [block_masks], rule, pos_weight)[0]
        for result, batch_iter, block_masks in zip(results, batch_iters, masks)
    ]


def _run_steps(
    prior_results: Sequence[tuple[TrainState, float]],
    steps: Iterable[Sequence[Batch]],
    masks: Sequence[_DropoutMasks],
    rule: OptimizerConfig,
    pos_weight: float,
) -> list[tuple[TrainState, float]]:
    """Run steps of one batch per block, and return each block's new state and cumulative loss."""
    states, losses = [state for state, _ in prior_results], np.array(
        [loss for _, loss in prior_results]
    )
    template = states[0].network
    networks = _NetworkStack(template, len(prior_results))
    gradient = _NetworkStack(template, len(prior_results))
    networks.values[networks.places] = [state.network.values for state in states]
    adam = _Adam(networks, gradient, states, rule)
    get_pass = cache(partial(_TrainingPass, networks, gradient, pos_weight, masks))
    for step in steps:
        features, targets, slots = zip(*step)
        losses += get_pass(len(targets[0])).run(
            _stack_arrays(features), _stack_arrays(targets), slots[0]
        )
        adam.step()
        if adam.steps % FLUSH_EVERY == 0:
            networks.values[np.abs(networks.values) < NEGLIGIBLE_WEIGHT] = 0
            for moment in adam.moments:
                moment[np.abs(moment) < NEGLIGIBLE_MOMENT] = 0
    moments = np.stack([moment[adam.places] for moment in adam.moments], axis=1)
    return [
        (
            TrainState(Network(template.input_dim, values), block_moments, adam.steps),
            loss,
        )
        for values, block_moments, loss in zip(
            networks.values[networks.places], moments, losses.tolist()
        )
    ]


def batches(
    inputs: Inputs,
    labels: np.ndarray,
    input_dim: int,
    batch_size: int,
    rng: np.random.Generator,
) -> Iterator[Batch]:
    """Yield shuffled mini-batches of feature vectors, labels and the slots the vectors cover.

    A single trailing row is merged into the previous batch, since one row has no variance for
    batch normalization.
    """

    def iter_slices(n_rows: int, step: int) -> Iterator[slice]:
        return starmap(slice, pairwise([0, *range(step, n_rows - 1, step), n_rows]))

    order = rng.permutation(len(inputs))
    for chunk in iter_slices(len(order), batch_size * BATCHES_PER_EXPANSION):
        (features, slots), targets = (
            inputs.occupied(order[chunk], input_dim),
            labels[order[chunk]],
        )
        for batch_slice in iter_slices(len(targets), batch_size):
            yield features[batch_slice], targets[batch_slice], slots


def compute_batch_gradient(
    network: Network,
    gradient: Network,
    features: np.ndarray,
    labels: np.ndarray,
    pos_weight: float,
    dropout: float,
    rng: np.random.Generator,
    slots: slice | np.ndarray = slice(None),
) -> float:
    """Write the gradient of a batch's mean loss into ``gradient`` and return its summed loss.

    As in any training pass, batch norm layers use batch statistics and update the running ones.
    ``features`` has a column for each of ``slots``; all other slots are zero.
    """
    stack = _NetworkStack(network, 1)
    grad_stack = _NetworkStack(gradient, 1)
    stack.values[stack.places] = network.values
    training_pass = _TrainingPass(
        stack,
        grad_stack,
        pos_weight,
        [_DropoutMasks(dropout, rng, len(labels))],
        len(labels),
    )
    loss = training_pass.run(features[None], labels[None], slots).item()
    network.values[:], gradient.values[:] = (
        stack.values[stack.places],
        grad_stack.values[stack.places],
    )
    return loss


class _NetworkStack:
    """A flat buffer for ``n_networks`` networks, with corresponding tensors stored contiguously.

    Every tensor is a stack of matrices. ``places`` has a row of indices for each network's values.
    The first layer's weights are stored transposed for the forward pass, their only reader.
    """

    def __init__(self, template: Network, n_networks: int):
        self.like = template
        self.depth = n_networks
        self.n_trained = n_networks * template.n_trained
        self.values = _aligned_zeros(
            template.values.dtype, n_networks * template.values.size
        )
        offsets = np.cumsum(
            [n_networks * tensor.size for tensor in template.tensors.values()]
        )[:-1]

        def build_views(vector: np.ndarray) -> dict[str, np.ndarray]:
            tensors = {
                name: part.reshape(n_networks, *np.atleast_2d(tensor).shape)
                for (name, tensor), part in zip(
                    template.tensors.items(), np.split(vector, offsets)
                )
            }
            first_weight = tensors["dense1.weight"]
            return tensors | {
                "dense1.weight": first_weight.reshape(first_weight.mT.shape).mT
            }

        self.tensors, indices = build_views(self.values), build_views(
            np.arange(self.values.size)
        )
        self.places = np.hstack(
            [part.reshape(n_networks, -1) for part in indices.values()]
        )

    layer, running = Network.layer, Network.running


class _DropoutMasks:
    """Dropout masks for ``n_rows`` rows, sampled many batches at a time."""

    def __init__(self, dropout: float, rng: np.random.Generator, n_rows: int):
        self.dropout = dropout
        self.rng = rng
        self.rows_left = n_rows
        self.drawn = np.zeros(0, bool)

    def take(self, n_units: int) -> np.ndarray:
        """Return the keep mask for the next ``n_units`` units."""
        while len(self.drawn) < n_units:
            n_rows = min(self.rows_left, ROWS_MASKED_AT_ONCE)
            self.rows_left -= n_rows
            # 16 random bits per unit are precise enough and cheaper than sampling floats.
            n_words = n_rows * sum(LAYER_WIDTHS[dense] for dense in NORM_AFTER) // 4
            bits = self.rng.bit_generator.random_raw(n_words).view(np.uint16)
            new_mask = bits >= round(self.dropout * 2**16)
            self.drawn = (
                np.concatenate([self.drawn, new_mask]) if len(self.drawn) else new_mask
            )
        keep_mask, self.drawn = self.drawn[:n_units], self.drawn[n_units:]
        return keep_mask


class _TrainingPass:
    """The forward and backward pass for a batch of ``n`` rows from each block."""

    def __init__(
        self,
        networks: _NetworkStack,
        gradient: _NetworkStack,
        pos_weight: float,
        masks: Sequence[_DropoutMasks],
        n: int,
    ):
        dtype = networks.values.dtype
        n_networks = networks.depth
        # Batch and running statistics share a memory layout, so one operation updates them all.
        batch_stats = _NetworkStack(networks.like, n_networks)
        bias_correction = _NetworkStack(networks.like, n_networks)
        bias_correction.values[:] = 1
        for norm in NORM_AFTER.values():
            bias_correction.running(norm)[1][:] = n / max(n - 1, 1)
        self.running, self.observed, self.unbias = (
            stack.values[networks.n_trained :]
            for stack in (networks, batch_stats, bias_correction)
        )
        # Tiling a row into a scratch buffer and operating on that is faster than broadcasting it.
        buffer = _aligned_zeros(dtype, n_networks * n * max(LAYER_WIDTHS.values()))
        scratch = {
            name: buffer[: n_networks * n * width].reshape(n_networks, n, width)
            for name, width in LAYER_WIDTHS.items()
        }
        self.dense = [
            _Dense(networks, gradient, name, scratch[name]) for name in LAYER_WIDTHS
        ]
        self.norms = [
            _BatchNorm(networks, gradient, batch_stats, norm, scratch[dense])
            for dense, norm in NORM_AFTER.items()
        ]
        self.gates = [
            *(_ReluDropout(norm.out, masks) for norm in self.norms),
            _ReluDropout(self.dense[-2].out),
        ]
        self.momentum = np.array(NORM_MOMENTUM, dtype)
        self.by_label = np.array([[1.0, -1.0], [1.0, pos_weight], [1.0, -pos_weight]])

    def run(
        self, features: np.ndarray, labels: np.ndarray, slots: slice | np.ndarray
    ) -> np.ndarray:
        """Write each block's gradient and return its summed loss; see ``compute_batch_gradient``."""
        (dense1, dense2, dense3, dense4), (norm1, norm2) = self.dense, self.norms
        (relu1, relu2, relu3), n = self.gates, labels.shape[1]
        hidden1 = relu1.forward(norm1.forward(dense1.forward(features, slots)))
        hidden2 = relu2.forward(norm2.forward(dense2.forward(hidden1)))
        hidden3 = relu3.forward(dense3.forward(hidden2))
        if n > 1:
            self.running += self.momentum * (self.observed * self.unbias - self.running)

        sign, row_weight, signed_weight = self.by_label.take(labels, axis=1)
        neg_margin = sign * (hidden3 @ dense4.weight.mT + dense4.bias)[..., 0]
        row_loss = np.logaddexp(0.0, neg_margin)
        grad = dense4.out
        grad[..., 0] = signed_weight * np.exp(neg_margin - row_loss) / n

        dense4.write_slopes(grad, hidden3)
        grad = relu3.backward(np.multiply(grad, dense4.weight, hidden3))
        grad = norm2.backward(relu2.backward(dense3.backward(grad, hidden2)))
        grad = norm1.backward(relu1.backward(dense2.backward(grad, hidden1)))
        dense1.write_slopes(grad, features, slots)
        return np.vecdot(row_weight, row_loss)


class _Dense:
    """A dense layer. The backward pass overwrites its input with the input gradient."""

    def __init__(
        self,
        networks: _NetworkStack,
        gradient: _NetworkStack,
        name: str,
        scratch: np.ndarray,
    ):
        self.weight, self.bias = networks.layer(name)
        self.weight_slope, self.bias_slope = gradient.layer(name)
        self.out = _aligned_zeros(scratch.dtype, *scratch.shape)
        self.spare = scratch
        self.ones = np.ones((1, scratch.shape[1]), scratch.dtype)
        self.transposed = self.weight.mT
        if not self.transposed.flags.c_contiguous:
            # Reuse the weight gradient buffer, which is free until the backward pass.
            self.transposed = self.weight_slope.reshape(self.transposed.shape)

    def forward(
        self, inputs: np.ndarray, slots: slice | np.ndarray = slice(None)
    ) -> np.ndarray:
        if not isinstance(slots, slice):
            np.matmul(inputs, self.weight[..., slots].mT, self.out)
        elif inputs.shape[1] < TRANSPOSE_ROW_THRESHOLD:
            np.matmul(
                inputs, np.ascontiguousarray(self.weight)[..., slots].mT, self.out
            )
        else:
            # NumPy skips the copy if the weights are already stored transposed.
            self.transposed[...] = self.weight.mT
            np.matmul(inputs, self.transposed[:, slots], self.out)
        self.spare[...] = self.bias
        return np.add(self.out, self.spare, self.out)

    def write_slopes(
        self,
        grad: np.ndarray,
        inputs: np.ndarray,
        slots: slice | np.ndarray = slice(None),
    ) -> None:
        if inputs.shape[2] == self.weight.shape[2]:
            np.matmul(grad.mT, inputs, self.weight_slope)
        else:
            self.weight_slope[:] = 0
            self.weight_slope[..., slots] = grad.mT @ inputs
        np.matmul(self.ones, grad, self.bias_slope)

    def backward(self, grad: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        self.write_slopes(grad, inputs)
        return np.matmul(grad, self.weight, inputs)


class _BatchNorm:
    """A batch normalization layer that writes the batch mean and variance to ``batch_stats``."""

    def __init__(
        self,
        networks: _NetworkStack,
        gradient: _NetworkStack,
        batch_stats: _NetworkStack,
        name: str,
        scratch: np.ndarray,
    ):
        self.gain, self.shift = networks.layer(name)
        self.gain_slope, self.shift_slope = gradient.layer(name)
        self.mean, self.variance = batch_stats.running(name)
        dtype, n = scratch.dtype, scratch.shape[1]
        self.out = _aligned_zeros(dtype, *scratch.shape)
        self.spare = scratch
        self.ones = np.ones((1, n), dtype)
        self.n = np.array(n, dtype)
        self.epsilon = np.array(NORM_EPSILON, dtype)
        self.normal = self.stretch = None

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        out, scratch = self.out, self.spare
        scratch[...] = np.divide(self.ones @ inputs, self.n, self.mean)
        inputs -= scratch
        np.divide(self.ones @ np.square(inputs, scratch), self.n, self.variance)
        scratch[...] = std = np.sqrt(self.variance + self.epsilon)
        inputs /= scratch
        self.normal, self.stretch = inputs, self.gain / std
        out[...] = self.gain
        out *= inputs
        scratch[...] = self.shift
        return np.add(out, scratch, out)

    def backward(self, grad: np.ndarray) -> np.ndarray:
        normalized, scratch = self.normal, self.spare
        np.matmul(self.ones, grad, self.shift_slope)
        np.matmul(self.ones, np.multiply(grad, normalized, scratch), self.gain_slope)
        scratch[...] = self.gain_slope / self.n
        normalized *= scratch
        scratch[...] = self.shift_slope / self.n
        normalized += scratch
        grad -= normalized
        normalized[...] = self.stretch
        return np.multiply(grad, normalized, grad)


class _ReluDropout:
    """A ReLU activation, followed by dropout if masks are provided."""

    def __init__(self, template: np.ndarray, masks: Sequence[_DropoutMasks] = ()):
        self.factors = _aligned_zeros(template.dtype, *template.shape)
        self.is_open = _aligned_zeros(bool, *template.shape)
        self.masked = list(zip(self.is_open.reshape(len(template), -1), masks))
        self.scale = np.array(
            1 / (1 - masks[0].dropout) if masks else 1, template.dtype
        )
        self.zero = np.array(0, template.dtype)

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        is_active = np.greater(inputs, self.zero, self.is_open)
        for active_units, masks in self.masked:
            active_units &= masks.take(len(active_units))
        # NumPy casts uint8 to float faster than it casts bool.
        self.factors[...] = is_active.view(np.uint8)
        if self.masked:
            self.factors *= self.scale
        return np.multiply(inputs, self.factors, inputs)

    def backward(self, grad: np.ndarray) -> np.ndarray:
        return np.multiply(grad, self.factors, grad)


class _Adam:
    """Adam with weight decay, resuming from the given states. Each step overwrites the gradient."""

    def __init__(
        self,
        networks: _NetworkStack,
        gradient: _NetworkStack,
        states: Sequence[TrainState],
        rule: OptimizerConfig,
    ):
        dtype = networks.values.dtype
        size = networks.n_trained
        self.places = networks.places[:, : networks.like.n_trained]
        self.moments = [_aligned_zeros(dtype, size), _aligned_zeros(dtype, size)]
        for i, moment in enumerate(self.moments):
            moment[self.places] = [state.moments[i] for state in states]
        vectors = (networks.values[:size], gradient.values[:size], *self.moments)
        scratch = _aligned_zeros(dtype, CACHED_WEIGHTS)
        self.pieces = [
            (
                *(vector[start : start + CACHED_WEIGHTS] for vector in vectors),
                scratch[: size - start],
            )
            for start in range(0, size, CACHED_WEIGHTS)
        ]
        self.steps = states[0].steps
        self.learning_rate = rule.learning_rate
        self.decay, self.mean_share, self.square_share = (
            np.array(value, dtype)
            for value in (rule.weight_decay, 1 - BETA_1, 1 - BETA_2)
        )
        self.rate = np.zeros((), dtype)
        self.guard = np.zeros((), dtype)

    def step(self) -> None:
        self.steps += 1
        bias_correction = (1 - BETA_2**self.steps) ** 0.5
        self.rate[()] = self.learning_rate * bias_correction / (1 - BETA_1**self.steps)
        self.guard[()] = ADAM_EPSILON * bias_correction
        for weights, grad, exp_avg, exp_avg_sq, scratch in self.pieces:
            grad += np.multiply(weights, self.decay, scratch)
            exp_avg += np.multiply(
                np.subtract(grad, exp_avg, scratch), self.mean_share, scratch
            )
            np.square(grad, grad)
            grad -= exp_avg_sq
            grad *= self.square_share
            exp_avg_sq += grad
            np.add(np.sqrt(exp_avg_sq, scratch), self.guard, scratch)
            weights -= np.divide(np.multiply(exp_avg, self.rate, grad), scratch, grad)


def _stack_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(arrays) if len(arrays) > 1 else arrays[0][None]


def _aligned_zeros(dtype: np.dtype | type, *shape: int) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array so SIMD accesses don't span two cache lines."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % CACHE_LINE_BYTES
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)
