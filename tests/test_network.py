from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pytest import approx

from staycast.model import descent
from staycast.model.descent import (
    TrainState,
    OptimizerConfig,
    compute_batch_gradient,
    batches,
    train_block,
)
from staycast.model.network import SCORING_TILE, Inputs, Network
from tests.brute_force import forward

WIDTH = 8


def rng(seed: int = 0) -> np.random.Generator:
    return np.random.default_rng(seed)


def make_labeled_inputs(n_rows: int) -> tuple[Inputs, np.ndarray]:
    dense = rng(1).normal(size=(n_rows, 3)).astype(np.float32)
    one_hot_indices = rng(2).choice([-1, 3, 4, 5, 6, 7], (n_rows, 1)).astype(np.int16)
    return Inputs(dense, one_hot_indices), (dense[:, 0] * dense[:, 1] > 0).astype(
        np.int8
    )


def test_parameter_count_and_weight_initialization():
    network = Network.fresh(40, seed=1)
    assert (network.n_trained, len(network.tensors)) == (16_001, 16)
    assert np.abs(network.tensors["dense1.weight"]).max() == approx(40**-0.5, rel=0.01)


def test_gradient_matches_finite_differences():
    inputs, labels = make_labeled_inputs(12)
    features = inputs.matrix(slice(None), WIDTH, np.float64)
    params = Network.fresh(WIDTH, 0).values + rng().normal(
        0, 0.05, Network(WIDTH).values.size
    )

    def compute_loss_and_gradient(values):
        gradient = Network(WIDTH, np.zeros_like(values))
        total_loss = compute_batch_gradient(
            Network(WIDTH, values), gradient, features, labels, 2.5, 0.3, rng()
        )
        return total_loss / len(labels), gradient.values

    _, gradient = compute_loss_and_gradient(params.copy())
    for name in Network(WIDTH).tensors:
        delta = Network(WIDTH, np.zeros_like(params))
        delta.tensors[name][:] = 1e-7 * rng(3).normal(size=delta.tensors[name].shape)
        loss_plus, loss_minus = (
            compute_loss_and_gradient(params + sign * delta.values)[0]
            for sign in (1, -1)
        )
        assert gradient @ delta.values == approx(
            (loss_plus - loss_minus) / 2, rel=1e-5, abs=1e-15
        ), name


def test_two_steps_match_reference_adam():
    inputs, labels = make_labeled_inputs(128)
    config = OptimizerConfig(dropout=0, weight_decay=0.1)
    initial_network = Network.fresh(WIDTH, 0)
    state, _ = train_block(
        TrainState.of(initial_network), inputs, labels, config, 2.0, rng()
    )

    network, gradient = (
        Network(WIDTH, initial_network.values.astype(np.float64)) for _ in range(2)
    )
    weights = network.values[: initial_network.n_trained]
    m = 0
    v = 0
    for step, indices in enumerate(np.split(rng().permutation(128), 2), 1):
        features = inputs.matrix(indices, WIDTH, np.float64)
        compute_batch_gradient(
            network, gradient, features, labels[indices], 2.0, 0, rng()
        )
        total_grad = gradient.values[: initial_network.n_trained] + 0.1 * weights
        m = 0.9 * m + 0.1 * total_grad
        v = 0.999 * v + 0.001 * total_grad**2
        weights -= 1e-3 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    assert state.steps == 2
    assert state.network.values == approx(network.values, abs=1e-5)


def test_batch_norm_running_stats_use_momentum_and_unbiased_variance():
    inputs, labels = make_labeled_inputs(5)
    network = Network.fresh(WIDTH, 0)
    features = inputs.matrix(slice(None), WIDTH)
    dense1_output = (
        features @ network.tensors["dense1.weight"].T + network.tensors["dense1.bias"]
    )
    compute_batch_gradient(network, Network(WIDTH), features, labels, 1.0, 0.3, rng())
    mean, variance = network.running("norm1")
    assert mean == approx(0.1 * dense1_output.mean(axis=0), abs=1e-7)
    assert variance == approx(0.9 + 0.1 * dense1_output.var(axis=0, ddof=1))


@pytest.mark.parametrize(
    "rows, sizes",
    [(4225, [64] * 65 + [65]), (1025, [64] * 15 + [65]), (66, [64, 2]), (1, [1])],
)
def test_single_trailing_row_is_merged_into_previous_batch(rows, sizes):
    row_id_batches = [
        batch[1]
        for batch in batches(
            make_labeled_inputs(rows)[0], np.arange(rows), WIDTH, 64, rng()
        )
    ]
    assert [len(batch) for batch in row_id_batches] == sizes
    assert sorted(np.concatenate(row_id_batches)) == list(range(rows))


def test_training_step_avoids_weight_sized_allocations(monkeypatch):
    initial_state = TrainState.of(Network.fresh(400, 0))
    peaks = []

    def traced_batches(*args):
        for batch in batches(*args):
            tracemalloc.start()
            yield batch
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    monkeypatch.setattr("staycast.model.descent.batches", traced_batches)
    train_block(initial_state, *make_labeled_inputs(640), OptimizerConfig(), 2.0, rng())
    assert len(peaks) == 10 and max(peaks[1:]) < initial_state.network.values.nbytes / 2


def test_first_layer_uses_weights_without_copying():
    network = Network.fresh(WIDTH, 0)
    features = make_labeled_inputs(64)[0].matrix(slice(None), WIDTH)
    stack = descent._NetworkStack(network, 2)
    gradients = descent._NetworkStack(network, 2)
    stack.values[stack.places] = network.values
    layer = descent._Dense(
        stack, gradients, "dense1", np.zeros((2, 64, 128), np.float32)
    )
    weight, bias = network.layer("dense1")
    for actual in layer.forward(np.array([features] * 2)):
        assert actual == approx(features @ weight.T + bias, abs=1e-6)
    assert (
        np.shares_memory(layer.transposed, stack.values) and not gradients.values.any()
    )


def test_dropout_masks_are_independent_of_chunk_size(monkeypatch):
    initial_state = TrainState.of(Network.fresh(WIDTH, 0))
    dataset = make_labeled_inputs(1025)
    default_state, _ = train_block(
        initial_state, *dataset, OptimizerConfig(), 2.0, rng()
    )
    monkeypatch.setattr("staycast.model.descent.ROWS_MASKED_AT_ONCE", 7)
    small_chunk_state, _ = train_block(
        initial_state, *dataset, OptimizerConfig(), 2.0, rng()
    )
    assert small_chunk_state.to_vector().tolist() == default_state.to_vector().tolist()


@pytest.mark.parametrize("width", [WIDTH, 600])
@pytest.mark.parametrize("sizes", [(2177, 2200, 2300, 2176), (129, 130), (300, 1)])
def test_stacked_block_training_matches_individual_training(width, sizes):
    initial_state = TrainState.of(Network.fresh(width, 0))
    config = OptimizerConfig()
    blocks = [(*make_labeled_inputs(size), rng(size)) for size in sizes]
    stacked_results = descent.train_blocks(initial_state, blocks, config, 2.0)
    for size, (state, loss) in zip(sizes, stacked_results, strict=True):
        expected_state, expected_loss = train_block(
            initial_state, *make_labeled_inputs(size), config, 2.0, rng(size)
        )
        assert (state.to_vector().tolist(), loss) == (
            expected_state.to_vector().tolist(),
            expected_loss,
        )


def test_blocks_share_training_passes_except_for_final_batch(monkeypatch):
    shapes = []
    original_run = descent._TrainingPass.run

    def spy_run(self, features, labels, slots):
        shapes.append(labels.shape)
        return original_run(self, features, labels, slots)

    monkeypatch.setattr(descent._TrainingPass, "run", spy_run)
    blocks = [(*make_labeled_inputs(650), rng(seed)) for seed in range(3)]
    descent.train_blocks(
        TrainState.of(Network.fresh(WIDTH, 0)), blocks, OptimizerConfig(), 2.0
    )
    assert shapes == [(3, 64)] * 10 + [(1, 10)] * 3


def test_network_learns_nonlinear_decision_boundary():
    inputs, labels = make_labeled_inputs(6000)
    train_inputs = Inputs(inputs.dense[:5000], inputs.hot[:5000])
    state = TrainState.of(Network.fresh(WIDTH, 0))
    for epoch in range(4):
        state, _ = train_block(
            state, train_inputs, labels[:5000], OptimizerConfig(), 1.0, rng(epoch)
        )
    assert ((state.network.logits(inputs) >= 0) == labels)[5000:].mean() > 0.9


def test_scoring_matches_reference_forward_pass_and_is_batch_invariant():
    inputs, labels = make_labeled_inputs(1001)
    initial_state = TrainState.of(Network.fresh(WIDTH, 0))
    state, _ = train_block(initial_state, inputs, labels, OptimizerConfig(), 1, rng())
    network = state.network
    logits = state.network.logits(inputs)
    assert logits == approx(
        forward(network.tensors, inputs.matrix(slice(None), WIDTH)), abs=1e-12
    )
    for indices in (rng().permutation(1001), [7], [5, 900, 3]):
        batch_logits = network.logits(
            Inputs(inputs.dense[indices], inputs.hot[indices])
        )
        assert batch_logits.tolist() == logits[indices].tolist()


def test_tile_scoring_avoids_layer_sized_allocations(monkeypatch):
    peaks, original_matrix = [], Inputs.matrix

    def traced_matrix(*args):
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        tracemalloc.start()
        return original_matrix(*args)

    monkeypatch.setattr(Inputs, "matrix", traced_matrix)
    Network.fresh(WIDTH, 0).logits(make_labeled_inputs(4 * SCORING_TILE)[0])
    tracemalloc.stop()
    assert len(peaks) == 4 and max(peaks) < np.zeros((SCORING_TILE, 32)).nbytes


def test_sparse_path_matches_dense_path(monkeypatch):
    inputs, labels = make_labeled_inputs(200)
    initial_state = TrainState.of(Network.fresh(WIDTH + 30, 0))
    config = OptimizerConfig(learning_rate=0)
    dense_state, _ = train_block(initial_state, inputs, labels, config, 2.0, rng())
    logits = dense_state.network.logits(inputs)
    monkeypatch.setattr("staycast.model.network.DENSE_SLOTS", 0)
    sparse_state, _ = train_block(initial_state, inputs, labels, config, 2.0, rng())
    assert sparse_state.to_vector() == approx(dense_state.to_vector(), abs=1e-5)
    assert dense_state.network.logits(inputs) == approx(logits, abs=1e-12)
