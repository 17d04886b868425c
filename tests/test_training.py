from __future__ import annotations

from dataclasses import replace
from threading import Event

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pytest import approx

from staycast import SUBSCRIBERS
from staycast.model import training, validation
from staycast.model.baseline import L2_PENALTY, fit_logistic
from staycast.model.blocks import MAX_BLOCK_ROWS, block_count, task_count
from staycast.model.datasets import Datasets
from staycast.model.descent import TrainState, OptimizerConfig, train_block
from staycast.model.network import Inputs, Network
from staycast.model.stages import FeatureEncoder, NetworkClassifier
from staycast.model.training import TrainingSettings, next_learning_rate
from staycast.model.validation import Evaluation, evaluate, evaluate_variants
from staycast.operators.splits import DRAW
from staycast.plans.experiments import search_settings
from tests.brute_force import forward, pairwise_auc


@pytest.fixture(scope="module")
def data(export) -> Datasets:
    return Datasets.of_export(export, SUBSCRIBERS)


def collect_as_arrays(data: Datasets, split_name: str) -> dict[str, np.ndarray]:
    features = data.features
    columns = {"vector": features.vector, "dense": features.dense, "hot": features.hot}
    rows = data.split.part(split_name).withColumns(columns).sort(DRAW).collect()
    return {
        name: np.array([row[name] for row in rows])
        for name in (*columns, "label", DRAW)
    }


def test_block_count_bounds_rows_per_block():
    assert [block_count(n) for n in (0, 1, 6_000, 100_000)] == [1, 1, 3, 8]
    assert 10**12 / block_count(10**12) <= MAX_BLOCK_ROWS
    assert [block_count(n, wanted=2) for n in (10, 100_000, 10**6)] == [2, 2, 4]


def test_epoch_state_is_weighted_mean_of_block_states(data, as_if_large):
    initial_state = TrainState.of(Network.fresh(data.features.width, 0))
    config = OptimizerConfig()
    with data.blocks() as blocks:
        epoch_state, n_seen, loss = training.run_epoch(
            blocks, initial_state, config, 2.0, (5, 1)
        )

    arrays = collect_as_arrays(data, "train")
    states = []
    losses = []
    sizes = []
    for block_id in range(blocks.n_blocks):
        mask = arrays[DRAW] % blocks.n_blocks == block_id
        inputs = Inputs(arrays["dense"][mask].astype(np.float32), arrays["hot"][mask])
        rng = np.random.default_rng([5, 1, block_id])
        block_state, loss_sum = train_block(
            initial_state, inputs, arrays["label"][mask], config, 2.0, rng
        )
        states.append(block_state.to_vector())
        losses.append(loss_sum)
        sizes.append(mask.sum())
    assert blocks.n_blocks == 16 and n_seen == data.n_train
    assert loss == approx(sum(losses) / n_seen, rel=1e-5)
    assert epoch_state.to_vector()[:-1] == approx(
        np.average(states, 0, sizes)[:-1], abs=1e-5
    )


def test_evicted_blocks_are_recomputed_deterministically(spark, data, as_if_large):
    initial_state = TrainState.of(Network.fresh(data.features.width, 0))
    with data.blocks() as blocks:
        cached, _, _ = training.run_epoch(
            blocks, initial_state, OptimizerConfig(), 2.0, (0, 1)
        )
        spark.catalog.clearCache()
        recomputed, _, _ = training.run_epoch(
            blocks, initial_state, OptimizerConfig(), 2.0, (0, 1)
        )
    assert cached.to_vector().tolist() == recomputed.to_vector().tolist()


def track_collected_bytes(df_class: type, monkeypatch) -> list[int]:
    """Patch `collect` and return a list that records the byte size of each collected partial sum."""
    sizes, original_collect = [], df_class.collect

    def collect_spy(df):
        rows = original_collect(df)
        sizes.extend(len(row.vector) for row in rows if df.columns == ["vector"])
        return rows

    monkeypatch.setattr(df_class, "collect", collect_spy)
    return sizes


def test_partial_sums_are_reduced_in_task_order_before_collect(
    data, setting, monkeypatch
):
    def make_vector(block_id: int) -> np.ndarray:
        return np.random.default_rng(block_id).normal(size=100)

    setting("spark.sql.shuffle.partitions", "12")
    sizes = track_collected_bytes(type(data.split.rows), monkeypatch)
    with data.blocks(count=12) as blocks:
        total = blocks.add_up(lambda block: make_vector(block.number), 100)
    assert sizes == [total.nbytes]
    assert total.tolist() == sum(map(make_vector, range(12))).tolist()


def test_task_count_batches_blocks_into_full_waves_for_large_tables():
    row_counts = (3_000, 900_000, 9_000_000, 54_000_000)
    assert [task_count(n, block_count(n), 12, 200) for n in row_counts] == [
        1,
        8,
        12,
        60,
    ]


def test_epoch_result_is_independent_of_block_group_size(data, monkeypatch):
    monkeypatch.setattr("staycast.model.blocks.MAX_BLOCK_ROWS", 100)
    initial_state = TrainState.of(Network.fresh(data.features.width, 0))
    config = OptimizerConfig(batch_size=8)
    with data.blocks(count=16) as blocks:
        n_groups = blocks.add_up_together(lambda group: [np.ones(1)], 1)
        grouped, *grouped_stats = training.run_epoch(
            blocks, initial_state, config, 2.0, (0, 1)
        )
        monkeypatch.setattr("staycast.model.blocks.BLOCKS_TOGETHER", 1)
        ungrouped, *ungrouped_stats = training.run_epoch(
            blocks, initial_state, config, 2.0, (0, 1)
        )
    assert n_groups.tolist() == [4]
    assert (grouped.to_vector().tolist(), grouped_stats) == (
        ungrouped.to_vector().tolist(),
        ungrouped_stats,
    )


def test_search_collects_one_state_per_trial_and_epoch(
    spark, export, output, setting, monkeypatch
):
    setting("spark.sql.shuffle.partitions", "9")
    sizes = track_collected_bytes(type(export), monkeypatch)
    search_settings(
        spark,
        export,
        output.path,
        [0.001],
        [0.1, 0.3],
        TrainingSettings(epochs=1, blocks=9),
    )
    assert len(sizes) == 2


def test_range_partitioned_validation_matches_brute_force(data, as_if_large):
    network = Network.fresh(data.features.width, 0)
    arrays = collect_as_arrays(data, "val")
    logits = forward(network.tensors, arrays["vector"])
    labels = arrays["label"]

    def score_variants(block):
        return [
            network.logits(block.inputs),
            block.inputs.dense[:, 0].round().astype(float),
        ]

    with data.blocks("val") as blocks:
        results = evaluate_variants(blocks, score_variants, 2, pos_weight=3.0)
    for result, scores in zip(results, [logits, arrays["dense"][:, 0].round()]):
        probabilities = 1 / (1 + np.exp(-scores))
        predicted = scores >= 0
        assert result.auc == approx(pairwise_auc(labels, scores))
        losses = -np.where(labels, 3 * np.log(probabilities), np.log(1 - probabilities))
        assert result.loss == approx(losses.mean())
        assert result.f1 == approx(
            2 * labels[predicted].sum() / (predicted.sum() + labels.sum())
        )
        assert sum(result.confusion) == len(labels)


def test_validation_loss_is_finite_for_values_beyond_float32_range(data):
    overflow_df = data.split.rows.withColumn("total_charges", F.lit(1e300))
    with replace(data, split=replace(data.split, rows=overflow_df)).blocks(
        "val"
    ) as blocks:
        assert np.isfinite(
            evaluate(blocks, Network.fresh(data.features.width, 0), 1.0).loss
        )


def test_diverged_network_raises(data):
    network = Network.fresh(data.features.width, 0)
    network.tensors["dense4.bias"][:] = np.nan
    with data.blocks("val") as blocks:
        with pytest.raises(Exception, match="has diverged"):
            evaluate(blocks, network, 1.0)
        with pytest.raises(ValueError, match="has diverged"):
            training.run_epoch(
                blocks, TrainState.of(network), OptimizerConfig(), 1.0, (0, 1)
            )


def test_learning_rate_halves_on_sixth_epoch_without_improvement():
    losses = [1.0, 0.99995, *[1.0] * 11, 0.5, *[0.6] * 5]
    rates = [
        next_learning_rate(losses[:n_epochs], TrainingSettings())
        for n_epochs in range(1, len(losses) + 1)
    ]
    assert rates == [1e-3] * 6 + [5e-4] * 6 + [2.5e-4] * 7


def test_validation_metrics_drive_lr_schedule_early_stopping_and_best_weights(
    data, monkeypatch
):
    aucs = [None, 0.7, 0.8, 0.8, 0.6, 0.7, 0.99]
    rates_used = []

    def fake_run_epoch(train_blocks, state, config, pos_weight, seed):
        rates_used.append(config.learning_rate)
        return TrainState.of(Network(input_dim=seed[1])), train_blocks.n_rows, 1.0

    monkeypatch.setattr(training, "run_epoch", fake_run_epoch)
    monkeypatch.setattr(
        training,
        "evaluate",
        lambda _, network, __: Evaluation(1, aucs[network.input_dim - 1]),
    )
    settings = TrainingSettings(patience=3, plateau_patience=1)
    with data.blocks() as blocks:
        progress = training.train_to_end(blocks, blocks, 1.0, settings)
    assert (
        progress.epoch_no,
        progress.best.epoch_no,
        progress.best_network.input_dim,
    ) == (6, 3, 3)
    assert rates_used == [1e-3, 1e-3, 1e-3, 5e-4, 5e-4, 2.5e-4]
    assert [epoch.learning_rate for epoch in progress.history] == [
        *rates_used[1:],
        2.5e-4,
    ]


def test_training_overlaps_slow_validation_without_wasted_epochs(data, monkeypatch):
    rates_used, fourth_epoch_started = [], Event()

    def fake_run_epoch(train_blocks, state, config, pos_weight, seed):
        rates_used.append(config.learning_rate)
        if seed[1] == 4:
            fourth_epoch_started.set()
        return (
            replace(TrainState.of(Network(seed[1])), steps=state.steps + 1),
            train_blocks.n_rows,
            1.0,
        )

    def slow_evaluate(val_blocks, network, pos_weight):
        assert fourth_epoch_started.wait(10)
        return Evaluation(1, 1 / network.input_dim)

    monkeypatch.setattr(training, "run_epoch", fake_run_epoch)
    monkeypatch.setattr(training, "evaluate", slow_evaluate)
    with data.blocks() as blocks:
        steps = list(training.train(blocks, blocks, 1.0, TrainingSettings(patience=8)))
    assert [(step.epoch_no, step.learner.steps) for step in steps] == [
        (n, n) for n in range(1, 10)
    ]
    assert [epoch.val_auc for epoch in steps[-1].history] == [
        1 / n for n in range(1, 10)
    ]
    assert rates_used == [1e-3] * 7 + [5e-4] * 2


def test_completed_epochs_are_yielded_before_failure_propagates(data, monkeypatch):
    yielded_epochs, epoch_failed = [], Event()

    def fake_run_epoch(train_blocks, state, config, pos_weight, seed):
        if seed[1] == 3:
            epoch_failed.set()
            raise OSError("The cluster is gone")
        return state, train_blocks.n_rows, 1.0

    monkeypatch.setattr(training, "run_epoch", fake_run_epoch)
    monkeypatch.setattr(
        training, "evaluate", lambda *_: epoch_failed.wait(10) and Evaluation()
    )
    with data.blocks() as blocks, pytest.raises(OSError, match="is gone"):
        for progress in training.train(blocks, blocks, 1.0, TrainingSettings()):
            yielded_epochs.append(progress.epoch_no)
    assert yielded_epochs == [1, 2]


def test_weights_are_independent_of_holdout_rows_and_partitioning(data):
    is_holdout = F.col("split_name") != "train"
    perturbed_df = data.split.rows.withColumns(
        {
            "label": F.when(is_holdout, 1 - F.col("label")).otherwise(F.col("label")),
            "tenure": F.when(is_holdout, 999).otherwise(F.col("tenure")),
            "contract": F.when(is_holdout, "Other").otherwise(F.col("contract")),
        }
    )
    perturbed_data = Datasets.fit(
        replace(data.split, rows=perturbed_df.repartition(5)), SUBSCRIBERS
    )
    expected, actual = (
        d.train_fixed(TrainingSettings(epochs=2)).network.values
        for d in (data, perturbed_data)
    )
    assert expected.tolist() == actual.tolist()


def test_range_bounds_are_computed_per_variant(data, as_if_large):
    def score_variants(block):
        return [block.inputs.dense[:, 0], block.inputs.dense[:, 0] + 100.0]

    with data.blocks("val") as blocks:
        bounds, shifted_bounds = validation._compute_range_bounds(
            blocks, score_variants, 2
        )
    assert len(bounds) > 3 and shifted_bounds == approx(bounds + 100)


def test_logistic_baseline_converges_to_zero_gradient(data):
    with data.blocks() as blocks:
        coefficients = fit_logistic(blocks, data.pos_weight)
    arrays = collect_as_arrays(data, "train")
    design_matrix = np.c_[arrays["vector"], np.ones(data.n_train)]
    labels = arrays["label"]
    probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
    residuals = np.where(labels, data.pos_weight, 1) * (probabilities - labels)
    gradient = residuals @ design_matrix / len(labels) + L2_PENALTY * np.append(
        coefficients[:-1], 0
    )
    assert np.abs(gradient).max() < 1e-11


def test_custom_stages_work_in_mllib_pipelines(data):
    train_df = data.split.part("train", "val")
    test_df = data.split.part("test")
    linear = Pipeline(
        stages=[FeatureEncoder(SUBSCRIBERS), LogisticRegression(maxIter=20)]
    )
    network = Pipeline(
        stages=[NetworkClassifier(SUBSCRIBERS, maxIter=8, stepSize=0.003)]
    )
    evaluator = BinaryClassificationEvaluator()
    linear_auc = evaluator.evaluate(linear.fit(train_df).transform(test_df))
    network_auc = evaluator.setRawPredictionCol("logit").evaluate(
        network.fit(train_df).transform(test_df)
    )
    assert network_auc > linear_auc - 0.03 > 0.7
