"""Distributed network training using local updates and model averaging.

In each epoch every block of rows starts from the same weights and takes its own mini-batch steps.
The blocks' weights, running statistics and optimizer moments are then averaged, weighted by row
count (McMahan et al., 2017; Stich, 2019). With one block this is plain mini-batch training. Rows
stay on the executors; only weights and metrics are collected.
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, wait
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np

from staycast.model.blocks import Block, Blocks
from staycast.model.descent import TrainState, OptimizerConfig, train_blocks
from staycast.model.network import Network
from staycast.model.validation import Evaluation, evaluate
from staycast.operators.splits import SEED
from staycast.session import background

log = logging.getLogger(__name__)

# Validation runs in three stages, and each may wait a full epoch for a free core.
MAX_EPOCHS_AHEAD = 3


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and data split settings.

    Attributes:
        rule: Optimizer config for each batch update, including the initial learning rate.
        epochs: Maximum number of epochs.
        patience: Stop early after this many consecutive epochs without a higher validation AUC.
        plateau_patience: Halve the learning rate once more than this many consecutive epochs fail
            to reduce the validation loss by the fraction ``plateau_gain``.
        seed: Random seed for the split, weight initialization, row order and dropout.
        test_share: Fraction of usable rows held out for the final test.
        val_share: Fraction of usable rows used to select the best epoch.
        blocks: Number of blocks trained in parallel and averaged; this affects the final weights.
            If 0, use one per 2,000 rows, up to 8. In either case, more are used if a block would
            exceed 250,000 rows.
    """

    rule: OptimizerConfig = OptimizerConfig()
    epochs: int = 100
    patience: int = 15
    plateau_patience: int = 5
    plateau_gain: float = 1e-4
    seed: int = SEED
    test_share: float = 0.2
    val_share: float = 0.2
    blocks: int = 0

    def __post_init__(self):
        if min(self.epochs, self.patience) < 1:
            raise ValueError("The epochs and the patience must both be at least 1")


class EpochRecord(NamedTuple):
    """One epoch's entry in the training history.

    ``start_no`` is the job's attempt number. ``learning_rate`` is recorded after any halving.
    """

    epoch_no: int
    start_no: int
    n_train: int
    train_loss: float | None = None
    val_loss: float | None = None
    val_auc: float | None = None
    val_f1: float | None = None
    learning_rate: float | None = None


EPOCH_FIELDS = (
    "epoch_no int, start_no int, n_train bigint, train_loss double, "
    "val_loss double, val_auc double, val_f1 double, learning_rate double"
)


@dataclass(frozen=True)
class Checkpoint:
    """State needed to resume a run. Learning rate and early stopping derive from the history."""

    learner: TrainState
    best_network: Network
    history: tuple[EpochRecord, ...] = ()

    @classmethod
    def starting_from(cls, network: Network) -> Checkpoint:
        """Create an initial checkpoint with no completed epochs."""
        return cls(TrainState.of(network), network)

    @property
    def epoch_no(self) -> int:
        """The number of completed epochs."""
        return self.history[-1].epoch_no if self.history else 0

    @property
    def best(self) -> EpochRecord:
        """The epoch that produced ``best_network``."""
        return best_epoch(self.history)

    def is_finished(self, settings: TrainingSettings) -> bool:
        """Return whether the epoch limit or the early stopping criterion has been reached."""
        epochs_since_best = self.epoch_no - self.best.epoch_no if self.history else 0
        return (
            self.epoch_no >= settings.epochs or epochs_since_best >= settings.patience
        )

    def learning_rate(self, settings: TrainingSettings) -> float:
        """Return the learning rate for the next epoch."""
        return (
            self.history[-1].learning_rate
            if self.history
            else settings.rule.learning_rate
        )

    def after(
        self,
        epoch: EpochRecord,
        learner: TrainState,
        quality: Evaluation,
        settings: TrainingSettings,
    ) -> Checkpoint:
        """Return a new checkpoint with an epoch's training state and validation metrics."""
        losses = [*(record.val_loss for record in self.history), quality.loss]
        epoch = epoch._replace(
            val_loss=quality.loss,
            val_auc=quality.auc,
            val_f1=quality.f1,
            learning_rate=next_learning_rate(losses, settings),
        )
        history = (*self.history, epoch)
        best_network = (
            learner.network if best_epoch(history) is epoch else self.best_network
        )
        return Checkpoint(learner, best_network, history)


def auc_sort_key(auc: float | None) -> float:
    """Return a sort key that ranks an undefined AUC lowest."""
    return -1.0 if auc is None else auc


def best_epoch(history: Sequence[EpochRecord]) -> EpochRecord:
    """Return the earliest epoch with the highest validation AUC."""
    return max(history, key=lambda epoch: auc_sort_key(epoch.val_auc))


def next_learning_rate(
    val_losses: Sequence[float | None], settings: TrainingSettings
) -> float:
    """Compute the next epoch's learning rate, halving it at each validation loss plateau."""
    lr = settings.rule.learning_rate
    best_loss = math.inf
    n_bad_epochs = 0
    for loss in val_losses:
        n_bad_epochs += 1
        if loss is not None and loss < best_loss * (1 - settings.plateau_gain):
            best_loss, n_bad_epochs = loss, 0
        elif n_bad_epochs > settings.plateau_patience:
            lr, n_bad_epochs = lr / 2, 0
    return lr


def run_epoch(
    rows: Blocks,
    learner: TrainState,
    rule: OptimizerConfig,
    pos_weight: float,
    seed: Sequence[int],
) -> tuple[TrainState, int, float]:
    """Train for one epoch and return the new state, the row count and the mean loss."""

    def compute_local_updates(blocks: Sequence[Block]) -> Iterator[np.ndarray]:
        seeded_blocks = [
            (block.inputs, block.labels, np.random.default_rng([*seed, block.number]))
            for block in blocks
        ]
        results = train_blocks(learner, seeded_blocks, rule, pos_weight)
        for block, (local_state, loss) in zip(blocks, results):
            yield np.append(
                local_state.to_vector() * len(block.labels), [len(block.labels), loss]
            )

    totals = rows.add_up_together(compute_local_updates, len(learner.to_vector()) + 2)
    if not np.isfinite(totals).all():
        raise ValueError("The network has diverged: its weights are not all finite")
    n_seen, loss = totals[-2:].tolist()
    return (
        TrainState.from_vector(rows.width, totals[:-2] / n_seen),
        int(n_seen),
        loss / n_seen,
    )


def fit(rows: Blocks, pos_weight: float, settings: TrainingSettings) -> Network:
    """Train from scratch for ``settings.epochs`` at a fixed learning rate, without validation."""
    learner = TrainState.of(Network.fresh(rows.width, settings.seed))
    for epoch_no in range(1, settings.epochs + 1):
        seed = (settings.seed, epoch_no)
        learner, _, _ = run_epoch(rows, learner, settings.rule, pos_weight, seed)
    return learner.network


def train(
    rows: Blocks,
    val: Blocks,
    pos_weight: float,
    settings: TrainingSettings,
    start: Checkpoint | None = None,
) -> Iterator[Checkpoint]:
    """Train with validation, learning rate decay and early stopping; yield a checkpoint per epoch.

    Resuming from a checkpoint exactly reproduces the uninterrupted run. If even the worst-case
    result of the pending validations could neither halve the learning rate nor stop training, the
    next epoch starts without waiting for them. They then run on cores that training leaves idle.
    """
    checkpoint = start or Checkpoint.starting_from(
        Network.fresh(rows.width, settings.seed)
    )
    start_no = checkpoint.history[-1].start_no + 1 if checkpoint.epoch_no else 1

    def run_next_epoch(previous: Checkpoint) -> tuple[TrainState, int, float]:
        opt_config = replace(
            settings.rule, learning_rate=previous.learning_rate(settings)
        )
        return run_epoch(
            rows,
            previous.learner,
            opt_config,
            pos_weight,
            (settings.seed, previous.epoch_no + 1),
        )

    with background(rows.spark) as submit:
        epoch_future, pending_evals = None, deque()
        while not checkpoint.is_finished(settings):
            worst_case = checkpoint
            for record, learner, _ in pending_evals:
                worst_case = worst_case.after(record, learner, Evaluation(), settings)
            lr_unchanged = worst_case.learning_rate(
                settings
            ) == checkpoint.learning_rate(settings)
            can_start_epoch = lr_unchanged and not worst_case.is_finished(settings)
            if (
                can_start_epoch
                and not epoch_future
                and len(pending_evals) <= MAX_EPOCHS_AHEAD
            ):
                epoch_future = submit(partial(run_next_epoch, worst_case))

            oldest_eval = pending_evals[0][-1] if pending_evals else None
            wait(filter(None, (epoch_future, oldest_eval)), return_when=FIRST_COMPLETED)
            # Propagate an epoch's failure only after all earlier checkpoints have been yielded.
            if oldest_eval and (oldest_eval.done() or epoch_future.exception()):
                record, learner, eval_future = pending_evals.popleft()
                checkpoint = checkpoint.after(
                    record, learner, eval_future.result(), settings
                )
                log.info("%s", checkpoint.history[-1])
                yield checkpoint
            else:
                (learner, n_seen, loss), epoch_future = epoch_future.result(), None
                record = EpochRecord(worst_case.epoch_no + 1, start_no, n_seen, loss)
                eval_future = submit(
                    partial(evaluate, val, learner.network, pos_weight)
                )
                pending_evals.append((record, learner, eval_future))


def train_to_end(
    rows: Blocks,
    val: Blocks,
    pos_weight: float,
    settings: TrainingSettings,
    start: Checkpoint | None = None,
) -> Checkpoint:
    """Run ``train`` to completion and return the final checkpoint."""
    return deque(
        chain([start], train(rows, val, pos_weight, settings, start)), maxlen=1
    ).pop()
