"""Online training: incrementally update a saved network as labelled data arrives."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.model.blocks import Block, Blocks
from staycast.model.churn_model import ChurnModel
from staycast.model.descent import TrainState, OptimizerConfig
from staycast.model.training import run_epoch
from staycast.model.validation import evaluate_variants
from staycast.operators.cleaning import LABEL_COL, usable_rows
from staycast.operators.splits import SEED, with_random_keys
from staycast.session import run_concurrently
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source
from staycast.sources.tables import KeyedTable, VersionedTable, create_small_df
from staycast.streaming.feed import (
    TriggerConfig,
    format_batch_tag,
    deduplicate_updates,
    read_updates,
)
from staycast.subscribers import SUBSCRIBERS

LOG_SCHEMA = (
    "batch_no bigint, n_rows bigint, n_positive bigint, n_rows_so_far bigint, pos_weight double, "
    "base_loss double, base_auc double, online_loss double, online_auc double, "
    "train_loss double, base_model_id bigint, model_id bigint"
)
STATE_SCHEMA = (
    "base_model_id bigint, n_rows bigint, n_positive bigint, learner array<double>"
)


class OnlineTraining:
    """Prequential (test-then-train) learning that trains on each labelled micro-batch once.

    The output folder holds the current ``model``, a ``log`` that compares it with the frozen base
    model on unseen rows, and the ``state`` to resume from. The state is written last, so an
    interrupted batch is replayed deterministically from the previous state, and a completed batch
    is never trained on twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: ChurnModel | Source,
        output: str,
        rule: OptimizerConfig = OptimizerConfig(),
    ):
        self.spark = spark
        self.base = ChurnModel.load(spark, model)
        self.rule = replace(rule, dropout=self.base.dropout)
        self.folder = Folder(spark, output)
        self.log = KeyedTable(self.folder / "log", ["batch_no"])
        self.state = VersionedTable(self.folder / "state")

    def start(
        self, feed: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start training on the change feed, resuming from the checkpoint if there is one."""
        valid_df = usable_rows(read_updates(self.spark, feed, trigger), SUBSCRIBERS)
        deduped_df = deduplicate_updates(
            valid_df.select("update_id", *SUBSCRIBERS.features, LABEL_COL)
        )
        keyed_df = with_random_keys(deduped_df, distinct=True)
        return trigger.start(
            keyed_df.writeStream.foreachBatch(self.take_batch), self.folder
        )

    def read_log(self) -> DataFrame:
        """Read the training log, which has one row per non-empty batch."""
        return (
            self.log.read()
            if self.log.exists()
            else create_small_df(self.spark, [], LOG_SCHEMA)
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Train on a batch of valid rows with random keys, unless it is already committed."""
        batch_df.persist()
        try:
            # Skipped batches must also be consumed, so the state store records their update ids.
            n_rows, n_positive = batch_df.agg(F.count("*"), F.sum(LABEL_COL)).first()
            if n_rows and not self.state.has(format_batch_tag(batch_id)):
                with Blocks(batch_df, self.base.features, n_rows) as blocks:
                    self._learn(blocks, n_positive, batch_id)
        finally:
            batch_df.unpersist()

    def _learn(self, blocks: Blocks, n_positive: int, batch_id: int) -> None:
        train_state, prev_rows, prev_positives = self._restore()
        total_rows = prev_rows + blocks.n_rows
        total_positives = prev_positives + n_positive
        pos_weight = max(total_rows - total_positives, 1) / max(total_positives, 1)
        networks = (self.base.network, train_state.network)

        def compute_logits(block: Block) -> list[np.ndarray]:
            return [network.logits(block.inputs) for network in networks]

        (base_metrics, online_metrics), (train_state, _, train_loss) = run_concurrently(
            self.spark,
            lambda: evaluate_variants(
                blocks, compute_logits, len(networks), pos_weight
            ),
            lambda: run_epoch(
                blocks, train_state, self.rule, pos_weight, (SEED, batch_id)
            ),
        )

        tag = format_batch_tag(batch_id)
        model = ChurnModel.trained(
            self.base.features, train_state.network, self.base.dropout
        )
        log_row = (
            *(batch_id, blocks.n_rows, n_positive, total_rows, pos_weight),
            *(
                base_metrics.loss,
                base_metrics.auc,
                online_metrics.loss,
                online_metrics.auc,
            ),
            *(train_loss, self.base.model_id, model.model_id),
        )
        run_concurrently(
            self.spark,
            lambda: model.save(self.folder / "model", tag),
            lambda: self.log.upsert(
                create_small_df(self.spark, [log_row], LOG_SCHEMA), tag
            ),
        )
        state_row = (
            self.base.model_id,
            total_rows,
            total_positives,
            train_state.to_vector(),
        )
        self.state.write(create_small_df(self.spark, [state_row], STATE_SCHEMA), tag)

    def _restore(self) -> tuple[TrainState, int, int]:
        """Load the last committed training state and its cumulative row and positive counts."""
        if not self.state.exists():
            return TrainState.of(self.base.network), 0, 0
        state_row = self.state.read().first()
        if state_row.base_model_id != self.base.model_id:
            raise ValueError(
                f"{self.folder.path} goes on from model {state_row.base_model_id}"
            )
        train_state = TrainState.from_vector(
            self.base.features.width, np.array(state_row.learner)
        )
        return train_state, state_row.n_rows, state_row.n_positive
