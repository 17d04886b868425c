"""Training, validation and test datasets."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from staycast.model import training
from staycast.model.blocks import Blocks
from staycast.model.churn_model import ChurnModel
from staycast.model.training import Checkpoint, TrainingSettings
from staycast.model.validation import Evaluation, evaluate
from staycast.operators.cleaning import LABEL_COL, usable_rows
from staycast.operators.features import FeatureState
from staycast.operators.splits import TEST, TRAIN, VAL, Part, Split, stratified_split
from staycast.spec import TableSpec


@dataclass(frozen=True)
class Datasets:
    """A split of the usable rows, the parts used for training, and the fitted feature state."""

    split: Split
    features: FeatureState
    train_parts: tuple[Part, ...] = (TRAIN,)

    @classmethod
    def fit(
        cls, split: Split, spec: TableSpec, train_parts: tuple[Part, ...] = (TRAIN,)
    ) -> Datasets:
        """Fit the features on the training parts only, to avoid data leakage."""
        return cls(split, FeatureState.fit(split.part(*train_parts), spec), train_parts)

    @classmethod
    def of_export(
        cls,
        export_df: DataFrame,
        spec: TableSpec,
        settings: TrainingSettings = TrainingSettings(),
    ) -> Datasets:
        """Split a raw export's usable rows by the configured fractions and fit the features."""
        return cls.fit(split_by_settings(usable_rows(export_df, spec), settings), spec)

    @classmethod
    def without_test(
        cls, usable_df: DataFrame, spec: TableSpec, settings: TrainingSettings
    ) -> Datasets:
        """Split usable rows into train and val only, for a model that is tested elsewhere."""
        labelled_df = usable_df.select(*spec.features, LABEL_COL)
        return cls.fit(
            split_by_settings(labelled_df, replace(settings, test_share=0)), spec
        )

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return self.split.size(*self.train_parts)

    @property
    def pos_weight(self) -> float:
        """The loss weight of the positive class, computed from the training rows."""
        return positive_class_weight(
            *[self.split.class_size(label, *self.train_parts) for label in (0, 1)]
        )

    def blocks(self, *parts: Part, count: int = 0) -> Blocks:
        """Pack the given parts (the training parts by default) into cached blocks."""
        parts = parts or self.train_parts
        return Blocks(
            self.split.part(*parts), self.features, self.split.size(*parts), count
        )

    def train_fixed(self, settings: TrainingSettings) -> ChurnModel:
        """Train a new model for exactly ``settings.epochs`` epochs, without validation."""
        with self.blocks(count=settings.blocks) as train_blocks:
            network = training.fit(train_blocks, self.pos_weight, settings)
        return ChurnModel.trained(self.features, network, settings.rule.dropout)

    def train_validated(self, settings: TrainingSettings) -> ChurnModel:
        """Train a new model with validation and keep the weights from its best epoch."""
        with self.blocks(count=settings.blocks) as train_blocks, self.blocks(
            VAL
        ) as val_blocks:
            checkpoint = training.train_to_end(
                train_blocks, val_blocks, self.pos_weight, settings
            )
        return self.best_model(checkpoint, settings)

    def best_model(
        self, checkpoint: Checkpoint, settings: TrainingSettings
    ) -> ChurnModel:
        """Build a model from the checkpoint's best epoch, leaving ``test_auc`` unset."""
        dropout = settings.rule.dropout
        val_auc = checkpoint.best.val_auc
        return ChurnModel.trained(
            self.features, checkpoint.best_network, dropout, val_auc
        )

    def evaluate(self, model: ChurnModel, part: Part) -> Evaluation:
        """Evaluate a model on one part of the split. The model must use this feature state."""
        with self.blocks(part) as blocks:
            return evaluate(blocks, model.network, self.pos_weight)


def split_by_settings(usable_df: DataFrame, settings: TrainingSettings) -> Split:
    """Create a stratified split of usable rows using the configured fractions and seed."""
    return stratified_split(
        usable_df, LABEL_COL, settings.test_share, settings.val_share, settings.seed
    )


def validate_split(split: Split) -> None:
    """Raise a ValueError if the training set is missing a class or any set is empty."""
    positive_class_weight(*[split.class_size(label, TRAIN) for label in (0, 1)])
    if empty_parts := [part for part in (VAL, TEST) if not split.size(part)]:
        raise ValueError(f"The shares leave the {empty_parts[0]} set empty")


def positive_class_weight(n_negative: int, n_positive: int) -> float:
    """Return the positive class weight that balances the two classes in the loss."""
    if not n_negative or not n_positive:
        raise ValueError(
            f"Training needs both classes, but there are {n_negative} usable negative "
            f"and {n_positive} usable positive rows to learn from"
        )
    return n_negative / n_positive
