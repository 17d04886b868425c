"""The feature encoder and the network as ``pyspark.ml`` stages, for use in a Pipeline.

Both stages expect cleaned rows. The encoder's vectors work with any MLlib classifier, the
classifier works with MLlib's evaluators and tuning tools, and a fitted Pipeline supports standard
ML persistence. If the input has a ``split_name`` column, both stages fit on its train split.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasOutputCol, HasSeed, HasStepSize
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.model.churn_model import ChurnModel
from staycast.model.datasets import Datasets, split_by_settings
from staycast.model.training import TrainingSettings
from staycast.operators.cleaning import LABEL_COL, is_usable
from staycast.operators.features import FeatureState, Slot
from staycast.operators.metrics import with_predictions
from staycast.operators.splits import TRAIN, Holdout, Split
from staycast.sources.folders import Folder
from staycast.spec import TableSpec

# The encoder's compact output column. Its metadata passes the feature slots to the classifier.
ENCODED_COL = "encoded"


class _StatePersistenceMixin(MLWritable, MLReadable):
    """Persists a model's fitted state as a table alongside its params."""

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_state(Folder(self.sparkSession, path) / "data")
        super().saveImpl(path)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> Model:
        instance = super().load(path)
        instance.load_state(Folder(self.sparkSession, path) / "data")
        return instance


class FeatureEncoder(Estimator, HasOutputCol):
    """Fits the feature state on the usable rows."""

    def __init__(self, spec: TableSpec, outputCol: str = "features"):
        super().__init__()
        self.spec = spec
        self._set(outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        if Holdout.column in dataset.columns:
            dataset = dataset.filter(F.col(Holdout.column) == TRAIN)
        state = FeatureState.fit(dataset.filter(is_usable(self.spec)), self.spec)
        return self._copyValues(FeatureEncoderModel(state))


class FeatureEncoderModel(Model, HasOutputCol, _StatePersistenceMixin):
    """Adds each row's features as ``encoded``, and as an MLlib vector, null if incomplete."""

    def __init__(self, state: FeatureState | None = None):
        super().__init__()
        self.state = state

    def save_state(self, folder: Folder) -> None:
        """Save the feature state."""
        self.state.save(folder)

    def load_state(self, folder: Folder) -> None:
        """Load a saved feature state."""
        self.state = FeatureState.load(folder)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        encoded = self.state.encode(dataset, ENCODED_COL)
        encoded = encoded.withMetadata(
            ENCODED_COL, {"slots": json.dumps(self.state.slots)}
        )
        as_vector = F.when(F.isnotnull(output_col), array_to_vector(F.col(output_col)))
        expanded = encoded.withColumn(
            output_col, self.state.expanded(F.col(ENCODED_COL))
        )
        return expanded.withColumn(output_col, as_vector)


class NetworkClassifier(Estimator, HasMaxIter, HasStepSize, HasSeed):
    """Trains the network with early stopping, fitting a feature state if no encoder is upstream.

    Input without ``split_name`` is split into train and val using the fraction in the settings.
    """

    dropout = Param(
        Params._dummy(), "dropout", "share of units dropped", TypeConverters.toFloat
    )

    def __init__(
        self, spec: TableSpec, settings: TrainingSettings = TrainingSettings(), **params
    ):
        super().__init__()
        self.spec, self.settings = spec, settings
        self._setDefault(
            maxIter=settings.epochs,
            stepSize=settings.rule.learning_rate,
            dropout=settings.rule.dropout,
            seed=settings.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NetworkClassificationModel:
        lr = self.getStepSize()
        dropout = self.getOrDefault("dropout")
        opt_config = replace(self.settings.rule, learning_rate=lr, dropout=dropout)
        settings = replace(
            self.settings,
            rule=opt_config,
            epochs=self.getMaxIter(),
            seed=self.getSeed(),
        )
        usable = dataset.filter(is_usable(self.spec))
        columns = [*self.spec.features, LABEL_COL]
        if Holdout.column in dataset.columns:
            split = Split.given(usable, LABEL_COL, columns, settings.seed)
        else:
            split = split_by_settings(
                usable.select(*columns), replace(settings, test_share=0)
            )
        state = _upstream_state(dataset)
        datasets = Datasets(split, state) if state else Datasets.fit(split, self.spec)
        return NetworkClassificationModel(datasets.train_validated(settings))


class NetworkClassificationModel(Model, _StatePersistenceMixin):
    """Adds ``model_id``, ``logit``, ``probability`` and ``prediction``."""

    def __init__(self, model: ChurnModel | None = None):
        super().__init__()
        self.model = model

    def save_state(self, folder: Folder) -> None:
        """Save the network and its feature state."""
        self.model.save(folder)

    def load_state(self, folder: Folder) -> None:
        """Load a saved network and its feature state."""
        self.model = ChurnModel.load(folder.spark, folder.path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if _upstream_state(dataset) != self.model.features:
            return self.model.score_cleaned(dataset)
        with_model_id = dataset.withColumn(
            "model_id", F.lit(self.model.model_id).cast("bigint")
        )
        return with_predictions(
            with_model_id.withColumn("logit", self.model.logit(F.col(ENCODED_COL)))
        )


def _upstream_state(dataset: DataFrame) -> FeatureState | None:
    slots = (
        dataset.schema[ENCODED_COL].metadata.get("slots")
        if ENCODED_COL in dataset.columns
        else None
    )
    return (
        FeatureState(tuple(Slot(*slot) for slot in json.loads(slots)))
        if slots
        else None
    )
