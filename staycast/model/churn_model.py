"""Persistence and scoring for a trained network and its feature state."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staycast.model.blocks import to_inputs
from staycast.model.network import Network, tensor_shapes
from staycast.operators.cleaning import clean
from staycast.operators.features import SLOT_FIELDS, FeatureState, Slot
from staycast.operators.metrics import with_predictions
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable, create_small_df
from staycast.spec import TableSpec

MODEL_FIELDS = (
    "model_id bigint, saved_at timestamp_ntz, input_dim int, dropout double, "
    f"val_auc double, test_auc double, slots array<struct<{SLOT_FIELDS}>>, "
    "tensors array<struct<tensor_name string, shape array<int>, weights array<float>>>"
)


@dataclass(frozen=True)
class ChurnModel:
    """A trained model, saved as one table row to keep its weights and feature state in sync."""

    model_id: int
    features: FeatureState
    network: Network
    dropout: float
    val_auc: float | None = None
    test_auc: float | None = None

    def __post_init__(self):
        if self.features.width != self.network.input_dim:
            raise ValueError(
                f"Model {self.model_id} has input_dim {self.network.input_dim} "
                f"but {self.features.width} slots"
            )

    @classmethod
    def trained(
        cls,
        features: FeatureState,
        network: Network,
        dropout: float,
        val_auc: float | None = None,
    ) -> ChurnModel:
        """Create a model whose ID is a hash of its weights, so reruns produce the same ID."""
        digest = hashlib.blake2b(network.values.tobytes(), digest_size=6).digest()
        return cls(int.from_bytes(digest, "big"), features, network, dropout, val_auc)

    @classmethod
    def from_row(cls, row: Row) -> ChurnModel:
        """Deserialize a model, validating that its input_dim, slots and tensor shapes match."""
        tensors = {}
        for tensor in row.tensors:
            if len(tensor.weights) != math.prod(tensor.shape):
                raise ValueError(
                    f"The weights of {tensor.tensor_name} do not fill {tensor.shape}"
                )
            tensors[tensor.tensor_name] = np.float32(tensor.weights).reshape(
                tensor.shape
            )
        return cls(
            row.model_id,
            FeatureState(tuple(Slot(**slot.asDict()) for slot in row.slots)),
            Network.from_tensors(row.input_dim, tensors),
            row.dropout,
            getattr(row, "val_auc", None),
            getattr(row, "test_auc", None),
        )

    @classmethod
    def load(cls, spark: SparkSession, source: ChurnModel | Source) -> ChurnModel:
        """Load the model that ``save`` wrote to a folder, or the latest one in a model table."""
        if isinstance(source, ChurnModel):
            return source
        latest_row = (
            read_source(spark, source)
            .orderBy(F.desc("saved_at"), F.desc("model_id"))
            .first()
        )
        if latest_row is None:
            raise ValueError("There is no saved model")
        return cls.from_row(latest_row)

    @classmethod
    def load_each(cls, models_df: DataFrame) -> Iterator[ChurnModel]:
        """Lazily load every model in a model table."""
        return map(cls.from_row, models_df.toLocalIterator())

    def save(self, folder: Folder, tag: str = "") -> None:
        """Save the model as the folder's current version, retaining earlier versions."""
        VersionedTable(folder).write(self.to_frame(folder.spark), tag)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame with the current UTC timestamp."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        metadata = (
            self.model_id,
            now,
            self.features.width,
            self.dropout,
            self.val_auc,
            self.test_auc,
        )
        tensors = [
            (name, t.shape, t.ravel()) for name, t in self.network.tensors.items()
        ]
        return create_small_df(
            spark, [(*metadata, list(self.features.slots), tensors)], MODEL_FIELDS
        )

    def logit(self, encoded: Column) -> Column:
        """Return the logit for a ``FeatureState.encode`` column, or null for incomplete rows."""
        network = self.network

        def logit(dense: pa.Array, hot: pa.Array, is_complete: pa.Array) -> pa.Array:
            logits = network.logits(to_inputs(dense, hot))
            return pa.array(logits, mask=~is_complete.to_numpy(zero_copy_only=False))

        # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on it.
        logit_udf = F.arrow_udf(logit, DoubleType()).asNondeterministic()
        return logit_udf(encoded["dense"], encoded["hot"], encoded["is_complete"])

    def with_logit(self, cleaned_df: DataFrame, output_col: str = "logit") -> DataFrame:
        """Add a logit column to cleaned rows."""
        return self.features.encode(cleaned_df, output_col).withColumn(
            output_col, self.logit(F.col(output_col))
        )

    def score_cleaned(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``model_id``, ``logit``, ``probability`` and ``prediction`` to cleaned rows."""
        tagged_df = cleaned_df.withColumn(
            "model_id", F.lit(self.model_id).cast("bigint")
        )
        return with_predictions(self.with_logit(tagged_df))

    def score(self, raw_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Clean and score a raw batch or streaming DataFrame, leaving its keys unchanged."""
        return self.score_cleaned(clean(raw_df, spec, leave=spec.key))


def export_models(models_df: DataFrame, folder: Folder) -> DataFrame:
    """Write a model table partitioned by model, then read it back and return it.

    Each ``model=<id>`` partition can be passed to ``ChurnModel.load``. Nothing is written if any
    model's slots or tensors do not match its input_dim.
    """
    size_check = (
        "size(t.weights) = aggregate(t.shape, 1L, (product, size) -> product * size)"
    )
    conditions = ["size(slots) = input_dim"]
    for name, shape in tensor_shapes(0).items():
        dims = ", ".join(str(dim or "input_dim") for dim in shape)
        tensor_check = (
            f"t.tensor_name = '{name}' AND t.shape = array({dims}) AND {size_check}"
        )
        conditions.append(f"exists(tensors, t -> {tensor_check})")
    is_valid = " AND ".join(conditions)
    if (
        invalid_row := models_df.filter(~F.expr(is_valid).eqNullSafe(True))
        .select("model_id")
        .first()
    ):
        raise ValueError(
            f"The slots or tensors of model {invalid_row.model_id} do not fit its input_dim"
        )
    empty_df = create_small_df(folder.spark, [], MODEL_FIELDS)
    aligned_df = empty_df.unionByName(models_df, allowMissingColumns=True).select(
        *empty_df.columns
    )
    VersionedTable(folder).write(
        aligned_df.withColumn("model", F.col("model_id")), partition_by=["model"]
    )
    return VersionedTable(folder, aligned_df.schema).read().drop("model")


def describe_tensors(models_df: DataFrame) -> DataFrame:
    """Return one row per model and tensor, with an order-sensitive checksum of the weights."""
    tensors_df = models_df.select(
        "model_id", "input_dim", "dropout", F.inline("tensors")
    )
    checksum_terms = F.transform(
        "weights", lambda weight, i: (i + 1) * F.abs(weight.cast("double"))
    )
    return tensors_df.select(
        "model_id",
        "tensor_name",
        "input_dim",
        "dropout",
        F.array_join(F.col("shape").cast("array<string>"), "x").alias("shape"),
        F.size("weights").cast("bigint").alias("n_weights"),
        F.aggregate(checksum_terms, F.lit(0.0), lambda acc, x: acc + x).alias(
            "checksum"
        ),
    )
