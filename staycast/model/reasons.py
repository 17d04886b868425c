"""Churn reason codes: the features that raise an account's score relative to reference values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import collection_literal
from staycast.functions.scores import sigmoid
from staycast.model.blocks import to_inputs
from staycast.model.churn_model import ChurnModel
from staycast.model.network import Inputs
from staycast.operators.cleaning import clean
from staycast.operators.features import BINARY, CATEGORICAL, NUMERIC, FeatureState
from staycast.operators.profiles import tally
from staycast.operators.reshape import filter_without_pushdown
from staycast.spec import TableSpec

MIN_EFFECT = 1e-6


def top_reasons(
    accounts: DataFrame, model: ChurnModel, spec: TableSpec, count: int = 3
) -> DataFrame:
    """Return the top ``count`` reasons per complete raw row, with ``position`` and ``effect``.

    A feature's effect is the drop in the logit when only that feature is set to its reference
    value: the model's mean for numeric features, otherwise the mode across the accounts. Effects
    tied to nine decimals are in column order. The accounts are scanned twice and not shuffled.
    """
    state, network = model.features, model.network
    complete = filter_without_pushdown(
        clean(accounts, spec, leave=spec.key), state.is_complete
    )
    ref_values = _compute_reference_values(complete, state)

    def compute_ablation_logits(dense: pa.Array, hot: pa.Array) -> pa.Array:
        """Return each row's logits with one feature ablated at a time, then its original logit."""
        inputs = to_inputs(dense, hot)
        logits = np.repeat(network.logits(inputs)[:, None], len(ref_values) + 1, axis=1)
        for idx, (values, ref_value) in enumerate(
            zip((*inputs.dense.T, *inputs.hot.T), ref_values)
        ):
            rows = np.flatnonzero(values != ref_value)
            ablated = Inputs(inputs.dense[rows], inputs.hot[rows])
            (*ablated.dense.T, *ablated.hot.T)[idx][:] = ref_value
            logits[rows, idx] = network.logits(ablated)
        return pa.ListArray.from_arrays(
            np.arange(0, logits.size + 1, logits.shape[1]), logits.ravel()
        )

    ablation_udf = F.arrow_udf(
        compute_ablation_logits, "array<double>"
    ).asNondeterministic()
    scored = state.encode(complete, "_logits")
    scored = scored.select(
        *spec.key, ablation_udf("_logits.dense", "_logits.hot").alias("logits")
    )
    original_logit = F.element_at("logits", -1)
    features = [
        {"place": accounts.columns.index(name), "name": name}
        for name in state.features()
    ]

    def build_reason(feature, idx):
        effect = original_logit - F.get("logits", idx)
        return F.struct(
            -F.round(effect, 9), feature.alias("feature"), effect.alias("effect")
        )

    reasons = F.transform(
        collection_literal(features, "array<struct<place: int, name: string>>"),
        build_reason,
    )
    ranked = F.sort_array(
        F.filter(reasons, lambda reason: reason["effect"] > MIN_EFFECT)
    )
    exploded = F.posexplode(F.slice(ranked, 1, count))
    return scored.select(*spec.key, original_logit.alias("logit"), exploded).select(
        *spec.key,
        (F.col("pos") + 1).alias("position"),
        F.col("col.feature.name").alias("feature"),
        "col.effect",
        sigmoid(F.col("logit")).alias("probability"),
    )


def _compute_reference_values(complete: DataFrame, state: FeatureState) -> list[float]:
    """Return each feature's encoded reference value. Mode ties break ascending, nulls last."""
    binary = state.features(BINARY)
    categorical = state.features(CATEGORICAL)
    binary_value = F.when(
        F.col("feature").isin(binary), F.col("category").try_cast("double")
    )
    sort_key = F.struct(
        -F.col("n_rows"), F.isnull("category"), binary_value, "category"
    )
    counts = tally(complete, binary + categorical).groupBy("feature")
    modes = dict(counts.agg(F.min_by("category", sort_key)).collect())
    slot_indices = {
        (slot.feature, slot.category): idx for idx, slot in enumerate(state.slots)
    }
    return [
        *(0.0 for _ in state.features(NUMERIC)),
        *(float(modes.get(name, 0)) for name in binary),
        *(slot_indices.get((name, modes.get(name)), -1) for name in categorical),
    ]
