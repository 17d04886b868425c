"""Model comparison and feature importance for saved models on labelled data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.model.blocks import Block, Blocks
from staycast.model.churn_model import ChurnModel
from staycast.model.network import Inputs
from staycast.model.validation import evaluate_variants
from staycast.operators.cleaning import LABEL_COL
from staycast.operators.metrics import summarize, filter_valid_scores, weighted_loss
from staycast.operators.reshape import stack_rows
from staycast.operators.splits import SEED, with_random_keys
from staycast.sources.tables import create_small_df, stage_and_count

MODELS_PER_PASS = 8


def compare_models(labelled_df: DataFrame, models: Iterable[ChurnModel]) -> DataFrame:
    """Compute each model's loss, AUC and F1 on the same rows, with its AUC rank in ``position``.

    The loss weights positives by the negative-to-positive ratio of the evaluated rows.
    """
    models, summaries = iter(models), []
    while model_batch := list(islice(models, MODELS_PER_PASS)):
        logits_df = labelled_df
        for i, model in enumerate(model_batch):
            logits_df = model.features.encode(logits_df, f"of_{i}")
        logit_cols = {
            f"of_{i}": m.logit(F.col(f"of_{i}")) for i, m in enumerate(model_batch)
        }
        logits_df = logits_df.withColumns(logit_cols).select(LABEL_COL, *logit_cols)
        rows = [
            (F.lit(m.model_id).cast("bigint"), F.col(f"of_{i}"))
            for i, m in enumerate(model_batch)
        ]
        scored_df = stack_rows(logits_df, ["model_id", "logit"], rows, [LABEL_COL])
        summaries.append(summarize(filter_valid_scores(scored_df), ["model_id"]))
    if not summaries:
        raise ValueError("There is no model to compare")
    loss = weighted_loss(F.try_divide("n_negative", "n_positive"))
    # An unpartitioned window is safe here because there is only one row per model.
    auc_rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), "model_id"))
    return reduce(DataFrame.unionByName, summaries).select(
        "model_id",
        "n_rows",
        loss.alias("loss"),
        "auc",
        "f1",
        auc_rank.alias("position"),
    )


def permutation_importance(
    labelled_df: DataFrame, model: ChurnModel, seed: int = SEED
) -> DataFrame:
    """Compute the drop in exact AUC when each feature's values are permuted across rows.

    Rows are randomly partitioned into blocks once, and each feature is permuted within each block.
    This gives a table-wide permutation in which any row can receive any other row's value, and
    requires only one shuffle for all features.
    """
    feature_names = model.features.features()
    network = model.network

    def score_permutations(block: Block) -> Iterator[np.ndarray]:
        rng = np.random.default_rng([seed, block.number])
        inputs = Inputs(block.inputs.dense.copy(), block.inputs.hot.copy())
        yield network.logits(inputs)
        for feature in (*inputs.dense.T, *inputs.hot.T):
            original = feature.copy()
            rng.shuffle(feature)
            yield network.logits(inputs)
            feature[:] = original

    keyed_df, n_rows = stage_and_count(
        with_random_keys(labelled_df.select(*feature_names, LABEL_COL), seed)
    )
    with Blocks(keyed_df, model.features, n_rows) as blocks:
        baseline, *permuted = evaluate_variants(
            blocks, score_permutations, len(feature_names) + 1
        )
    return create_small_df(
        labelled_df.sparkSession,
        [
            (name, baseline.auc, result.auc)
            for name, result in zip(feature_names, permuted)
        ],
        "feature string, base_auc double, scrambled_auc double",
    ).withColumn("auc_drop", F.col("base_auc") - F.col("scrambled_auc"))
