"""Model experiments: a quick fit, grid search, cross-validation and a logistic regression baseline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.model import training
from staycast.model.baseline import fit_logistic
from staycast.model.blocks import Blocks
from staycast.model.datasets import Datasets, positive_class_weight
from staycast.model.training import TrainingSettings
from staycast.operators.cleaning import LABEL_COL, usable_rows
from staycast.operators.features import FeatureState
from staycast.operators.splits import DRAW, TEST, VAL, stratified_folds
from staycast.session import run_concurrently
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable, create_small_df, stage
from staycast.spec import TableSpec
from staycast.subscribers import SUBSCRIBERS

SHORT_RUN_SETTINGS = TrainingSettings(epochs=5)

TRIAL_SCHEMA = (
    "trial_no int, learning_rate double, dropout double, n_train bigint, n_val bigint, "
    "best_epoch int, val_auc double, is_chosen boolean, test_auc double"
)
FOLD_SCHEMA = "fold int, n_train bigint, n_held_out bigint, n_positive bigint, auc double, f1 double"


def fit_and_score(
    export: DataFrame,
    settings: TrainingSettings = SHORT_RUN_SETTINGS,
    spec: TableSpec = SUBSCRIBERS,
) -> DataFrame:
    """Fit on the training split for a fixed number of epochs, then score all three splits."""
    datasets = Datasets.of_export(export, spec, settings)
    scored_df = datasets.train_fixed(settings).score_cleaned(datasets.split.rows)
    return scored_df.select(
        *spec.key, LABEL_COL, "split_name", "probability", "prediction"
    )


def search_settings(
    spark: SparkSession,
    source: Source,
    output: str,
    learning_rates: Sequence[float] = (0.001, 0.003),
    dropouts: Sequence[float] = (0.1, 0.3),
    settings: TrainingSettings = SHORT_RUN_SETTINGS,
    spec: TableSpec = SUBSCRIBERS,
) -> DataFrame:
    """Grid search learning rate and dropout on one split, selecting by validation AUC.

    Trials run concurrently on the same cached blocks. Only the best is evaluated on the test set.
    Saves the best model to ``model``, writes one row per trial to ``trials`` and returns those rows.
    """
    datasets = Datasets.of_export(read_source(spark, source), spec, settings)
    trials = [
        replace(
            settings, rule=replace(settings.rule, learning_rate=rate, dropout=dropout)
        )
        for rate, dropout in product(sorted(learning_rates), sorted(dropouts))
    ]
    with datasets.blocks(count=settings.blocks) as train_blocks, datasets.blocks(
        VAL
    ) as val_blocks:
        run_trial = partial(
            training.train_to_end, train_blocks, val_blocks, datasets.pos_weight
        )
        results = run_concurrently(
            spark, *[partial(run_trial, trial) for trial in trials]
        )

    best_index = max(
        range(len(trials)), key=lambda i: training.auc_sort_key(results[i].best.val_auc)
    )
    model = datasets.best_model(results[best_index], trials[best_index])
    test_auc = datasets.evaluate(model, TEST).auc
    folder = Folder(spark, output)
    replace(model, test_auc=test_auc).save(folder / "model")

    sizes = (datasets.n_train, datasets.split.size(VAL))
    trial_rows = []
    for i, (trial, result) in enumerate(zip(trials, results)):
        trial_fields = (i + 1, trial.rule.learning_rate, trial.rule.dropout)
        selection_fields = (True, test_auc) if i == best_index else (False, None)
        trial_rows.append(
            (
                *trial_fields,
                *sizes,
                result.best.epoch_no,
                result.best.val_auc,
                *selection_fields,
            )
        )
    return VersionedTable(folder / "trials").write(
        create_small_df(spark, trial_rows, TRIAL_SCHEMA)
    )


def cross_validate(
    export: DataFrame,
    folds: int = 5,
    settings: TrainingSettings = SHORT_RUN_SETTINGS,
    spec: TableSpec = SUBSCRIBERS,
) -> DataFrame:
    """Return AUC and F1 per stratified fold, fitting features, class weight and network on the rest."""
    split = stratified_folds(usable_rows(export, spec), LABEL_COL, folds, settings.seed)

    def evaluate_fold(fold: int) -> tuple:
        datasets = Datasets.fit(
            split, spec, tuple(other for other in split.sizes if other != fold)
        )
        metrics = datasets.evaluate(datasets.train_fixed(settings), fold)
        sizes = (datasets.n_train, split.size(fold), split.class_size(1, fold))
        return (fold, *sizes, metrics.auc, metrics.f1)

    fold_rows = run_concurrently(
        export.sparkSession, *[partial(evaluate_fold, fold) for fold in split.sizes]
    )
    return create_small_df(export.sparkSession, fold_rows, FOLD_SCHEMA)


def compute_baseline_odds_ratios(
    export: DataFrame, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Fit a logistic regression on all usable rows and return the odds ratio per feature slot.

    Slot -1 is the intercept.
    """
    spark = export.sparkSession
    usable_df = usable_rows(export, spec).select(*spec.features, LABEL_COL)
    # The fit does not depend on how rows are assigned to blocks, so hash row IDs to avoid a shuffle.
    keyed_df = stage(
        usable_df.withColumn(DRAW, F.xxhash64(F.monotonically_increasing_id()))
    )
    features, class_counts = run_concurrently(
        spark,
        lambda: FeatureState.fit(keyed_df, spec),
        lambda: dict(keyed_df.groupBy(LABEL_COL).count().collect()),
    )
    pos_weight = positive_class_weight(class_counts.get(0, 0), class_counts.get(1, 0))
    with Blocks(keyed_df, features, sum(class_counts.values())) as blocks:
        *odds_ratios, intercept = np.exp(fit_logistic(blocks, pos_weight)).tolist()
    slot_rows = [
        (i, slot.feature, slot.category, odds_ratios[i])
        for i, slot in enumerate(features.slots)
    ]
    return create_small_df(
        spark,
        [(-1, "intercept", None, intercept), *slot_rows],
        "slot int, feature string, category string, odds_ratio double",
    )
