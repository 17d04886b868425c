"""Training jobs: train, evaluate and save a model from a raw export."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.model import training
from staycast.model.churn_model import ChurnModel
from staycast.model.datasets import Datasets, validate_split, split_by_settings
from staycast.model.saves import load_latest_checkpoint, save_checkpoint
from staycast.model.training import (
    EPOCH_FIELDS,
    EpochRecord,
    Checkpoint,
    TrainingSettings,
)
from staycast.model.validation import evaluate
from staycast.operators.cleaning import LABEL_COL, unusable_rows, usable_rows
from staycast.operators.features import FeatureState
from staycast.operators.metrics import class_report
from staycast.operators.splits import TEST, VAL, assign_holdout_splits, with_random_keys
from staycast.plans.datasets import quarantine_unusable_rows
from staycast.plans.runs import ensure_run_manifest
from staycast.session import run_concurrently
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable, create_small_df
from staycast.spec import TableSpec
from staycast.subscribers import CLASS_NAMES, SUBSCRIBERS

METRICS_SCHEMA = (
    "n_train bigint, n_val bigint, n_test bigint, n_unusable bigint, pos_weight double, "
    "input_dim int, epochs_run int, best_epoch int, val_auc double, test_auc double, test_f1 double"
)


class TrainingRun:
    """The artifacts that ``train_model`` writes to its output folder. ``metrics`` is written last."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.usable_rows = VersionedTable(folder / "usable_rows")
        self.unusable_rows = VersionedTable(folder / "unusable_rows")
        self.feature_state = VersionedTable(folder / "feature_state")
        self.saves = folder / "epochs"
        self.history = VersionedTable(folder / "history")
        self.class_report = VersionedTable(folder / "class_report")
        self.model = folder / "model"
        self.metrics = VersionedTable(folder / "metrics")


def train_model(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    spec: TableSpec = SUBSCRIBERS,
    pause_after: int | None = None,
) -> TrainingRun:
    """Split an export, train with early stopping, then evaluate and save the best epoch's weights.

    All state is checkpointed after each epoch. When restarted on the same output folder, the job
    reuses its split and features, resumes after the last completed epoch, and produces the same
    result as an uninterrupted run. It rejects a folder used with different input or settings.
    ``pause_after`` stops after the given epoch, so a long run can be spread over several sessions.
    """
    export = read_source(spark, source)
    run = TrainingRun(Folder(spark, output))
    spec.check(export)
    ensure_run_manifest(
        run.folder, source, settings=asdict(settings), features=spec.features
    )
    if run.metrics.exists():
        return run

    datasets, n_unusable = run_concurrently(
        spark,
        lambda: _load_or_prepare_datasets(run, export, spec, settings),
        lambda: _load_or_count_unusable_rows(run, export, spec),
    )
    checkpoint = load_latest_checkpoint(run.saves)
    capped_settings = replace(
        settings, epochs=min(pause_after or settings.epochs, settings.epochs)
    )
    with datasets.blocks(count=settings.blocks) as train_blocks, datasets.blocks(
        VAL
    ) as val_blocks:
        checkpoints = training.train(
            train_blocks,
            val_blocks,
            datasets.pos_weight,
            capped_settings,
            start=checkpoint,
        )
        for checkpoint in checkpoints:
            save_checkpoint(run.saves, checkpoint)
    if checkpoint.is_finished(settings):
        _evaluate_and_save(run, datasets, checkpoint, settings, n_unusable)
    return run


def fine_tune(
    spark: SparkSession,
    source: Source,
    model: ChurnModel | Source,
    output: str,
    settings: TrainingSettings = TrainingSettings(epochs=3),
    spec: TableSpec = SUBSCRIBERS,
) -> DataFrame:
    """Fine-tune a saved model on a newer export, keeping its feature slots and dropout rate.

    Epoch 0 is the base model, which is kept if no later epoch improves on it. Saves the best
    weights as a new ``model``, writes the training history to ``history`` and returns that history.
    The base model is not modified.
    """
    base_model = ChurnModel.load(spark, model)
    folder = Folder(spark, output)
    settings = replace(
        settings, rule=replace(settings.rule, dropout=base_model.dropout)
    )
    usable_df = usable_rows(read_source(spark, source), spec)
    datasets = Datasets(split_by_settings(usable_df, settings), base_model.features)
    with datasets.blocks(count=settings.blocks) as train_blocks, datasets.blocks(
        VAL
    ) as val_blocks:
        base_metrics = evaluate(val_blocks, base_model.network, datasets.pos_weight)
        start = Checkpoint.starting_from(base_model.network)
        start = start.after(
            EpochRecord(0, 1, datasets.n_train), start.learner, base_metrics, settings
        )
        checkpoint = training.train_to_end(
            train_blocks, val_blocks, datasets.pos_weight, settings, start
        )

    tuned_model = datasets.best_model(checkpoint, settings)
    replace(tuned_model, test_auc=datasets.evaluate(tuned_model, TEST).auc).save(
        folder / "model"
    )
    metadata_cols = {
        "base_model_id": F.lit(base_model.model_id).cast("bigint"),
        "input_dim": F.lit(base_model.features.width),
        "n_val": F.lit(datasets.split.size(VAL)).cast("bigint"),
    }
    return VersionedTable(folder / "history").write(
        build_history_df(spark, checkpoint).withColumns(metadata_cols)
    )


def build_history_df(spark: SparkSession, checkpoint: Checkpoint) -> DataFrame:
    """Return one row per epoch, with the running ``best_epoch`` and ``is_best`` on the selected one."""
    epoch_rows = [
        (
            *epoch,
            training.best_epoch(checkpoint.history[:n_completed]).epoch_no,
            epoch is checkpoint.best,
        )
        for n_completed, epoch in enumerate(checkpoint.history, 1)
    ]
    return create_small_df(
        spark, epoch_rows, f"{EPOCH_FIELDS}, best_epoch int, is_best boolean"
    )


def _load_or_prepare_datasets(
    run: TrainingRun, export: DataFrame, spec: TableSpec, settings: TrainingSettings
) -> Datasets:
    """Load or create the usable rows and feature state, splitting on the stored random keys."""
    if not run.usable_rows.exists():
        run.usable_rows.write(
            with_random_keys(usable_rows(export, spec), settings.seed)
        )
    split = assign_holdout_splits(
        run.usable_rows.read(), LABEL_COL, settings.test_share, settings.val_share
    )
    validate_split(split)
    if run.feature_state.exists():
        return Datasets(split, FeatureState.load(run.feature_state.folder))
    datasets = Datasets.fit(split, spec)
    datasets.features.save(run.feature_state.folder)
    return datasets


def _load_or_count_unusable_rows(
    run: TrainingRun, export: DataFrame, spec: TableSpec
) -> int:
    if run.unusable_rows.exists():
        return run.unusable_rows.read().count()
    return quarantine_unusable_rows(unusable_rows(export, spec), run.unusable_rows)


def _evaluate_and_save(
    run: TrainingRun,
    datasets: Datasets,
    checkpoint: Checkpoint,
    settings: TrainingSettings,
    n_unusable: int,
) -> None:
    """Evaluate on the test set, held out from training and model selection, and write the results."""
    spark = run.folder.spark
    model = datasets.best_model(checkpoint, settings)
    test_metrics = datasets.evaluate(model, TEST)
    confusion_df = create_small_df(
        spark, [test_metrics.confusion], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    run_concurrently(
        spark,
        lambda: replace(model, test_auc=test_metrics.auc).save(run.model),
        lambda: run.class_report.write(class_report(confusion_df, [], CLASS_NAMES)),
        lambda: run.history.write(build_history_df(spark, checkpoint)),
    )
    summary = (
        *(
            datasets.n_train,
            datasets.split.size(VAL),
            datasets.split.size(TEST),
            n_unusable,
        ),
        *(
            datasets.pos_weight,
            datasets.features.width,
            checkpoint.epoch_no,
            checkpoint.best.epoch_no,
        ),
        *(model.val_auc, test_metrics.auc, test_metrics.f1),
    )
    run.metrics.write(create_small_df(spark, [summary], METRICS_SCHEMA))
