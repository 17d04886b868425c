"""Train on an export and score accounts with a single saved ``pyspark.ml`` pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.model.datasets import Datasets, validate_split, split_by_settings
from staycast.model.stages import FeatureEncoder, NetworkClassifier
from staycast.model.training import TrainingSettings
from staycast.operators.cleaning import clean, usable_rows
from staycast.operators.splits import TEST
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable
from staycast.spec import TableSpec
from staycast.subscribers import SUBSCRIBERS


def train_and_score(
    spark: SparkSession,
    export: Source,
    accounts: Source,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    spec: TableSpec = SUBSCRIBERS,
) -> DataFrame:
    """Fit the encoder and classifier as one pipeline, save and reload it, and score the accounts.

    Each run saves its pipeline to a new numbered folder under ``pipelines``, readable with
    ``PipelineModel.load``, and overwrites the ``scores`` table. Each row holds the account's
    probability before saving and after reloading (both null for an incomplete account), along with
    the run's summary metrics.
    """
    folder = Folder(spark, output)
    cleaned_df = clean(read_source(spark, accounts), spec, leave=spec.key)
    split = split_by_settings(usable_rows(read_source(spark, export), spec), settings)
    validate_split(split)
    stages = [FeatureEncoder(spec), NetworkClassifier(spec, settings)]
    fitted_pipeline = Pipeline(stages=stages).fit(split.rows)

    pipelines_folder = folder / "pipelines"
    path = (
        pipelines_folder
        / f"{max(map(int, pipelines_folder.find('[0-9]*')), default=0) + 1:06d}"
    ).path
    fitted_pipeline.save(path)
    loaded_pipeline = PipelineModel.load(path)

    model = loaded_pipeline.stages[-1].model
    datasets = Datasets(split, model.features)
    fitted_scores_df = fitted_pipeline.transform(cleaned_df).selectExpr(
        "*", "probability AS fitted_probability"
    )
    scores_df = loaded_pipeline.transform(
        fitted_scores_df.select(*cleaned_df.columns, "fitted_probability")
    ).select(
        *spec.key,
        "fitted_probability",
        "probability",
        *(
            F.lit(size).cast("bigint").alias(f"n_{split_name}")
            for split_name, size in split.sizes.items()
        ),
        F.lit(datasets.pos_weight).alias("pos_weight"),
        F.lit(datasets.evaluate(model, TEST).auc).cast("double").alias("test_auc"),
    )
    return VersionedTable(folder / "scores").write(scores_df)
