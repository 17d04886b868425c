"""Exact binary classification metrics, computed for any number of groups at once.

The operators take scored rows: a ``label`` of 0 or 1, a finite ``logit`` and the grouping columns.
Tied scores are aggregated into one row before the shuffle, then ranked within range buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numbers import is_finite, ratio_or_zero, without_nan
from staycast.functions.scores import f1_score, is_predicted_positive, sigmoid, softplus
from staycast.operators.joins import join_on, look_up
from staycast.operators.ranking import RANGE, RangeBucketedRows
from staycast.operators.reshape import stack_rows
from staycast.sources.tables import stage


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a finite logit."""
    return df.filter(F.col("label").isin(0, 1) & is_finite("logit"))


def with_predictions(df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` (1 if >= 0.5); both null for a null or NaN logit."""
    logit = without_nan("logit")
    return df.withColumns(
        {
            "probability": sigmoid(logit),
            "prediction": is_predicted_positive(logit).cast("int"),
        }
    )


def score_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives (``pos``) and negatives (``neg``) per group and distinct logit."""
    return scored_df.groupBy(*by, "logit").agg(
        F.expr("sum(label) AS pos"), F.expr("sum(1 - label) AS neg")
    )


def summarize(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's counts, ``auc``, ``f1`` and total loss per class.

    ``auc`` is the fraction of correctly ranked positive-negative pairs, with ties counted as half.
    It is null if the group contains only one class.
    """
    return summarize_counts(
        RangeBucketedRows.of(score_counts(scored_df, by), by, "logit")
    )


def summarize_counts(bucketed: RangeBucketedRows) -> DataFrame:
    """Compute the ``summarize`` metrics from range-bucketed ``score_counts`` output."""
    by = bucketed.by
    pos = F.col("pos")
    neg = F.col("neg")
    logit = F.col("logit")

    def count_negatives_below(order_by: str, *partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum(neg).over(window.rowsBetween(Window.unboundedPreceding, 0)) - neg

    # A positive outranks lower-scored negatives in its own range and all negatives in lower ranges.
    predicted_positive = is_predicted_positive(logit).cast("int")
    terms = {
        "pos": pos,
        "neg": neg,
        "wins": pos * (count_negatives_below("logit", *by, RANGE) + neg / 2),
        "tp": pos * predicted_positive,
        "fp": neg * predicted_positive,
        "positive_loss": pos * softplus(-logit),
        "negative_loss": neg * softplus(logit),
    }
    sums = [F.expr(f"sum({name}) AS {name}") for name in terms]
    totals_df = bucketed.rows.withColumns(terms).groupBy(*by, RANGE).agg(*sums)
    if bucketed.n_ranges > 1:
        concordant_pairs = F.col("wins") + pos.cast("double") * count_negatives_below(
            RANGE, *by
        )
        totals_df = (
            totals_df.withColumn("wins", concordant_pairs).groupBy(*by).agg(*sums)
        )
    return totals_df.select(
        *by,
        F.expr("pos + neg AS n_rows"),
        F.expr("pos AS n_positive"),
        F.expr("neg AS n_negative"),
        F.expr("try_divide(wins, double(pos) * neg) AS auc"),
        f1_score(F.col("tp"), F.col("fp"), F.expr("pos - tp")).alias("f1"),
        "positive_loss",
        "negative_loss",
    )


def weighted_loss(pos_weight: Column | float) -> Column:
    """Compute a summary's class-weighted cross-entropy, divided by row count, not total weight."""
    return (pos_weight * F.col("positive_loss") + F.col("negative_loss")) / F.col(
        "n_rows"
    )


def summarize_by_segment(
    scored_df: DataFrame,
    by: Sequence[str],
    segments_df: DataFrame,
    key: str,
    segment: str,
) -> DataFrame:
    """Compute the ``summarize`` metrics per group and segment, joining ``segments_df`` on ``key``.

    The segment is null for keys that are blank, unmatched or mapped to multiple segments.
    """
    lookup_df = (
        segments_df.filter((F.col(key) != "") & F.isnotnull(segment))
        .groupBy(key)
        .agg(F.when(F.min(segment) == F.max(segment), F.min(segment)).alias(segment))
    )
    joined_df = look_up(score_counts(scored_df, [*by, key]), lookup_df, [key], "left")
    counts_df = joined_df.groupBy(*by, segment, "logit").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    return summarize_counts(RangeBucketedRows.of(counts_df, [*by, segment], "logit"))


def compute_roc_pr_curves(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves with one point per distinct logit, highest first."""
    points_df = _cumulative_counts_by_logit(scored_df, by)
    return points_df.select(
        *by,
        "point_no",
        F.col("logit").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
        F.expr("tp / (tp + fp) AS precision"),
    )


def average_precision(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the stepwise area under the precision-recall curve and its random-guess baseline."""
    return (
        _cumulative_counts_by_logit(scored_df, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(pos + neg) AS n_rows"),
            F.expr("sum(pos) / sum(pos + neg) AS positive_share"),
            F.expr(
                "sum(try_divide(pos, tp_total) * (tp / (tp + fp))) AS average_precision"
            ),
        )
    )


def tune_threshold(
    val_df: DataFrame, test_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Tune each group's logit threshold on ``val_df`` and compare it with 0 on ``test_df``.

    Selects the logit with the best validation F1 (``val_f1``), breaking ties by the highest logit.
    """
    f1 = f1_score(F.col("tp"), F.col("fp"), F.expr("tp_total - tp"))
    best = F.max(F.struct(f1.alias("val_f1"), F.col("logit").alias("logit_cut")))
    thresholds_df = (
        _cumulative_counts_by_logit(val_df, by).groupBy(*by).agg(best.alias("best"))
    )
    thresholds_df = stage(thresholds_df.select(*by, "best.logit_cut", "best.val_f1"))

    def compute_f1(threshold_expr: str) -> Column:
        predicted_positive = (F.col("logit") >= F.expr(threshold_expr)).cast("int")
        tp = F.sum(F.col("pos") * predicted_positive)
        fp = F.sum(F.col("neg") * predicted_positive)
        return f1_score(tp, fp, F.sum("pos") - tp)

    test_metrics_df = (
        look_up(score_counts(test_df, by), thresholds_df, by)
        .groupBy(*by)
        .agg(
            compute_f1("logit_cut").alias("test_f1"),
            compute_f1("0").alias("test_f1_default"),
        )
    )
    return join_on(thresholds_df, test_metrics_df, by, "left")


def confusion_counts() -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates at a probability threshold of 0.5."""
    predicted_positive = is_predicted_positive(F.col("logit"))
    actual_positive = F.col("label") == 1
    return [
        F.count_if(predicted_positive & actual_positive).alias("tp"),
        F.count_if(predicted_positive & ~actual_positive).alias("fp"),
        F.count_if(~predicted_positive & actual_positive).alias("fn"),
        F.count_if(~predicted_positive & ~actual_positive).alias("tn"),
    ]


def class_report(
    confusion_df: DataFrame, by: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Report per-class precision, recall and F1, plus accuracy and macro and weighted averages.

    Returns five rows for each group's row of ``confusion_counts``. Accuracy is reported in the
    ``f1`` column. Metrics with a zero denominator are 0.
    """
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    n_negative = tn + fp
    n_positive = tp + fn
    n_rows = tp + fp + fn + tn

    def compute_class_metrics(
        class_tp: Column, class_fp: Column, class_fn: Column
    ) -> list[Column]:
        precision = ratio_or_zero(class_tp, class_tp + class_fp)
        return [
            precision,
            ratio_or_zero(class_tp, class_tp + class_fn),
            f1_score(class_tp, class_fp, class_fn),
        ]

    negative_metrics = compute_class_metrics(tn, fn, fp)
    positive_metrics = compute_class_metrics(tp, fp, fn)
    metric_pairs = list(zip(negative_metrics, positive_metrics))
    rows = [
        (class_names[0], *negative_metrics, n_negative),
        (class_names[1], *positive_metrics, n_positive),
        ("accuracy", None, None, ratio_or_zero(tp + tn, n_rows), n_rows),
        ("macro avg", *[(a + b) / 2 for a, b in metric_pairs], n_rows),
        (
            "weighted avg",
            *[
                ratio_or_zero(a * n_negative + b * n_positive, n_rows)
                for a, b in metric_pairs
            ],
            n_rows,
        ),
    ]
    return stack_rows(
        confusion_df, ["row_name", "precision", "recall", "f1", "support"], rows, by
    )


def calibration(scored_df: DataFrame, by: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute the mean probability and observed positive rate in equal-width probability bins."""
    probability = sigmoid(F.col("logit"))
    bin_index = F.least(F.floor(n_bins * probability), F.lit(n_bins - 1)).cast("int")
    return scored_df.groupBy(*by, bin_index.alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        F.avg(probability).alias("mean_probability"),
        F.avg("label").alias("observed_rate"),
    )


def replay_early_stopping(
    epochs_df: DataFrame, run_column: str, patience: int
) -> DataFrame:
    """Simulate early stopping on per-epoch ``auc`` to find each run's best and stopping epochs.

    An epoch is an improvement if its AUC exceeds all previous ones. A run stops after ``patience``
    consecutive epochs without improvement, and its later epochs are ignored.
    """
    run_window = Window.partitionBy(run_column).orderBy("epoch_no")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_best_auc = F.coalesce(F.max("auc").over(preceding_window), F.lit(-1.0))
    improved = F.col("gains")
    step = F.col("step")
    stale_epochs = F.col("stale")
    history_df = (
        epochs_df.withColumns(
            {
                "gains": F.col("auc") > previous_best_auc,
                "step": F.row_number().over(run_window),
            }
        )
        .withColumn(
            "stale", step - F.max(F.when(improved, step).otherwise(0)).over(run_window)
        )
        .withColumn(
            "longest_wait",
            F.coalesce(F.max(stale_epochs).over(preceding_window), F.lit(0)),
        )
        .filter(F.col("longest_wait") < patience)
    )
    return history_df.groupBy(run_column).agg(
        F.max(F.when(improved, F.col("epoch_no"))).alias("best_epoch"),
        F.max("auc").alias("best_auc"),
        F.max("epoch_no").alias("stop_epoch"),
        (F.max(stale_epochs) >= patience).alias("stopped_early"),
    )


def _cumulative_counts_by_logit(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the positives (``tp``) and negatives (``fp``) at or above each distinct logit."""
    terms = {"point_no": F.lit(1), "tp": F.col("pos"), "fp": F.col("neg")}
    return RangeBucketedRows.of(
        score_counts(scored_df, by), by, "logit"
    ).running_totals(terms, descending=True)
