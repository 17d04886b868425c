"""Test streaming jobs with dirty, out-of-order input, restarts and a replayed micro-batch."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from staycast import SUBSCRIBERS
from staycast.model.churn_model import ChurnModel
from staycast.model.descent import OptimizerConfig
from staycast.model.network import Network
from staycast.operators.cleaning import usable_rows
from staycast.queries import streams_sql
from staycast.sources.csv import get_quarantined_lines
from staycast.sources.folders import Folder
from staycast.sources.tables import VersionedTable, load
from staycast.streaming import monitors, scoring
from staycast.streaming.feed import STATE_STORE_CONF, TriggerConfig
from staycast.streaming.ingest import summarize_ingestion, read_ingested, start_ingest
from staycast.streaming.learning import OnlineTraining
from staycast.subscribers import COLUMNS
from tests import made_up
from tests.comparison import connect, diff_tables

UPDATES = made_up.generate_dirty_updates(random.Random(3), 300)
UPDATE_BATCHES = [UPDATES[start::4] for start in range(4)]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture(scope="module")
def whole_feed(tmp_path_factory, tiny_dir) -> str:
    feed_dir = tmp_path_factory.mktemp("feed")
    return made_up.write_tables(feed_dir, {"subscriber_updates": UPDATES}, tiny_dir)


def delete_last_commit(output_path: str) -> None:
    """Simulate a crash between writing a batch's results and committing it to the checkpoint."""
    commits_dir = Path(output_path, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def run_with_restarts(start_stream, feed_dir: Path, output_path: str) -> None:
    made_up.write_updates(feed_dir / "0.parquet", UPDATE_BATCHES[0])
    made_up.write_updates(feed_dir / "1.parquet", UPDATE_BATCHES[1])
    start_stream().awaitTermination()
    delete_last_commit(output_path)
    made_up.write_updates(feed_dir / "2.parquet", UPDATE_BATCHES[2] + UPDATE_BATCHES[1])
    made_up.write_updates(feed_dir / "later" / "3.parquet", UPDATE_BATCHES[3])
    start_stream().awaitTermination()


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    assert (
        diff_tables(result_df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())
        == []
    )


@pytest.mark.parametrize(
    "monitor_of, sql",
    [
        (lambda _: monitors.QUALITY_MONITOR, streams_sql.STREAM_QUALITY_COUNTS),
        (lambda _: monitors.PROFILE_MONITOR, streams_sql.STREAM_TARGET_PROFILES),
        (monitors.model_monitor, streams_sql.STREAM_MODEL_METRICS),
    ],
    ids=["quality", "profiles", "model"],
)
def test_monitors(
    spark, tmp_path, output, whole_feed, model, as_if_large, monitor_of, sql
):
    monitor = monitor_of(model)
    feed_dir = tmp_path / "feed"
    run_with_restarts(
        lambda: monitor.start(spark, str(feed_dir), output.path, ONE_FILE_PER_BATCH),
        feed_dir,
        output.path,
    )
    assert_matches_sql(monitor.read(spark, output.path), sql, whole_feed)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


@pytest.mark.parametrize(
    "start, read, sql",
    [
        (scoring.start_scoring, scoring.read_scores, streams_sql.STREAM_SCORING),
        (
            scoring.start_risk_tracking,
            scoring.read_current_risk,
            streams_sql.STREAM_LATEST_RISK,
        ),
    ],
    ids=["scores", "risk"],
)
def test_scoring(
    spark, tmp_path, output, whole_feed, model, as_if_large, start, read, sql
):
    feed_dir = tmp_path / "feed"
    run_with_restarts(
        lambda: start(spark, str(feed_dir), model, output.path, ONE_FILE_PER_BATCH),
        feed_dir,
        output.path,
    )
    assert_matches_sql(read(spark, output.path), sql, whole_feed)
    assert not Folder(spark, spark.conf.get("spark.checkpoint.dir")).matches(
        "staycast-batch-*"
    )


def test_repeated_updates_are_deduplicated_before_shuffle(spark, tmp_path, output):
    made_up.write_updates(
        tmp_path / "feed" / "0.parquet", [made_up.update(1, 0)] * 30_000
    )
    stream = monitors.QUALITY_MONITOR.start(spark, str(tmp_path / "feed"), output.path)
    stream.awaitTermination()
    operators = {
        state.operatorName: state for state in stream.lastProgress.stateOperators
    }
    assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10
    assert monitors.QUALITY_MONITOR.read(spark, output.path).first().n_updates == 1


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    churned_subscriber = made_up.subscriber(churn=" Yes", total_charges=" ")
    landing_dir.mkdir()
    lines = [
        ",".join(COLUMNS),
        *[made_up.csv_line(churned_subscriber)] * 2,
        "",
        "end of export",
    ]
    for name, content in {
        "a.csv": lines,
        "only_header.csv": lines[:1],
        "b.csv": lines[:2],
    }.items():
        (landing_dir / name).write_text("\n".join(content))
        start_ingest(spark, str(landing_dir), output.path).awaitTermination()
        delete_last_commit(output.path)
    ingested_df = read_ingested(spark, output.path)
    summary = sorted(summarize_ingestion(ingested_df).collect())
    assert summary == [("a.csv", 2, 1, 2, 2), ("b.csv", 1, 0, 1, 1)]
    assert get_quarantined_lines(ingested_df).first()[:2] == ("a.csv", "end of export")


def test_online_training_after_failures_matches_uninterrupted_run(
    spark, tmp_path, output, whole_feed, model, monkeypatch
):
    feed_dir = tmp_path / "feed"
    original_write = VersionedTable.write

    def run_training(run_name: str):
        trainer = OnlineTraining(spark, model, (output / run_name).path)
        trainer.start(str(feed_dir), ONE_FILE_PER_BATCH).awaitTermination()
        return trainer.read_log().sort("batch_no").collect()

    def fail_before_state_write(table, *args):
        if table.folder.path.endswith("state"):
            raise InterruptedError
        return original_write(table, *args)

    made_up.write_updates(feed_dir / "0.parquet", UPDATE_BATCHES[0] + UPDATE_BATCHES[1])
    run_training("broken")
    delete_last_commit((output / "broken").path)
    made_up.write_updates(feed_dir / "1.parquet", UPDATES)
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patched.setattr(VersionedTable, "write", fail_before_state_write)
        run_training("broken")
    recovered_log = run_training("broken")
    uninterrupted_log = run_training("straight")

    usable_df = usable_rows(load(spark, whole_feed, "subscriber_updates"), SUBSCRIBERS)
    assert recovered_log == uninterrupted_log and len(uninterrupted_log) == 2
    assert (
        uninterrupted_log[-1].n_rows_so_far
        == usable_df.select("update_id").distinct().count()
    )
    assert (
        ChurnModel.load(spark, (output / "broken/model").path).model_id
        == uninterrupted_log[-1].model_id
    )


def test_online_training_improves_untrained_model_on_unseen_rows(
    spark, small_dir, model, output
):
    feed_dir = (output / "feed").path
    load(spark, small_dir, "subscriber_updates").repartition(2).write.parquet(feed_dir)
    untrained_model = ChurnModel.trained(
        model.features, Network.fresh(model.features.width, 0), 0.3
    )
    trainer = OnlineTraining(
        spark, untrained_model, output.path, OptimizerConfig(learning_rate=0.003)
    )
    trainer.start(feed_dir, ONE_FILE_PER_BATCH).awaitTermination()
    first, second = trainer.read_log().sort("batch_no").collect()
    assert first.online_auc == first.base_auc
    assert (
        second.online_auc > max(second.base_auc, 0.7)
        and second.online_loss < second.base_loss
    )
