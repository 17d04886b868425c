from __future__ import annotations

import inspect

import pytest

from staycast.cli import COMMANDS, REQUIRED_OPTIONS, main
from staycast.model.churn_model import ChurnModel
from staycast.sources.tables import VersionedTable, load
from staycast.streaming.scoring import read_scores


@pytest.mark.parametrize("command", COMMANDS)
def test_command_has_help_and_options_for_required_parameters(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out
    parameters = inspect.signature(COMMANDS[command]).parameters.values()
    assert {p.name for p in parameters if p.default is p.empty} <= {
        "spark",
        *REQUIRED_OPTIONS,
    }


def test_train_then_score_in_batch_and_streaming_modes(spark, tiny_dir, output):
    def run_command(command: str, *extra_args: str, **input_tables: str) -> int:
        options = [
            f"--{name}={tiny_dir}/{table}.parquet"
            for name, table in input_tables.items()
        ]
        return main(
            [command, f"--output={(output / command).path}", *options, *extra_args]
        )

    model_path = (output / "train/model").path
    assert (
        run_command("train", "--epochs=1", "--dropout=0.1", source="subscribers_raw")
        == 0
    )
    assert (
        run_command("score", f"--model={model_path}", source="active_subscribers") == 0
    )
    assert (
        run_command("stream-scores", f"--model={model_path}", feed="subscriber_updates")
        == 0
    )
    assert ChurnModel.load(spark, model_path).dropout == 0.1
    n_accounts = load(spark, tiny_dir, "active_subscribers").count()
    assert VersionedTable(output / "score").read().count() == n_accounts
    assert read_scores(spark, (output / "stream-scores").path).count() > 0


def test_query_command_writes_result_table(spark, tiny_dir, output):
    options = ["--name=class_weight", f"--data={tiny_dir}", f"--output={output.path}"]
    assert main(["query", *options]) == 0
    assert VersionedTable(output).read().count() == 3


def test_audit_command_applies_profiled_and_rare_share_options(spark, tiny_dir, output):
    options = [
        f"--source={tiny_dir}/subscribers_raw.parquet",
        f"--output={output.path}",
    ]
    assert (
        main(["audit", *options, "--rare-share=0.3", "--profiled", "gender", "partner"])
        == 0
    )
    report = VersionedTable(output / "report").read().collect()
    assert {row.subject for row in report if row.section == "churn"} == {
        "gender",
        "partner",
    }
    assert 0.2 < max(row.value for row in report if row.section == "rare") <= 0.3
    assert main(["audit", *options, "--profiled", "absent"]) == 1


def test_invalid_input_exits_with_error_message(spark, output, capsys):
    assert (
        main(["audit", f"--source={output.path}/absent.csv", f"--output={output.path}"])
        == 1
    )
    assert "Input not found" in capsys.readouterr().err
    assert (
        main(["train", "--source=any", "--dropout=1", f"--output={output.path}"]) == 1
    )
    assert "dropout must be" in capsys.readouterr().err
