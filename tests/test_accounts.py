from __future__ import annotations

from dataclasses import replace

import pytest

from staycast.model.network import Network
from staycast.operators.changes import UPDATE_SCHEMA
from staycast.plans.accounts import AccountTable, merge_monthly
from staycast.plans.scoring import rescore_changed
from staycast.sources.tables import VersionedTable
from tests.made_up import track_scans, create_df, subscriber, update

JANUARY_UPDATES = [
    update(1, 5, customer_id="changes", tenure=1),
    update(2, 5, customer_id="changes", tenure=None),
    update(3, 20, customer_id="leaves", churn=" Yes"),
    update(4, 9, customer_id="returns", churn="Yes"),
]
FEBRUARY_UPDATES = [
    update(5, 4, sent_day=40, customer_id="changes", tenure=5),
    update(6, 10, sent_day=40, customer_id="leaves"),
    update(7, 41, customer_id="returns", tenure=7),
    update(8, 42, customer_id=" stays", tenure=8),
    update(9, None, sent_day=43, customer_id="stays", churn="Yes"),
    update(10, 44, customer_id=None),
]
EXPECTED_FINAL_STATE = {
    "stays": (None, 12),
    "changes": (2, None),
    "returns": (7, 7),
    " stays": (8, 8),
}


@pytest.fixture
def accounts(spark):
    customer_ids = ["stays", "changes", "leaves", "returns"]
    return create_df(
        spark, [subscriber(customer_id=customer_id) for customer_id in customer_ids]
    ).drop("churn")


def states(df) -> dict:
    return {row.customer_id: (row.update_id, row.tenure) for row in df.collect()}


def test_merge_handles_out_of_order_and_duplicate_batches(spark, accounts, output):
    table = AccountTable(output)
    table.start_from(accounts)
    for batch_id, batch in enumerate(
        [FEBRUARY_UPDATES, JANUARY_UPDATES, FEBRUARY_UPDATES * 2]
    ):
        table.merge(create_df(spark, batch, UPDATE_SCHEMA), str(batch_id))
    assert states(table.open_accounts()) == EXPECTED_FINAL_STATE
    assert table.open_accounts().columns == UPDATE_SCHEMA.names


def test_restart_resumes_from_uncommitted_month(spark, accounts, output):
    january_state = states(
        merge_monthly(
            spark,
            accounts,
            create_df(spark, JANUARY_UPDATES, UPDATE_SCHEMA),
            output.path,
        )
    )
    # Simulate the partial output of an interrupted merge with a dummy file.
    (output / "v000003-changes-202502x6").write_bytes("part-0.parquet", b"PAR1")
    assert states(AccountTable(output).open_accounts()) == january_state

    all_updates_df = create_df(spark, JANUARY_UPDATES + FEBRUARY_UPDATES, UPDATE_SCHEMA)
    assert (
        states(merge_monthly(spark, accounts, all_updates_df, output.path))
        == EXPECTED_FINAL_STATE
    )
    assert [version.tag[:6] for version in VersionedTable(output).versions()] == [
        "",
        "202501",
        "202502",
    ]


def test_batches_with_same_month_and_size_each_merge_exactly_once(
    spark, accounts, output
):
    first_batch, second_batch = (
        [update(n + k, 5, customer_id=f"new{n + k}") for k in (1, 2)] for n in (0, 2)
    )
    for batch in (first_batch, second_batch, first_batch[::-1]):
        merged_df = merge_monthly(
            spark, accounts, create_df(spark, batch, UPDATE_SCHEMA), output.path
        )
    assert {"new1", "new2", "new3", "new4"} <= states(merged_df).keys()
    assert len(VersionedTable(output).versions()) == 3


def test_sparse_months_share_one_merge_and_feed_is_scanned_twice(
    spark, accounts, output, monkeypatch
):
    monkeypatch.setattr("staycast.plans.accounts.MONTHS_MERGED_ALONE", 2)
    late_updates = [
        update(20 + n, 1, sent_day=400 * n, customer_id="changes") for n in range(1, 6)
    ]
    feed_df, get_scan_count = track_scans(
        create_df(
            spark, JANUARY_UPDATES + FEBRUARY_UPDATES + late_updates, UPDATE_SCHEMA
        )
    )
    assert (
        states(merge_monthly(spark, accounts, feed_df, output.path))
        == EXPECTED_FINAL_STATE
    )
    assert (len(VersionedTable(output).versions()), get_scan_count()) == (4, 2)


def test_rescoring_processes_only_new_updates(spark, accounts, model, output):
    def rescore(updates, scoring_model=model):
        feed_df = create_df(spark, updates, UPDATE_SCHEMA)
        rows = rescore_changed(
            spark, accounts, feed_df, scoring_model, output.path
        ).collect()
        return {row.customer_id: row for row in rows}

    rescore(JANUARY_UPDATES)
    scores = rescore(JANUARY_UPDATES + FEBRUARY_UPDATES)
    assert {customer_id: row.update_id for customer_id, row in scores.items()} == {
        customer_id: update_id
        for customer_id, (update_id, _) in EXPECTED_FINAL_STATE.items()
    }
    initial_probability = scores["stays"].probability
    assert [
        scores[customer_id].old_probability for customer_id in EXPECTED_FINAL_STATE
    ] == [initial_probability] * 3 + [None]
    assert (
        scores["changes"].probability is None
        and scores["returns"].probability != initial_probability
    )

    versions = VersionedTable(output).versions()
    assert spark.read.parquet((output / versions[-1].name).path).count() == 2
    assert (
        rescore(JANUARY_UPDATES + FEBRUARY_UPDATES) == scores
        and VersionedTable(output).versions() == versions
    )

    new_model = replace(
        model, model_id=1, network=Network.fresh(model.features.width, 0)
    )
    assert (
        rescore(JANUARY_UPDATES + FEBRUARY_UPDATES, new_model)["stays"].probability
        != initial_probability
    )
