from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from staycast.model import blocks
from staycast.model.blocks import Block, Blocks
from staycast.operators.features import CATEGORICAL, NUMERIC, FeatureState, Slot
from staycast.operators.splits import DRAW


@pytest.mark.parametrize("width, slot_bytes", [(127, 1), (128, 2), (600, 2)])
def test_blocks_contain_all_rows_sorted_by_draw(spark, setting, width, slot_bytes):
    def to_record_batches(block: Block) -> list[pa.RecordBatch]:
        amounts = block.inputs.dense[:, 0]
        slots = block.inputs.hot[:, 0]
        columns = np.broadcast_arrays(
            block.number, amounts, slots, block.labels, slots.itemsize
        )
        return [pa.record_batch([column.tolist() for column in columns], schema=schema)]

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    schema = pa.schema(
        dict.fromkeys(("block", "amount", "slot", "label", "bytes"), pa.float64())
    )
    shop_slots = [
        Slot("shop", CATEGORICAL, str(shop_id)) for shop_id in range(1, width)
    ]
    features = FeatureState((Slot("amount", NUMERIC, mean=0.0, scale=1.0), *shop_slots))
    df = spark.range(1_000).selectExpr(
        "id AS amount",
        f"string(id % {width}) AS shop",
        "id % 2 AS label",
        f"-id AS {DRAW}",
    )
    with Blocks(df, features, 1_000, wanted=3) as feature_blocks:
        actual = feature_blocks.to_rows(to_record_batches, schema).collect()
    expected = [
        (-n % 3, n, n % width or -1, n % 2, slot_bytes) for n in reversed(range(1_000))
    ]
    assert sorted(actual, key=lambda row: row[0]) == sorted(
        expected, key=lambda row: row[0]
    )


def test_batch_is_packed_into_one_shuffle_record_per_block():
    batch = pa.record_batch(
        {
            "block": [2, 0, 2, 2],
            DRAW: [5, 3, 8, 11],
            "dense": [[0.5, None], [1.5, 2.0], [2.5, 3.0], [3.5, 4.0]],
            "hot": [[2], [-1], [3], [2]],
            "label": [0, 1, 1, 0],
        }
    )
    (fragments,) = blocks._split_into_fragments(
        blocks._fragment_schema(np.int8), [batch[:0], batch]
    )
    block_0, block_2 = fragments.to_pylist()
    assert block_0 == {
        "block": 0,
        "draws": [3],
        "dense": [1.5, 2.0],
        "hot": [-1],
        "labels": [1],
    }
    unpacked_rows = zip(
        block_2["draws"],
        block_2["dense"][1::2],
        block_2["hot"],
        block_2["labels"],
        strict=True,
    )
    assert sorted(unpacked_rows) == [(5, 0.0, 2, 0), (8, 3.0, 3, 1), (11, 4.0, 2, 0)]
