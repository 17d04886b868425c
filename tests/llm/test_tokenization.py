from __future__ import annotations

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from staycast.llm import piece_model
from staycast.llm.piece_model import PieceModel
from staycast.llm.queries import default_piece_model
from staycast.llm.tokenization import Codec, PieceTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

TEXT_FRAGMENTS = [
    *"ab é\n\t😀\x00▁漢",
    "  ",
    " " * 15,
    "<s>",
    "<unk>",
    "<0x41>",
    "the",
    "<sep>",
    "\U000e0100",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(17)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]
    return texts + [
        f"{affix}{' ' * n_spaces}{affix}"
        for affix in ("", "a")
        for n_spaces in range(70)
    ]


def field(number: int, value: bytes | int | float) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * number + 5) + struct.pack("<f", value)
    return encode_varint(8 * number) + encode_varint(value)


def build_synthetic_model(
    algorithm: int,
    byte_fallback: bool,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
) -> bytes:
    rng = random.Random(18)
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [("<sep>", 0.0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    normal_pieces = "▁ a b é t h e < > s ab ba ▁a ▁ab th the ▁the ▁▁ aé".split()
    pieces += [
        (piece, rng.uniform(-9, -2), piece_model.NORMAL) for piece in normal_pieces
    ]
    piece_protos = (
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, int(byte_fallback))
    normalizer_spec = field(3, int(add_dummy_prefix)) + field(
        4, int(remove_extra_whitespaces)
    )
    return (
        b"".join(field(1, piece) for piece in piece_protos)
        + field(2, trainer_spec)
        + field(3, normalizer_spec)
    )


def assert_parity(model_proto: bytes, texts: list[str]) -> None:
    codec = Codec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    rng = random.Random(19)
    random_sequences = [
        rng.choices(range(min(400, len(reference))), k=6) for _ in range(300)
    ]
    sequences = ids.to_pylist() + random_sequences
    expected = [reference.decode(sequence) or "" for sequence in sequences]
    assert codec.decode(pa.array(sequences)).to_pylist() == expected


def test_default_model_matches_sentencepiece():
    assert_parity(
        Path(default_piece_model()).read_bytes(), generate_random_texts(3_000)
    )


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize("fallback", [False, True])
@pytest.mark.parametrize(
    ("prefix", "squeeze"), [(True, False), (True, True), (False, False)]
)
def test_synthetic_models_match_sentencepiece(algorithm, fallback, prefix, squeeze):
    texts = generate_random_texts(500)
    if algorithm == piece_model.UNIGRAM:
        # Skip runs of three whitespace markers: two segmentations tie, so rounding picks the result.
        texts = [text for text in texts if "▁▁▁" not in text.replace(" ", "▁")]
    assert_parity(build_synthetic_model(algorithm, fallback, prefix, squeeze), texts)


def test_parity_check_flags_texts_misencoded_by_corrupt_tokenizer():
    model_proto = build_synthetic_model(piece_model.BPE, True, True, False)
    codec = Codec(model_proto)
    texts = pa.array(["ab ba", "ab the", ""])
    codec.tokenizer = PieceModel.parse(
        model_proto.replace(b"\x02th", b"\x02ht")
    ).tokenizer()
    for _ in range(2):
        assert codec.agrees(texts, codec.encode(texts)) == [True, False, True]


def test_parity_check_detects_reordered_or_missing_words():
    codec = Codec(build_synthetic_model(piece_model.BPE, True, True, False))
    ids = codec.encode(pa.array(["ab the", "the ab", "ab", ""]))
    assert codec.agrees(pa.array(["ab the"] * 4), ids) == [True, False, False, False]


@pytest.mark.parametrize("content", [b"", b"\x0a\x7fcut off", b"\xff" * 12, b"{}"])
def test_parse_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(content)


def test_encode_decode_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(20), 100_000)]
    tokenizer = PieceTokenizer(spark, default_piece_model())
    encoded_df = tokenizer.encode(documents(spark, texts), verify=True)
    rows = collect_sorted(encoded_df.withColumn("back", tokenizer.decode("ids")))
    assert [row.back for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.round_trip for row in rows] == [
        "▁" not in (text or "") for text in texts
    ]
    assert all(row.parity for row in rows)
    assert [(row.ids, row.n_byte_ids) for row in rows[:3]] == [
        ([], 0),
        ([], 0),
        ([259, 12, 13], 2),
    ]

    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -5, 32_000],), ([1, 200],)], "ids array<int>"
    )
    decoded = [
        text for (text,) in invalid_ids_df.select(tokenizer.decode("ids")).collect()
    ]
    assert decoded == ["", " ⁇ " * 3, "\ufffd"]
