import random
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from entrylens.llm.character_map import CharacterMap
from entrylens.llm.corpus import SENTENCEPIECE_FILE, read_table, tokenizer_path
from entrylens.llm.piece_model import PieceType, PieceModel
from entrylens.llm.pieces import PieceCodec, PieceTokenizer
from entrylens.llm.queries import document_pieces
from tests.checking import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    " " * 7,
    "\n",
    "\t",
    "▁",
    "a",
    "b",
    "ab",
    "the",
    "é",
    "ﬁ",
    "Ａ",
    "漢",
    "🦩",
    "1",
    "<s>",
    "<0x41>",
    "@@",
]
TEXT_FRAGMENTS += [
    "\u0301",
    "\u0327",
    "\u1112\u1161",
    "\u11ab",
    "か",
    "\u3099",
    "ｶﾞ",
    "\r\n",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 15))
        for seed in range(2000)
    ),
    " " * 70,
]


def field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    length, prefix = len(payload), b""
    while length > 127:
        prefix = prefix + bytes([length & 127 | 128])
        length = length >> 7
    return bytes([field_number << 3 | 2]) + prefix + bytes([length]) + payload


def unigram_model(byte_fallback, normaliser):
    """Build a serialised unigram model with synthetic pieces and scores."""
    texts = [
        "▁",
        "a",
        "b",
        "t",
        "h",
        "e",
        "f",
        "i",
        "A",
        "<",
        ">",
        "s",
        "ab",
        "▁a",
        "▁ab",
        "ba",
        "the",
        "▁the",
        "▁▁",
    ]
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    pieces += [("@@", 0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -3 - index / 16, PieceType.NORMAL) for index, text in enumerate(texts)
    ]
    encoded = (
        field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    return (
        b"".join(field(1, piece) for piece in encoded)
        + field(2, bytes([0x98, 2, byte_fallback]))
        + normaliser
    )


def nfkc_normaliser():
    character_map = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    return character_map + field(3, bytes([0x18, 1, 0x20, 1, 0x28, 1]))


def given_model():
    return Path(tokenizer_path(SENTENCEPIECE_FILE)).read_bytes()


MODELS = {
    "bpe": given_model,
    "unigram with bytes": lambda: unigram_model(True, field(3, bytes([0x20, 0]))),
    "unigram without prefix": lambda: unigram_model(False, field(3, bytes([0x18, 0]))),
    "unigram with NFKC": lambda: unigram_model(True, nfkc_normaliser()),
}


@pytest.mark.parametrize("name", MODELS)
def test_encode_and_decode_match_sentencepiece(name):
    model_proto = MODELS[name]()
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    expected = reference.encode([text or "" for text in TEXTS])
    ids = codec.encode(pa.array(TEXTS))
    assert [
        text
        for text, actual_ids, expected_ids in zip(TEXTS, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ] == []
    assert codec.decode(ids).to_pylist() == [
        reference.decode(expected_ids) for expected_ids in expected
    ]
    assert all(codec.encode_verified(pa.array(TEXTS)).field("parity").to_pylist())


def test_decoding_random_ids_matches_sentencepiece():
    ids = [
        random.Random(seed).choices(range(400), k=1 + seed % 9) for seed in range(1000)
    ]
    decoded = PieceCodec(given_model()).decode(pa.array(ids, pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == SentencePieceProcessor(
        model_proto=given_model()
    ).decode(ids[1:])


def test_encode_verified_flags_word_encoding_mismatch(monkeypatch):
    original_encode = PieceCodec._encode_words
    monkeypatch.setattr(
        PieceCodec,
        "_encode_words",
        lambda codec, words: original_encode(codec, [w.lower() for w in words]),
    )
    verified = PieceCodec(given_model()).encode_verified(
        pa.array(["all fine", "one Wrong word", None])
    )
    assert (
        verified.field("parity").to_pylist()
        == verified.field("round_trip").to_pylist()
        == [True, False, True]
    )


def test_encode_verified_flags_normalisation_mismatch(monkeypatch):
    monkeypatch.setattr(CharacterMap, "apply", lambda _, text: text)
    verified = PieceCodec(MODELS["unigram with NFKC"]()).encode_verified(
        pa.array(["the  fi", "the ﬁ", None])
    )
    assert verified.field("parity").to_pylist() == [True, False, True]


def test_normalisation_matches_sentencepiece_for_composed_and_decomposed_characters():
    character_map = CharacterMap(
        PieceModel.parse(MODELS["unigram with NFKC"]()).character_map
    )
    whitespace_options = dict.fromkeys(
        ["add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"], False
    )
    reference = SentencePieceNormalizer(rule_name="nmt_nfkc", **whitespace_options)
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        f"{character}{unicodedata.normalize('NFD', character)}\u0323"
        for character in characters
    ]
    assert [
        text for text in texts if character_map.apply(text) != reference.normalize(text)
    ] == []


def test_normalisation_rule_can_span_whitespace(tmp_path):
    (tmp_path / "rules.tsv").write_text("61\t41\n61 20 62\t74 68 65\n")
    normaliser = SentencePieceNormalizer(
        rule_tsv=str(tmp_path / "rules.tsv")
    ).serialized_model_proto()
    character_map = CharacterMap(
        PieceModel.parse(unigram_model(True, normaliser)).character_map
    )
    assert character_map.apply("a a b b a") == "A the b A"


def test_tokenizer_round_trips_edge_case_rows(spark):
    tokenizer = PieceTokenizer(spark, tokenizer_path(SENTENCEPIECE_FILE))
    rows = [
        (None, "no id"),
        (0, None),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000, "cc")]),
    ]
    input_df = with_clashing_columns(documents(spark, rows)).coalesce(1)
    decoded_df = input_df.select(
        "doc_id", tokenizer.decode(tokenizer.encode(F.col("text")))
    )
    assert rows_of(decoded_df) == [(doc_id, text or "") for doc_id, text in rows]
    assert rows_of(tokenizer.encode_verified(input_df), "parity", "round_trip") == [
        (True, True)
    ] * len(rows)
    assert tokenizer.encode_verified(documents(spark, [])).count() == 0
    invalid_ids_df = table(
        spark, [(0, None), (1, [None, -1, 99_999, 264])], "number int, ids array<int>"
    ).coalesce(1)
    assert rows_of(invalid_ids_df.select("number", tokenizer.decode(F.col("ids")))) == [
        (0, None),
        (1, "a"),
    ]


def test_document_pieces_matches_sentencepiece_ids(spark, shop):
    doc_ids, texts = zip(
        *rows_of(read_table(spark, shop.folder, "documents"), "doc_id", "text")
    )
    encoded = zip(
        doc_ids, SentencePieceProcessor(model_proto=given_model()).encode(list(texts))
    )
    expected = [(doc_id, ids, len(ids), True, True) for doc_id, ids in encoded]
    assert rows_of(document_pieces(spark, shop.folder)) == expected


def test_parse_rejects_invalid_models():
    # The inputs are deliberately truncated, malformed, empty or of an unsupported model type.
    for model_proto in (
        given_model()[:1000],
        b"{not a model}",
        b"",
        given_model() + field(2, bytes([0x18, 3])),
    ):
        with pytest.raises(ValueError):
            PieceModel.parse(model_proto)
