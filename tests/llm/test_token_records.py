import os
import struct
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
)
from vintagelake.llm import token_records, tokenizing
from vintagelake.llm.queries import TOKENIZER_FILE, read_table, token_files


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_rows(rows, name=TOKENIZER_FILE, end_id=1):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [text or "" for _, text in rows], False, False
    )
    return [
        (doc_id, [*encoding.ids, end_id])
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def unpack_token_ids(records):
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in records]


def assert_matches_unchunked_encoding(encoder, texts):
    actual = tokenizing.encode(encoder, pa.array(texts, pa.binary()))
    expected = encoder.tokenizer.encode_batch(
        [text.decode(errors="replace") for text in texts], False, False
    )
    assert [np.frombuffer(ids, f"<u{encoder.width}").tolist() for ids in actual] == [
        encoding.ids for encoding in expected
    ]


@pytest.fixture
def record_set(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in reversed(range(200))]
    token_records.write_records(
        documents(spark, rows),
        tmp_path / "a set [1]",
        get_tokenizer_path(),
        1,
        by_word=True,
    )
    return tmp_path / "a set [1]"


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [(TOKENIZER_FILE, 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_record_round_trip_matches_tokenizer_output(
    spark, tmp_path, name, end_id, by_word
):
    rows = [
        *make_edge_case_rows(),
        (1, "It's é ́ ΟΔΟΣ <|endoftext|>x 1,234 '\ns " + "z" * 500),
    ]
    token_records.write_records(
        documents(spark, rows), tmp_path, get_tokenizer_path(name), end_id, by_word
    )
    records = token_records.read_records(spark, tmp_path).collect()
    assert to_sorted_tuples(unpack_token_ids(records)) == to_sorted_tuples(
        encode_rows(rows, name, end_id)
    )
    assert [row.doc_id for row in records] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in records] == list(
        accumulate((row.n_tokens for row in records[:-1]), initial=0)
    )


def test_record_files_are_readable_without_index(record_set):
    def masked_crc32(content):
        checksum = zlib.crc32(content)
        return ((checksum >> 15) + (checksum % 2**15 << 17) + 0xA282EAD8) % 2**32

    content, doc_ids = (
        b"".join(
            file.read_bytes() for file in sorted((record_set / "records").iterdir())
        ),
        [],
    )
    while content:
        length, length_checksum = struct.unpack_from("<QI", content)
        payload, (payload_checksum,) = content[12 : 12 + length], struct.unpack_from(
            "<I", content, 12 + length
        )
        assert (length_checksum, payload_checksum) == (
            masked_crc32(content[:8]),
            masked_crc32(payload),
        )
        doc_ids.append(int.from_bytes(payload[:8], "little"))
        content = content[16 + length :]
    assert doc_ids == list(range(200))


def test_shuffled_reads_are_deterministic_permutations(spark, record_set):
    seeds = (None, 1, 1, 2)
    unshuffled, shuffled, same_seed, other_seed = (
        token_records.read_records(spark, record_set, seed).collect() for seed in seeds
    )
    assert shuffled == same_seed and unshuffled != shuffled != other_seed
    assert sorted(shuffled) == sorted(other_seed) == unshuffled


@pytest.mark.parametrize("place", [0, 9, 30, -1])
def test_detects_corruption_anywhere_in_record(place):
    # Simulate corruption by flipping one bit.
    record = bytearray(token_records.frame_record(bytes(range(40))))
    record[place] ^= 1
    with pytest.raises(token_records.CorruptRecord):
        token_records.unframe_record(bytes(record))


def test_reading_truncated_file_and_overwriting_record_set_both_raise(
    spark, record_set
):
    file = min((record_set / "records").iterdir())
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PythonException, match="CorruptRecord"):
        token_records.read_records(spark, record_set).collect()
    with pytest.raises(FileExistsError):
        token_records.write_records(
            documents(spark, []), record_set, get_tokenizer_path(), 1
        )


def test_encoding_matches_tokenizer_with_bounded_cache_and_separator_in_text(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 8000)
    rows = [
        (seed, generate_text(seed, 60, 900) + " \x01 x\x01" * (seed == 20))
        for seed in range(40)
    ]
    encoder = tokenizing.load_encoder(get_tokenizer_path(), 1, by_word=True)
    actual = [
        ids
        for _, text in rows
        for ids in tokenizing.encode(encoder, pa.array([text.encode()]))
    ]
    assert [[*np.frombuffer(ids, "<u2"), 1] for ids in actual] == [
        ids for _, ids in encode_rows(rows)
    ]
    assert 0 < encoder.words.nbytes + encoder.ids.nbytes <= 8000


def test_word_is_tokenized_once_regardless_of_case_and_punctuation(monkeypatch):
    encoder = tokenizing.load_encoder(get_tokenizer_path(), 1, by_word=True)
    original_packed = tokenizing._packed
    calls = []

    def spy_packed(encoder, text):
        calls.append(text)
        return original_packed(encoder, text)

    assert_matches_unchunked_encoding(encoder, [b"a, b. c?! d"])
    monkeypatch.setattr(tokenizing, "_packed", spy_packed)
    assert_matches_unchunked_encoding(encoder, [b"Harbour harbour, lantern. HARBOUR?!"])
    assert_matches_unchunked_encoding(encoder, [b"Lantern, harbour. lantern"])
    assert calls == [b"harbour lantern"]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_mixed_letters_punctuation_and_special_tokens_match_unchunked_encoding(end_id):
    # The invalid UTF-8 is synthetic test data.
    parts = [
        b"",
        b"\xff",
        *"Word s 's ' . ?! ( 7 é İ Σ \u0301 \xa0 <|endoftext|> <|ENDOFTEXT|>".encode().split(),
    ]
    words = [b"".join(triple) for triple in product(parts, repeat=3)]
    encoder = tokenizing.load_encoder(get_tokenizer_path(), end_id, by_word=True)
    for texts in ([], [b""], words[::2], words, [b" ".join(words)], []):
        assert_matches_unchunked_encoding(encoder, texts)


def test_characters_before_punctuation_match_unchunked_encoding():
    encoder = tokenizing.load_encoder(get_tokenizer_path(), 1, by_word=True)
    assert_matches_unchunked_encoding(
        encoder,
        [f"{char}, A{char}. {char}B!".encode() for char in map(chr, range(0x1000))],
    )


def test_crc32_collisions_do_not_affect_token_ids():
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    encoder = tokenizing.load_encoder(get_tokenizer_path(), 1, by_word=True)
    for text in (b"plumless", b"buckeroo", b"buckeroo plumless"):
        assert_matches_unchunked_encoding(encoder, [text])


@pytest.mark.parametrize("difference", ["cased", "marks stay attached", "added word"])
def test_case_and_punctuation_handling_follows_tokenizer_config(tmp_path, difference):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    if difference == "cased":
        tokenizer.normalizer = normalizers.NFC()
    elif difference == "marks stay attached":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    else:
        tokenizer.add_special_tokens(["Mr."])
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    encoder = tokenizing.load_encoder(str(tmp_path / "tokenizer.json"), 1, by_word=True)
    assert_matches_unchunked_encoding(
        encoder, [b"Mr. Harbour met mr. harbour, Mr and HARBOUR."]
    )


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        token_records.write_records(
            documents(spark, []),
            tmp_path,
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            True,
        )


def test_empty_input(spark, tmp_path):
    token_records.write_records(documents(spark, []), tmp_path, get_tokenizer_path(), 1)
    assert token_records.read_records(spark, tmp_path).isEmpty()


def test_query_matches_direct_encoding_on_sample_data(spark, sample_dir):
    sequences = encode_rows(
        sorted(
            read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    starts = accumulate((len(ids) for _, ids in sequences), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(sequences, starts)
    ]
    assert to_sorted_tuples(token_files(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
