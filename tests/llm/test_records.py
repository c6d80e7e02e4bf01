"""Tests for record files: byte layout, round trips, shuffled reads and corruption detection."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cargolake.llm import jobs
from cargolake.llm.records.framing import (
    CorruptRecordError,
    masked_checksum,
    pack_record,
    unpack_record,
)
from cargolake.llm.records.shards import read_records, write_records
from cargolake.llm.support.vocabularies import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    WordTokenizer,
    get_tokenizer_path,
)
from cargolake.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS

SEQUENCE_SCHEMA = "doc_id bigint, ids array<int>"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))


def test_frame_byte_layout():
    length = bytes([14, *[0] * 7])
    payload = bytes([7, *[0] * 7, 1, 2, 5, 0, 0, 1])
    expected = length + masked_checksum(length) + payload + masked_checksum(payload)
    assert pack_record(7, np.array([5, 256])) == expected
    # The CRC-32 of these digits is 0xCBF43926, which rotates to 0x724D97E8.
    assert masked_checksum(b"123456789") == struct.pack("<I", 0x14D082C0)


def test_detects_bit_flip_and_truncation_at_every_offset():
    frame = pack_record(7, np.array([5, 70_000]))
    for offset in range(len(frame)):
        # Deliberately corrupt the frame by truncating it or flipping a bit.
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unpack_record(corrupted)


def test_shards_read_back_in_order_or_shuffled(spark, tmp_path, without_broadcasts):
    rows = [(n, [n * 400] * (n % 7)) for n in range(300)]
    docs_df = literal_table(spark, SEQUENCE_SCHEMA, rows[::-1]).repartition(4)
    shards = write_records(docs_df, str(tmp_path), shard_bytes=1000)
    (tmp_path / "shard-0000000-00000-lost.records").write_bytes(
        b"left by a failed attempt"
    )
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [(n, offset, n, ids) for (n, ids), offset in zip(rows, offsets)]

    def read_rows(seed):
        return list(map(tuple, read_records(spark, str(tmp_path), seed).collect()))

    assert len(shards) > 8 and read_rows(None) == expected
    assert sorted(read_rows(1)) == expected and expected != read_rows(1) == read_rows(
        1
    ) != read_rows(2)
    with pytest.raises(FileExistsError):
        write_records(docs_df, str(tmp_path))


def test_edge_case_rows_round_trip(spark, odd_docs, library, tmp_path):
    output_dir = str(tmp_path / "with space")
    tokenizer = WordTokenizer(spark, get_tokenizer_path(WORD_BPE_FILE))
    write_records(odd_docs, output_dir, "text", tokenizer.encode_batch, end_id=2)
    rows = read_records(spark, output_dir).collect()
    assert [row.doc_id for row in rows[:3]] == [None, None, -(2**63)]
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *library.encode(text or "").ids, 2)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_write_handles_empty_input_and_null_sequences(spark, tmp_path, rows):
    write_records(literal_table(spark, SEQUENCE_SCHEMA, rows), str(tmp_path))
    assert [row.ids for row in read_records(spark, str(tmp_path)).collect()] == [
        []
    ] * len(rows)


@pytest.mark.parametrize("ids", [[-1], [None]])
def test_failed_write_leaves_no_readable_output(spark, tmp_path, ids):
    with pytest.raises(PythonException, match="null or negative"):
        write_records(literal_table(spark, SEQUENCE_SCHEMA, [(1, ids)]), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path))


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="independently"):
        WordTokenizer(spark, get_tokenizer_path(BYTE_BPE_FILE))


def test_sample_checksums_match_reference(spark, sample_data, sample_texts, library):
    expected, offset = [], 0
    for doc_id, text in sample_texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    rows = jobs.token_records(spark, sample_data("sf0.001")).collect()
    assert sorted(map(tuple, rows)) == expected
