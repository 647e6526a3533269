import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peneira.llm import queries
from peneira.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from peneira.llm.token_files import TokenFiles
from peneira.llm.tokenizing import WordEncoder
from peneira.session import temporary_settings
from peneira.storage import Location
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    tokenizer_texts,
)
from tests.support import assert_rows, create_df, stop_once

load_reference_tokenizer = cache(Tokenizer.from_file)


def generate_skewed_ids(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 50_000
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=50_000))


def expected_stream(rows, tokenizer_path, end_id=2):
    """Return (doc ID, offset, token count, packed token IDs) for each row. Rows must already be in output order."""
    encodings = load_reference_tokenizer(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, token_arrays)
    ]


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5_000, 600_001])
def test_blocks_round_trip(count):
    ids, frequencies = generate_skewed_ids(count)
    assert np.array_equal(
        decode_block(encode_block(ids, frequencies), frequencies), ids
    )


def test_block_with_single_repeated_id_round_trips():
    frequencies = FrequencyTable.from_counts(np.array([0, 0, 900]))
    assert (
        decode_block(encode_block(np.full(900, 2), frequencies), frequencies).tolist()
        == [2] * 900
    )


def test_compressed_size_is_near_entropy_bound():
    ids, frequencies = generate_skewed_ids(1 << 20)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        8 * len(encode_block(ids, frequencies))
        < 1.06 * -(counts * np.log2(counts / len(ids))).sum()
    )


def test_checkpoints_isolate_corruption_and_checksums_detect_it():
    ids, frequencies = generate_skewed_ids(20_000)
    # Simulate corruption by flipping one bit near the end of the word stream.
    block = bytearray(encode_block(ids, frequencies, steps=16))
    block[-700] ^= 1
    assert np.array_equal(
        decode_block(block, frequencies, 3_333, 7_777), ids[3_333:7_777]
    )
    for corrupt_block, frequency_table in (
        (block, frequencies),
        (block[:900], frequencies),
        (block, generate_skewed_ids(9)[1]),
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, frequency_table)


@settings(max_examples=400, deadline=None)
@given(st.lists(tokenizer_texts, min_size=1, max_size=6))
def test_word_encoder_matches_full_text_encoding(word_tokenizer, texts):
    encoder = WordEncoder(load_reference_tokenizer(word_tokenizer), memory_bytes=200)
    expected = [
        load_reference_tokenizer(word_tokenizer)
        .encode(text, add_special_tokens=False)
        .ids
        for text in texts
    ]
    assert [encoder.encode(pa.array(texts)).to_pylist() for _ in range(3)] == [
        expected
    ] * 3


def test_token_files_query_matches_reference_tokenizer(
    spark, small_dir, word_tokenizer
):
    rows = sorted((row["doc_id"], row["text"]) for row in table(small_dir, "documents"))
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_stream(rows, word_tokenizer)
    ]
    assert WordEncoder.suits(load_reference_tokenizer(word_tokenizer))
    assert_rows(queries.token_files(spark, small_dir), expected)


def test_reads_edge_case_rows_and_id_ranges_across_partitions(
    spark, folder, word_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(n, 30 * n)) for n in range(60)),
        " ".join(generate_words(0, 300) * 1_000),
    ]
    rows = [(None, "nameless"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs = create_df(
        spark,
        "doc_id bigint, text string, part string",
        [(*row, "x") for row in reversed(rows)],
    )
    files = TokenFiles(folder)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files.write(docs, word_tokenizer, 2, block_bytes=10_000)
    expected = expected_stream(rows, word_tokenizer)
    assert len(list(Path(folder.uri).glob("*/*.parquet"))) > 1
    assert_rows(files.read(), expected)
    assert_rows(
        files.read((-1, 31)), [row for row in expected[1:] if -1 <= row[0] <= 31]
    )


def test_byte_tokenizer_round_trips_with_large_end_id_and_corrupt_file_raises(
    spark, folder, byte_tokenizer
):
    files = TokenFiles(folder)
    files.write(documents(spark, EDGE_CASE_TEXTS), byte_tokenizer, end_id=70_000)
    assert_rows(
        files.read(),
        expected_stream(list(enumerate(EDGE_CASE_TEXTS)), byte_tokenizer, 70_000),
    )

    [path] = Path(folder.uri).glob("*/*.parquet")
    blocks = pq.read_table(path)
    pq.write_table(
        blocks.set_column(1, "offset", pa.array([1] * len(blocks))),
        path.with_name("damaged.parquet"),
    )
    with pytest.raises(Exception, match="does not match its checksum"):
        files.read().collect()


def test_empty_write_succeeds_after_interruption_and_overwrite_raises(
    spark, folder, word_tokenizer, monkeypatch
):
    files = TokenFiles(folder)
    with stop_once(monkeypatch, Location, "create_json"):
        files.write(documents(spark, ["never committed"]), word_tokenizer, 2)
    files.write(documents(spark, []), word_tokenizer, 2)
    assert files.read().collect() == []
    with pytest.raises(FileExistsError):
        files.write(documents(spark, ["again"]), word_tokenizer, 2)
