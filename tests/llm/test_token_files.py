"""Tests for directly addressable codes (DACs) and DAC-encoded token files."""

import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from marketframe.llm import queries
from marketframe.llm.direct_codes import DirectCodes, optimal_chunk_widths, encode
from marketframe.llm.queries import WORD_TOKENIZER
from marketframe.llm.token_files import (
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from marketframe.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from marketframe.session import override_conf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    make_prose,
)
from tests.support import make_df, collect_sorted_rows


def write(docs, output_dir, **options):
    write_token_files(
        docs,
        str(output_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        **options,
    )


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 511, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [0, 1, 7, 16, 32])
def test_codes_support_random_access(count, bits):
    rng = np.random.default_rng(count + bits)
    values = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(TOKEN_ID_DTYPE)
    codes = DirectCodes(encode(values))
    positions = rng.permutation(count)
    assert len(codes) == count
    assert codes.take(positions).tolist() == values[positions].tolist()


def test_chunk_widths_adapt_to_value_distribution():
    values = np.array([5] * 9_900 + [2**32 - 1] * 100, TOKEN_ID_DTYPE)
    assert optimal_chunk_widths(values) == (3, 29)
    assert len(encode(values)) < 0.6 * len(values)
    assert optimal_chunk_widths(np.arange(256, dtype=TOKEN_ID_DTYPE)) == (8,)


def test_rejects_out_of_range_positions_and_corrupt_codes():
    encoded = encode(np.arange(1000, dtype=TOKEN_ID_DTYPE))
    for position in (-1, 1000):
        with pytest.raises(IndexError):
            DirectCodes(encoded).take([position])
    # Deliberately corrupt the buffer by truncating it or overwriting its first byte.
    for corrupted in (encoded[:-64], b"x" + encoded[1:]):
        with pytest.raises(ValueError):
            DirectCodes(corrupted)


def test_edge_case_rows_round_trip_in_order_and_by_position(spark, tmp_path, plain_ids):
    rows = make_document_rows(
        EDGE_CASE_TEXTS + [make_prose(seed, 50) for seed in range(40)], first=-3
    )
    rows += [(90, "twice"), (90, "twice"), (None, "no id")]
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write(make_documents_df(rows[::-1]), tmp_path, file_tokens=300)
    corpus, expected = [], []
    for doc_id, text in rows:
        ids = [*plain_ids(WORD_TOKENIZER, text), 2]
        expected.append(
            (len(corpus), doc_id, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        )
        corpus += ids
    (tmp_path / "tokens" / "left-by-a-lost-task.dac").write_bytes(b"cut off")
    stored_df = read_token_files(spark, str(tmp_path))
    assert (
        collect_sorted_rows(stored_df, "start", "doc_id", "n_tokens", "ids") == expected
    )

    valid_positions = [*range(0, len(corpus) - 1, 97), len(corpus) - 1]
    positions_df = make_df(
        "position bigint", [(p,) for p in [*valid_positions, 0, None, -1, len(corpus)]]
    )
    assert collect_sorted_rows(lookup_tokens(positions_df, str(tmp_path))) == [
        (p, corpus[p]) for p in valid_positions
    ]


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    write(make_documents_df([]), tmp_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(make_documents_df([(1, "more")]), tmp_path)


def test_query_matches_tokenizer_output(spark, data_dir, sample, plain_ids):
    start, expected = 0, []
    for doc_id, text in sample.items():
        ids = np.array([*plain_ids(WORD_TOKENIZER, text), 2], TOKEN_ID_DTYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_files(spark, data_dir)) == expected
