"""Store a tokenized corpus as binary files that support random access to any token.

Directory layout::

    tokens/<part>-<number>-<uuid>.dac    token ids of consecutive documents; see ``direct_codes``
    written/                             Parquet: manifest of the files from completed tasks
    index/                               Parquet: one ``INDEX_DDL`` row per file

The index is written last and lists only files from tasks that Spark committed, so a task that is
rerun or fails partway leaves at worst an orphan file.
"""

import re
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, sequence, zeroifnull

from marketframe.llm.direct_codes import DirectCodes, encode
from marketframe.llm.documents import DOCUMENT_KEY, key_columns, utf8_bytes
from marketframe.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    read_tokenizer_definition,
)
from marketframe.llm.workers import (
    ddl_to_arrow_schema,
    build_binary_column,
    cache_per_worker,
    iter_python_values,
    split_text_batches,
)
from marketframe.operators.keyed import join_summary

# Each row lists a file's documents in order. ``first`` is the corpus offset of its first token.
_FILE_METADATA_DDL = (
    "file string, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>"
)
INDEX_DDL = f"first bigint, {_FILE_METADATA_DDL}"
DOCUMENT_TOKENS_DDL = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_WRITTEN_FILES_DDL = f"part int, number int, {_FILE_METADATA_DDL}"
_TOKENS_PER_STEP = 1 << 15
_TOKENS_PER_RANGE = 1 << 20


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 20,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write the token ids in ``doc_id`` order.

    ``corpus_dir`` must not already contain a corpus, and must be accessible to both Spark and
    PyArrow on every executor. A file rolls over at the first document boundary at or after
    ``file_tokens`` tokens, which bounds task memory.

    A null or empty text produces only ``end_id``, and a long text is never split across files. Null
    ids sort last, equal ids are ordered by text hash, and duplicate rows are all written. Other
    columns are ignored. Empty input produces a corpus with no token files.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, read_tokenizer_definition(tokenizer_path), Encoder
    )
    schema = ddl_to_arrow_schema(_WRITTEN_FILES_DDL)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        documents = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                get_encoder().encode(batch["text"], end_id).to_pylist(),
            )
            for batch in split_text_batches(batches)
        )
        for file_number, (doc_ids, token_buffers) in enumerate(
            _split_into_files(documents, file_tokens)
        ):
            filename = f"{partition_id:06}-{file_number:04}-{uuid4().hex}.dac"
            _write_file(
                f"{corpus_dir}/tokens/{filename}",
                encode(np.frombuffer(b"".join(token_buffers), TOKEN_ID_DTYPE)),
            )
            lengths = [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in token_buffers]
            row = (partition_id, file_number, filename, sum(lengths), doc_ids, lengths)
            yield pa.record_batch([[value] for value in row], schema=schema)

    texts = docs.select(
        col("doc_id").cast("bigint"), utf8_bytes().alias("text"), *key_columns()
    )
    sorted_texts = texts.orderBy(*DOCUMENT_KEY).drop(*DOCUMENT_KEY)
    sorted_texts.mapInArrow(write_partition, _WRITTEN_FILES_DDL).write.parquet(
        f"{corpus_dir}/written"
    )
    manifest = spark.read.schema(_WRITTEN_FILES_DDL).parquet(f"{corpus_dir}/written")
    _with_start_offsets(manifest).write.parquet(f"{corpus_dir}/index")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a tokenized corpus as one ``DOCUMENT_TOKENS_DDL`` row per document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers, including the end id.
    """
    schema = ddl_to_arrow_schema(DOCUMENT_TOKENS_DDL)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (
            row
            for batch in batches
            for row in iter_python_values(batch.to_struct_array())
        ):
            codes = open_token_file(corpus_dir, entry["file"])
            chunks = np.array_split(
                np.arange(len(codes)), len(codes) // _TOKENS_PER_STEP + 1
            )
            offsets = np.cumsum([0, *entry["lengths"]])
            ids = build_binary_column(
                np.concatenate(list(map(codes.take, chunks))),
                offsets * TOKEN_ID_DTYPE.itemsize,
            )
            columns = [
                entry["doc_ids"],
                entry["first"] + offsets[:-1],
                entry["lengths"],
                ids,
            ]
            yield pa.record_batch(columns, schema=schema)

    # Each small index row expands to a whole file, so the index size must not determine parallelism.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        _read_index(spark, corpus_dir)
        .repartition(num_partitions, "first")
        .mapInArrow(read_partition, DOCUMENT_TOKENS_DDL)
    )


def lookup_tokens(positions: DataFrame, corpus_dir: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position`` of a corpus using random access.

    Null and out-of-range positions are dropped. Positions are joined to files on fixed-size token
    ranges, so a task handles at most one range of positions at a time.
    """
    requested = positions.select(col("position").cast("bigint"))
    range_id = expr(f"position div {_TOKENS_PER_RANGE}").alias("stretch")
    positions_by_range = requested.groupBy(range_id).agg(
        collect_set("position").alias("positions")
    )
    range_bounds = (
        expr(f"({offset_sql}) div {_TOKENS_PER_RANGE}")
        for offset_sql in ("first", "first + n_tokens - 1")
    )
    index = _read_index(positions.sparkSession, corpus_dir)
    files = index.select(
        "file", "first", explode(sequence(*range_bounds)).alias("stretch")
    )

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for filename, file_start, range_positions in zip(
                *map(iter_python_values, batch.columns)
            ):
                codes = open_token_file(corpus_dir, filename)
                matched_positions = range_positions[
                    (file_start <= range_positions)
                    & (range_positions < file_start + len(codes))
                ]
                token_ids = codes.take(matched_positions - file_start).astype(np.int64)
                yield pa.record_batch(
                    {"position": matched_positions, "token_id": token_ids}
                )

    requests = join_summary(files, positions_by_range, ["stretch"]).select(
        "file", "first", "positions"
    )
    return requests.mapInArrow(fetch_tokens, "position bigint, token_id bigint")


def open_token_file(corpus_dir: str, filename: str) -> DirectCodes:
    """Open a token file, memory-mapping it on a local filesystem and otherwise reading it in full."""
    filesystem, path = _resolve_filesystem(f"{corpus_dir}/tokens/{filename}")
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        return DirectCodes(source.read_buffer())


def _split_into_files(
    documents: Iterator[tuple[int | None, bytes]], file_tokens: int
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    doc_ids, token_buffers, num_tokens = [], [], 0
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        token_buffers.append(ids)
        num_tokens += len(ids) // TOKEN_ID_DTYPE.itemsize
        if num_tokens >= file_tokens:
            yield doc_ids, token_buffers
            doc_ids, token_buffers, num_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, token_buffers


def _with_start_offsets(manifest: DataFrame) -> DataFrame:
    """Compute each file's starting token offset with a two-level prefix sum.

    The unpartitioned window processes only one row per write task.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    partition_offset = F.sum("tokens").over(
        Window.orderBy("part").rowsBetween(*preceding_rows)
    )
    file_window = (
        Window.partitionBy("part").orderBy("number").rowsBetween(*preceding_rows)
    )
    partition_totals = manifest.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    joined = manifest.join(
        partition_totals.select("part", partition_offset.alias("base")), "part"
    )
    file_start = zeroifnull("base") + zeroifnull(F.sum("n_tokens").over(file_window))
    return joined.select(
        file_start.alias("first"), "file", "n_tokens", "doc_ids", "lengths"
    )


def _read_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_DDL).parquet(f"{corpus_dir}/index")


def _write_file(uri: str, content: bytes) -> None:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path, compression=None) as target:
        target.write(content)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path, mapping Hadoop's ``s3a`` and ``s3n`` to ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
