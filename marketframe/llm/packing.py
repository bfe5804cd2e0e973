"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Unlike concatenate-and-chunk, this never splits a document that fits the context window, yet needs
almost no padding (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, substring, xxhash64

from marketframe.llm.documents import DOCUMENT_KEY, key_columns, utf8_bytes
from marketframe.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    read_tokenizer_definition,
)
from marketframe.llm.workers import (
    ddl_to_arrow_schema,
    cache_per_worker,
    split_text_batches,
)

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

_TOKENIZED_SCHEMA = (
    "doc_id bigint, doc bigint, digest bigint, repeat bigint, ids binary"
)

# Per-row overhead added to the text size, so that empty texts also count towards pool size.
_ROW_BYTES = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and pack them into context windows.

    Returns one ``SEQUENCES_SCHEMA`` row per window, with unpadded ``ids`` as little-endian unsigned
    32-bit integers and ``pieces`` in order. Each piece covers ``length`` tokens from ``start`` in
    its document and is placed at ``offset`` in the sequence. ``sequence_id`` is unique but not
    consecutive.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, and each pool is
    packed independently. Pools get an even mix of sources and lengths regardless of input order.

    Null or empty texts produce only ``end_id``. Texts longer than ``window`` are split into full
    windows and a remainder. Duplicate rows are each packed, null ids are preserved, equal-length
    pieces are placed in document order, and other columns are ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    total_bytes = docs.agg(F.sum(F.length(utf8_bytes()) + _ROW_BYTES)).first()[0] or 0
    get_encoder = cache_per_worker(
        docs.sparkSession, read_tokenizer_definition(tokenizer_path), Encoder
    )
    schema = ddl_to_arrow_schema(SEQUENCES_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Salt duplicates with a per-task, per-key counter so the salts do not depend on row order.
        counters = defaultdict(count)
        for batch in split_text_batches(batches):
            keys = zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY))
            salted = batch.append_column(
                "repeat", [next(counters[key]) for key in keys]
            )
            ids = get_encoder().encode(batch["text"], end_id)
            yield salted.drop_columns("text").append_column("ids", ids)

    def pack(pool: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_pack_pool(pool, window)), schema)

    texts_df = docs.select(
        col("doc_id").cast("bigint"), *key_columns(), utf8_bytes().alias("text")
    )
    pool_id = pmod(
        xxhash64(*DOCUMENT_KEY, "repeat"), lit(total_bytes // pool_bytes + 1)
    )
    tokenized_df = texts_df.mapInArrow(tokenize, _TOKENIZED_SCHEMA).withColumn(
        "pool", pool_id
    )
    return tokenized_df.groupBy("pool").applyInArrow(pack, SEQUENCES_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    pieces_df = sequences.select("sequence_id", "ids", inline("pieces"))
    byte_offset, n_bytes = (
        col(name).cast("int") * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
    )
    return pieces_df.withColumn("ids", substring("ids", byte_offset + 1, n_bytes))


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Assign items, longest first, to the tightest-fitting bin and return each bin's indices."""
    bins: list[list[int]] = []
    open_bins = _CapacitySegmentTree(window)
    for item_index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        bin_index, capacity = open_bins.take_tightest(lengths[item_index]) or (
            len(bins),
            window,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        if capacity > lengths[item_index]:
            open_bins.put(bin_index, capacity - lengths[item_index])
    return bins


class _CapacitySegmentTree:
    """Max segment tree that indexes open bins by remaining capacity.

    Leaf ``r`` holds ``r`` if some bin has exactly that remaining capacity, and 0 otherwise. Each
    internal node holds the maximum of its children, so a lookup takes ``log(window)`` steps
    regardless of the number of open bins.
    """

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._windows: dict[int, list[int]] = {}

    def put(self, bin_index: int, capacity: int) -> None:
        self._windows.setdefault(capacity, []).append(bin_index)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its index and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._first_leaf
        bin_index = self._windows[capacity].pop()
        if not self._windows[capacity]:
            self._set_leaf(capacity, 0)
        return bin_index, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._first_leaf + capacity
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node = node // 2


def _pack_pool(pool: pa.Table, window: int) -> Iterator[dict]:
    pool = pool.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    pieces, token_buffers = [], []
    for doc_id, ids in zip(pool["doc_id"].to_pylist(), pool["ids"].to_pylist()):
        n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
        for start in range(0, n_tokens, window):
            length = min(window, n_tokens - start)
            pieces.append(
                dict(doc_id=doc_id, start=start, length=length, doc_tokens=n_tokens)
            )
            token_buffers.append(
                memoryview(ids)[start * TOKEN_ID_DTYPE.itemsize :][
                    : length * TOKEN_ID_DTYPE.itemsize
                ]
            )
    bins = best_fit_decreasing([piece["length"] for piece in pieces], window)
    for sequence_id, piece_indices in enumerate(bins, pool["pool"][0].as_py() << 32):
        sequence_length = 0
        for index in piece_indices:
            pieces[index]["offset"] = sequence_length
            sequence_length += pieces[index]["length"]
        yield {
            "sequence_id": sequence_id,
            "n_tokens": sequence_length,
            "ids": b"".join(token_buffers[index] for index in piece_indices),
            "pieces": [pieces[index] for index in piece_indices],
        }
