"""Convert conversations to token ids and loss masks for fine-tuning.

A turn is assembled from token ids, never from formatted text::

    <turn marker> role <text marker> text <end marker>

The role and text are encoded separately and the markers use reserved ids, so content cannot inject
a marker and no token spans a mask boundary. Control strings inside the content are also escaped,
which keeps the decoded text unambiguous.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    format_string,
    length,
    lit,
    size,
    transform,
)
from tokenizers import Tokenizer

from marketframe.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    read_tokenizer_definition,
)
from marketframe.llm.workers import (
    ddl_to_arrow_schema,
    build_binary_column,
    flatten_binary_column,
    make_row_udf,
    cache_per_worker,
    iter_python_values,
    slice_by_bytes,
)

PARTS_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, ids binary, loss_mask binary"
)
DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)

_DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string, formatted string"
_LAST_SECTION = 2**63 - 1
_SLICE_BYTES = 1 << 20
_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for turn markers and loss masking.

    ``markers`` holds the turn, text and end markers, which get the three ids after the vocabulary.
    ``other_controls`` are also escaped, because other tools treat them as special. The mask covers
    the texts of ``trained_roles``, plus the end markers of those turns if ``train_end`` is set.
    """

    markers: tuple[str, str, str] = ("<s>", "<|text|>", "</s>")
    other_controls: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)
    train_end: bool = False

    def __post_init__(self):
        if any(
            len(text) < 2 or "\\" in text for text in self.markers + self.other_controls
        ):
            raise ValueError(
                "a control string needs two or more characters, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double existing backslashes and insert one after each control string's first character."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        controls = ("\\", *self.markers, *self.other_controls)
        return re.compile(
            "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 64,
) -> DataFrame:
    """Encode rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``PARTS_SCHEMA`` rows.

    ``ids`` are little-endian unsigned 32-bit integers, and ``loss_mask`` has one byte per token. A
    typical conversation fits in one row. A long one is partitioned across tasks in sections of
    ``turns_per_part`` turn numbers, and no row holds more than ``turns_per_part`` turns. To
    reassemble it, concatenate its rows ordered by ``section`` and ``part``.

    A null role or text is treated as empty, and text is never truncated. Null turn numbers sort
    last, and ties are broken by role and then text. Duplicate rows are kept as separate turns.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    get_codec = _per_worker_codec(turns, tokenizer_path, template)
    schema = ddl_to_arrow_schema(PARTS_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            _encode_parts(get_codec(), batches, turns_per_part), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    section = coalesce(expr(f"turn div {turns_per_part}"), lit(_LAST_SECTION))
    content_cols = (
        coalesce(col(name), lit("")).alias(name) for name in ("role", "text")
    )
    key_cols = col("conv_id").cast("bigint"), section.alias("section"), "turn"
    keyed_df = turns.select(*key_cols, *content_cols)
    sorted_df = keyed_df.repartition("conv_id", "section").sortWithinPartitions(
        *keyed_df.columns
    )
    return sorted_df.mapInArrow(encode_partition, PARTS_SCHEMA)


def decode_conversations(
    parts: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode ``PARTS_SCHEMA`` rows using only their token ids and loss masks.

    Returns each part's ``turns`` and the ``loss_text`` its mask covers, both unescaped, and the
    ``formatted`` text its ids decode to. With a lossless tokenizer, the turns round-trip exactly.
    """
    get_codec = _per_worker_codec(parts, tokenizer_path, template)
    decode_udf = make_row_udf(
        lambda ids, mask: get_codec().decode(ids, mask), _DECODED_SCHEMA
    )
    key_cols = ["conv_id", "section", "part"]
    return parts.select(*key_cols, decode_udf("ids", "loss_mask").alias("read")).select(
        *key_cols, "read.*"
    )


def compute_conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute one ``DIGESTS_SCHEMA`` row per decoded conversation, for comparison with the source.

    Hashing is order-dependent, so a conversation's parts stream through a single task, which
    keeps only the running hashes in memory.
    """
    schema = ddl_to_arrow_schema(DIGESTS_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for row in zip(*map(iter_python_values, batch.columns))
        )
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter(0))
        )
        for rows in batched(digests, _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    projected_df = decoded_df.select(
        "conv_id",
        "section",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        "loss_text",
        length("formatted").alias("formatted_chars"),
    )
    sorted_df = projected_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return sorted_df.drop("section", "part").mapInArrow(
        digest_partition, DIGESTS_SCHEMA
    )


class ChatCodec:
    """Converts between turns and token ids for a given tokenizer and template."""

    def __init__(self, tokenizer_json: str, template: ChatTemplate):
        self._template = template
        self._encoder = Encoder(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._reserved = self._tokenizer.get_vocab_size() + np.arange(3)

    def encode(self, roles: list[str], texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and loss mask for each turn."""
        segments = [
            self._template.escape(segment)
            for turn in zip(roles, texts)
            for segment in turn
        ]
        data, offsets = flatten_binary_column(
            self._encoder.encode(pa.array(segments, pa.binary()))
        )
        offsets //= TOKEN_ID_DTYPE.itemsize
        insert_positions = np.column_stack(
            [offsets[:-1:2], offsets[1::2], offsets[2::2]]
        ).ravel()
        ids = np.insert(
            data.view(TOKEN_ID_DTYPE),
            insert_positions,
            np.tile(self._reserved, len(roles)),
        )
        turn_marker_idx, text_marker_idx, end_marker_idx = (
            (insert_positions + np.arange(len(insert_positions))).reshape(-1, 3).T
        )

        is_trained = np.array([role in self._template.trained_roles for role in roles])
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[text_marker_idx[is_trained] + 1] += 1
        mask_deltas[end_marker_idx[is_trained] + self._template.train_end] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8)

        turn_offsets = np.append(turn_marker_idx, len(ids))
        return build_binary_column(
            ids, turn_offsets * TOKEN_ID_DTYPE.itemsize
        ), build_binary_column(mask, turn_offsets)

    def decode(
        self, packed_ids: bytes, mask: bytes
    ) -> tuple[list[tuple[str, str]], str, str]:
        """Return the turns, the text covered by the loss mask, and the formatted text."""
        ids = np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
        unescape = self._template.unescape
        is_marker = ids >= self._reserved[0]
        segments = np.split(ids, np.flatnonzero(is_marker))[1:]
        markers = [
            self._template.markers[segment[0] - self._reserved[0]]
            for segment in segments
        ]
        contents = [self._text(segment[1:]) for segment in segments]
        turns = list(zip(map(unescape, contents[0::3]), map(unescape, contents[1::3])))
        loss_text = unescape(self._text(ids[np.frombuffer(mask, bool) & ~is_marker]))
        return turns, loss_text, "".join(map(str.__add__, markers, contents))

    def _text(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def _per_worker_codec(df: DataFrame, tokenizer_path: str, template: ChatTemplate):
    codec_factory = partial(ChatCodec, template=template)
    return cache_per_worker(
        df.sparkSession, read_tokenizer_definition(tokenizer_path), codec_factory
    )


def _encode_parts(
    codec: ChatCodec, batches: Iterator[pa.RecordBatch], turns_per_part: int
) -> Iterator[tuple]:
    def iter_encoded_turns() -> Iterator[tuple]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                turns = batch[row_slice].to_pydict()
                ids, masks = map(
                    iter_python_values, codec.encode(turns["role"], turns["text"])
                )
                yield from zip(turns["conv_id"], turns["section"], ids, masks)

    for section_key, section_turns in groupby(iter_encoded_turns(), itemgetter(0, 1)):
        for part_idx, part in enumerate(batched(section_turns, turns_per_part)):
            _, _, ids, masks = zip(*part)
            yield *section_key, part_idx, b"".join(ids), b"".join(masks)


def _digest_conversation(conv_id: int | None, parts: Iterator[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, part_n_turns, transcript, loss_text, part_formatted_chars in parts:
        turns_hash.update(transcript.encode())
        loss_hash.update(loss_text.encode())
        n_turns += part_n_turns
        loss_chars += len(loss_text)
        formatted_chars += part_formatted_chars
    hashes = turns_hash.hexdigest(), loss_hash.hexdigest()
    return conv_id, n_turns, hashes[0], loss_chars, hashes[1], formatted_chars
