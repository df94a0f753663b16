"""Pack tokenized documents into fixed-capacity training sequences.

Each task buffers tokenized documents into pools of a few hundred sequences' worth of tokens and
packs each pool by multiway differencing. Pools of that size already leave little padding, so no
shuffle is needed, and skewed sources or duplicate documents need no special handling.
Partitions too small to fill a pool are coalesced.
"""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockloom.llm import differencing
from stockloom.llm.corpus import select_id_and_text
from stockloom.llm.tasks import BATCH_BYTES, Chunks, Columns, map_chunks
from stockloom.llm.word_tokens import ID_BYTES, pack_ids, text_encoder
from stockloom.operators.relational import aggregate, derive

_PIECE_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "ids": "binary",
    "doc_tokens": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
}
_MAX_POOL_DOCUMENTS = 50_000
# Approximate bytes of text per token, used only to choose the number of tasks.
_TOKEN_BYTES = 4


class Piece(NamedTuple):
    """A contiguous span of tokens from one document in a pool."""

    document: int
    start: int
    length: int


class _Document(NamedTuple):
    partition: int
    doc_id: int | None
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    pool_sequences: int = 512,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and assign each token to exactly one sequence piece.

    Returns one row per piece: `doc_id`, its `start` and `length` in the document, its `ids` as
    little-endian uint32 values, the document's token count `doc_tokens`, its `sequence_id`, and its
    `offset` in that sequence. Pieces are contiguous from offset 0. Sequence ids are unique but not
    consecutive. Packing follows the row order of each partition, so rerunning a task on the same
    files gives identical output.

    Null text is treated as empty and produces only `end_id`. Duplicate rows and null ids are packed
    normally, and empty input returns no rows. `tokenizer_path` is a `tokenizers` file on the
    driver. See `plan_sequences` for `max_padding`. Triggers a Spark job to compute the text size.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_chunks(chunks: Chunks) -> Iterator[_Document]:
        encode = text_encoder(tokenizer_json).encode
        end_bytes = pack_ids([end_id])
        for chunk in chunks:
            partition = chunk["partition"][0].as_py()
            for doc_id, ids in zip(
                chunk["doc_id"].tolist(), encode(chunk["text"]), strict=True
            ):
                yield _Document(partition, doc_id, ids + end_bytes)

    def pack_partition(chunks: Chunks) -> Iterator[Columns]:
        sequence_count = 0
        for pool in _iter_pools(tokenize_chunks(chunks), pool_sequences * capacity):
            lengths = [len(document.ids) // ID_BYTES for document in pool]
            sequences = plan_sequences(lengths, capacity, max_padding)
            rows = _iter_segment_rows(
                pool, sequences, first_id=(pool[0].partition << 32) + sequence_count
            )
            yield dict(zip(_PIECE_COLUMNS, zip(*rows, strict=True), strict=True))
            sequence_count += len(sequences)

    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in _PIECE_COLUMNS.items()
    )
    texts = select_id_and_text(docs)
    total_bytes = (
        aggregate(texts, [], size=f"sum(octet_length(text) + {_TOKEN_BYTES}L)")
        .first()
        .size
    )
    num_tasks = max((total_bytes or 0) // (pool_sequences * capacity * _TOKEN_BYTES), 1)
    rows = derive(texts.coalesce(num_tasks), partition="spark_partition_id()")
    return map_chunks(rows, pack_partition, schema, BATCH_BYTES)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, packed `ids` and piece `offsets`."""
    sorted_pieces = "sort_array(collect_list(struct(`offset`, ids)))"
    return aggregate(
        pieces,
        ["sequence_id"],
        length="sum(length)",
        ids=f"aggregate({sorted_pieces}.ids, X'', (whole, piece) -> concat(whole, piece))",
        offsets=f"{sorted_pieces}.`offset`",
    )


def plan_sequences(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths and return the pieces of each sequence.

    Long documents are split into full sequences, and their remainders are packed with the short
    documents. The sequence budget is the minimum possible count, increased by the fraction
    `max_padding`, plus one. If the pieces do not fit, the longest are split in half, and the
    number of splits doubles on each retry.
    """
    full_sequences, remainders = [], []
    for doc_idx, length in enumerate(lengths):
        remainder_start = length - length % capacity
        full_sequences += [
            [Piece(doc_idx, start, capacity)]
            for start in range(0, remainder_start, capacity)
        ]
        if remainder_start < length:
            remainders.append(Piece(doc_idx, remainder_start, length - remainder_start))
    max_bins = (
        int(math.ceil(sum(lengths) / capacity) * (1 + max_padding))
        + 1
        - len(full_sequences)
    )
    num_splits = math.ceil(len(remainders) / 8)
    while True:
        bins = differencing.fit(
            [piece.length for piece in remainders], capacity, max_bins
        )
        if bins is not None:
            return full_sequences + [
                sorted(remainders[idx] for idx in indices) for _, indices in bins
            ]
        remainders.sort(key=lambda piece: -piece.length)
        remainders[:num_splits] = [
            half for piece in remainders[:num_splits] for half in _split_piece(piece)
        ]
        num_splits *= 2


def _split_piece(piece: Piece) -> list[Piece]:
    doc_idx, start, length = piece
    half = length // 2
    if not half:
        return [piece]
    return [Piece(doc_idx, start, half), Piece(doc_idx, start + half, length - half)]


def _iter_pools(
    documents: Iterator[_Document], target_tokens: int
) -> Iterator[list[_Document]]:
    pool, token_count = [], 0
    for document in documents:
        pool.append(document)
        token_count += len(document.ids) // ID_BYTES
        if token_count >= target_tokens or len(pool) == _MAX_POOL_DOCUMENTS:
            yield pool
            pool, token_count = [], 0
    if pool:
        yield pool


def _iter_segment_rows(
    pool: list[_Document], sequences: list[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for doc_idx, start, length in pieces:
            _, doc_id, ids = pool[doc_idx]
            piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            yield doc_id, start, length, piece_ids, len(
                ids
            ) // ID_BYTES, sequence_id, offset
            offset += length
