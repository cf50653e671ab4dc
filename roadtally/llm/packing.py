"""Pack tokenized documents into training sequences using first-fit decreasing.

Documents are randomly assigned to groups of bounded size, and each group is packed independently. A
random group has the same length distribution as the corpus, so packing is nearly as efficient as a
global pass. A tournament tree finds the first sequence with enough capacity (Johnson, "Fast algorithms
for bin packing", 1974). Token ids go through a single shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import batched
from pathlib import Path

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from roadtally.llm.groups import group_round_robin
from roadtally.llm.text import coalesce_empty
from roadtally.llm.tokens import ID_BYTES, Encoder, pack_ids, text_encoder

GROUP_BYTES = 8 << 20
ROWS_PER_BATCH = 1024

_PIECE_FIELDS = [
    (name, pa.int64()) for name in ("doc_id", "row_id", "start", "length", "doc_tokens")
]
_PIECES_SCHEMA = pa.schema(
    [("group", pa.int32()), *_PIECE_FIELDS, ("ids", pa.binary())]
)
_SEQUENCES_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(pa.struct([*_PIECE_FIELDS, ("offset", pa.int64())]))),
    ]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 4096,
    unpadded_lengths: Collection[int] = (),
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens`` before padding, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit integers, padded to ``capacity`` unless the token count is
    in ``unpadded_lengths``. Each entry in ``pieces`` maps ``length`` tokens of ``doc_id``, beginning at
    ``start``, to ``offset`` in the sequence; ``doc_tokens`` is the document's total token count. A document
    is split only if it exceeds ``capacity``. Each group holds about ``group_bytes`` of text.

    ``end_id`` is appended to every document, so null or empty text yields only that token. All rows are
    packed, including duplicates and rows with a null ``doc_id``; pieces of the same row share a ``row_id``.
    Other columns are ignored. The output is deterministic for a given input and partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce_empty("text")).alias("text"),
    )
    total_bytes = (
        docs.agg(F.sum(octet_length(coalesce_empty("text")) + 64)).first()[0] or 1
    )
    num_groups = math.ceil(total_bytes / group_bytes)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encode" not in broadcast.value:
            broadcast.value["encode"] = text_encoder(broadcast.value["tokenizer"])
        pieces = _split_documents(
            batches,
            broadcast.value["encode"],
            pack_ids([end_id]),
            capacity,
            num_groups,
            seed,
        )
        for rows in batched(pieces, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    def pack(group: pa.Table) -> pa.Table:
        sequences = _pack_sequences(
            group.to_pylist(), capacity, pack_ids([pad_id]), unpadded_lengths
        )
        return pa.Table.from_pylist(list(sequences), _SEQUENCES_SCHEMA)

    pieces = texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECES_SCHEMA))
    return group_round_robin(pieces, "group", num_groups).applyInArrow(
        pack, from_arrow_schema(_SEQUENCES_SCHEMA)
    )


def first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin with enough capacity and return the bin indices."""
    # Tournament tree: leaves hold each bin's remaining capacity, internal nodes the maximum of their children.
    num_leaves = 1 << len(sizes).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        bins.append(node - num_leaves)
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins


def _split_documents(
    batches: Iterator[pa.RecordBatch],
    encode: Encoder,
    end_token: bytes,
    capacity: int,
    num_groups: int,
    seed: int,
) -> Iterator[tuple]:
    """Tokenize and split documents. Groups are assigned per piece to avoid skew from large or duplicate rows."""
    partition_id = TaskContext.get().partitionId()
    occurrences = Counter()
    for batch in batches:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
        ):
            ids = text_ids + end_token
            num_tokens = len(ids) // ID_BYTES
            # Count occurrences per distinct row so that row ids do not depend on read order in a rerun.
            doc_key = doc_id, xxhash.xxh3_64_intdigest(ids)
            occurrences[doc_key] += 1
            row_id = _stable_hash(seed, doc_key, partition_id, occurrences[doc_key])
            for start in range(0, num_tokens, capacity):
                piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield _stable_hash(
                    row_id, start
                ) % num_groups, doc_id, row_id, start, len(
                    piece
                ) // ID_BYTES, num_tokens, piece


def _stable_hash(*values: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(values).encode()) >> 1


def _pack_sequences(
    pieces: list[dict],
    capacity: int,
    pad_token: bytes,
    unpadded_lengths: Collection[int],
) -> Iterator[dict]:
    pieces.sort(key=lambda piece: (-piece["length"], piece["row_id"], piece["start"]))
    sequences = defaultdict(list)
    for piece, bin_index in zip(
        pieces, first_fit([piece["length"] for piece in pieces], capacity)
    ):
        sequences[piece.pop("group") << 32 | bin_index].append(piece)
    for sequence_id, sequence_pieces in sequences.items():
        num_tokens = 0
        for piece in sequence_pieces:
            piece["offset"] = num_tokens
            num_tokens += piece["length"]
        ids = b"".join(piece.pop("ids") for piece in sequence_pieces)
        if num_tokens not in unpadded_lengths:
            ids += pad_token * (capacity - num_tokens)
        yield {
            "sequence_id": sequence_id,
            "n_tokens": num_tokens,
            "ids": ids,
            "pieces": sequence_pieces,
        }
