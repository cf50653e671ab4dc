"""Substring deduplication: remove passages that repeat earlier text, using fixed-size blocks as anchors.

If texts are split into blocks of half ``min_words`` words, any repeat of at least ``min_words`` words
contains a complete block of the original. Only those blocks therefore need to be indexed:

1. **Index and probe.** Index each text's non-overlapping blocks, and probe the index with every sliding
   window of the same length. Both are shuffled as 32-bit hashes, without positions.
2. **Extend.** Extend each matching probe and block left and right into the passages of ``min_words``
   words that it anchors. Group passages by a 96-bit digest and mark all but the first occurrence as
   duplicates. Extending hits pairwise would be quadratic in the number of occurrences.
3. **Chain.** Merge overlapping or adjacent duplicates into maximal spans.

Documents are partitioned into *buckets* and hashes into the same number of *shards*, both bounded in
size. In each step, a bucket sends a shard one packet of deduplicated hashes, so a passage that occurs
in every document adds only one entry per bucket to its shard. The texts are shuffled once, and all
steps reuse that shuffle output.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    size,
    struct,
    substring,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from roadtally.llm.arrays import (
    find_sorted,
    is_in,
    concat_ranges,
    run_starts,
    mix_bits,
    sorted_distinct,
)
from roadtally.llm.groups import group_round_robin, get_shuffle_partitions
from roadtally.llm.packets import Payload, PacketFormat, get_receiver
from roadtally.llm.text import document_key, evaluate_once, utf8_bytes
from roadtally.operators.joins import look_up
from roadtally.storage import materialize

BUCKET_BYTES = 6 << 20

# Sentinel that sorts documents with a null ID last.
_MAX_DOC_ID = np.iinfo(np.int64).max
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

_DOCUMENT_KEY_FIELDS = [("doc_id", pa.int64()), ("text_hash", pa.int64())]
_TEXTS_SCHEMA = pa.schema(
    [("bucket", pa.int32()), *_DOCUMENT_KEY_FIELDS, ("text", pa.binary())]
)
_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "words", "start_byte", "end_byte")]
)
_REPEATS_SCHEMA = pa.schema([*_DOCUMENT_KEY_FIELDS, ("repeats", pa.list_(_SPAN_TYPE))])

# Packet formats for the two round trips between buckets and shards.
_PROBE_PACKETS = PacketFormat(blocks=np.uint32, probes=np.uint32, again=np.uint32)
_HIT_PACKETS = PacketFormat(hits=np.uint32)
_PASSAGE_PACKETS = PacketFormat(
    hashes=np.uint32, digests=np.uint64, ids=np.int64, starts=np.uint32, known=np.uint32
)
_DUPLICATE_PACKETS = PacketFormat(starts=np.uint32)


def remove_repeats(
    docs: DataFrame, min_words: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs at an earlier start position in the input.

    Positions are ordered by ``doc_id``, then by offset within the document. Adds these columns:

    - ``repeats``: the maximal spans removed, each with its zero-based word offset ``start``, its
      length in ``words``, and its ``start_byte`` and ``end_byte`` in the UTF-8 text.
    - ``n_removed``: the number of words removed.
    - ``kept_text``: the remaining text with whitespace preserved, or null if the text is null.

    Null or empty texts have no words. A null ``doc_id`` sorts last. Rows with the same ID and text count as
    one document and get identical results. Different texts with the same ID are ordered by a hash.
    """
    joined = look_up(
        docs, document_key(), materialize(find_repeats(docs, min_words, bucket_bytes))
    )
    joined = joined.withColumn(
        "repeats", coalesce("repeats", array().cast(joined.schema["repeats"].dataType))
    )
    return joined.withColumns(
        {
            "n_removed": aggregate(
                "repeats",
                lit(0).cast("long"),
                lambda total, span: total + span["words"],
            ),
            "kept_text": _remove_spans(col("text"), col("repeats")),
        }
    )


def find_repeats(
    docs: DataFrame, min_words: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``key`` and ``repeats`` for each document with duplicate passages; see :func:`remove_repeats`."""
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    texts = docs.select(
        document_key().alias("key"), utf8_bytes("text").alias("text")
    ).select("key.*", "text")
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    # For small inputs, shrink buckets to as little as 1/32 of bucket_bytes so that every task gets work.
    full_buckets = total_bytes / bucket_bytes
    finder = _RepeatFinder(
        min_words,
        parts=math.ceil(
            max(full_buckets, min(get_shuffle_partitions(docs), 32 * full_buckets))
        ),
    )
    bucketed = texts.mapInArrow(finder.deal, from_arrow_schema(_TEXTS_SCHEMA))

    def group_by(partition_col: str, df: DataFrame) -> GroupedData:
        # Re-alias the columns on each use to avoid an ambiguous self-join with DataFrames derived from the texts.
        return group_round_robin(df.toDF(*df.columns), partition_col, finder.parts)

    def process_replies(
        replies: DataFrame,
        step: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        cogrouped = group_by("bucket", bucketed).cogroup(group_by("receiver", replies))
        return cogrouped.applyInArrow(lambda rows, packets: step(rows, packets), schema)

    probes = group_by("bucket", bucketed).applyInArrow(
        lambda rows: finder.send_probes(rows), _PROBE_PACKETS.schema
    )
    hits = group_by("receiver", probes).applyInArrow(_match_probes, _HIT_PACKETS.schema)
    passages = process_replies(hits, finder.extend, _PASSAGE_PACKETS.schema)
    duplicates = group_by("receiver", passages).applyInArrow(
        _find_duplicate_passages, _DUPLICATE_PACKETS.schema
    )
    repeats = process_replies(
        duplicates, finder.chain, from_arrow_schema(_REPEATS_SCHEMA)
    )
    return repeats.select(struct("doc_id", "text_hash").alias("key"), "repeats")


class _Bucket:
    """A bucket's documents, sorted and concatenated, with words indexed consecutively across documents."""

    def __init__(self, rows: pa.Table):
        self.number = rows["bucket"][0].as_py()
        compressed = dict(
            zip(
                zip(rows["doc_id"].to_pylist(), rows["text_hash"].to_pylist()),
                rows["text"].to_pylist(),
            )
        )
        self.keys = sorted(
            compressed,
            key=lambda key: (
                _MAX_DOC_ID if key[0] is None else key[0],
                _hash_document_key(key),
            ),
        )
        self.ids = np.array(
            [_MAX_DOC_ID if doc_id is None else doc_id for doc_id, _ in self.keys],
            np.int64,
        )
        texts = [zstandard.decompress(compressed[key]) for key in self.keys]
        self._bytes = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        self._in_word = (self._bytes != ord(" ")) & (
            (self._bytes < ord("\t")) | (self._bytes > ord("\r"))
        )
        boundaries = (
            np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        ).astype(np.uint32)
        self.word_starts = boundaries[0::2]
        self.word_ends = boundaries[1::2]
        self.first_bytes = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first_words = np.searchsorted(self.word_starts, self.first_bytes)

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes for each word."""
        offsets = np.append(
            0, np.cumsum(self.word_ends - self.word_starts, dtype=np.int64)
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self._bytes[self._in_word]),
        ]
        encoded = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False))),
            np.uint64,
        )
        codes = encoded.indices.to_numpy()
        return digests[0::2][codes], digests[1::2][codes]

    def starts(self, length: int, step: int = 1) -> np.ndarray:
        """Return the start indices of the ``length``-word windows within each document, with stride ``step``."""
        counts = np.maximum(0, (np.diff(self.first_words) - length) // step + 1)
        return np.repeat(self.first_words[:-1], counts) + step * concat_ranges(
            np.zeros_like(counts), counts
        )

    def documents_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_words, positions, side="right") - 1


@dataclass(frozen=True)
class _RepeatFinder:
    """The document-side steps of the search. ``parts`` is both the bucket count and the shard count."""

    min_words: int
    parts: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compress each document and assign it a bucket, deduplicating rows within the task to avoid skew."""
        compressor = zstandard.ZstdCompressor(level=1)
        seen = set()
        for batch in batches:
            rows = []
            for key, text in zip(
                zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()),
                batch["text"],
            ):
                if key not in seen:
                    seen.add(key)
                    rows.append(
                        (
                            _hash_document_key(key) * self.parts >> 64,
                            *key,
                            compressor.compress(text.as_py()),
                        )
                    )
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_TEXTS_SCHEMA)

    def send_probes(self, rows: pa.Table) -> pa.Table:
        """Build per-shard packets of the bucket's blocks, distinct probes and probes that occur more than once."""
        bucket = _Bucket(rows)
        anchors = self._addresses(bucket.word_hashes()[0], self.block_words)
        probes = np.sort(anchors[bucket.starts(self.block_words)])
        is_first = run_starts(probes)
        blocks = sorted_distinct(
            anchors[bucket.starts(self.block_words, step=self.block_words)]
        )
        duplicate_probes = sorted_distinct(probes[~is_first])
        return _PROBE_PACKETS.pack(
            bucket.number,
            blocks=_to_shards(blocks),
            probes=_to_shards(probes[is_first]),
            again=_to_shards(duplicate_probes),
        )

    def extend(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Build per-shard packets of each anchored passage's first occurrence in the bucket and its duplicates' starts."""
        if not hits.num_rows:
            return _PASSAGE_PACKETS.nothing()
        bucket = _Bucket(rows)
        hashes, secondary_hashes = bucket.word_hashes()
        starts = self._anchored(bucket, hashes, hits)
        addresses = self._addresses(hashes, self.min_words)[starts]
        digests = _rolling_hash(secondary_hashes, self.min_words)[starts]
        order = np.lexsort((digests, addresses))
        is_first = np.empty(len(order), bool)
        is_first[order] = run_starts(addresses[order], digests[order])
        # Later occurrences are known duplicates, which the shards only pass through. Distribute them
        # round-robin so that a very common passage does not skew its shard.
        shards, low_bits = _to_shards(addresses[is_first])
        passthrough_shards = np.resize(
            sorted_distinct(shards), np.count_nonzero(~is_first)
        )
        return _PASSAGE_PACKETS.pack(
            bucket.number,
            hashes=(shards, low_bits),
            digests=(shards, digests[is_first]),
            ids=(shards, bucket.ids[bucket.documents_of(starts[is_first])]),
            starts=(shards, starts[is_first]),
            known=(passthrough_shards, starts[~is_first]),
        )

    def chain(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge each document's overlapping or adjacent duplicate passages into maximal spans."""
        if not duplicates.num_rows:
            return _REPEATS_SCHEMA.empty_table()
        bucket = _Bucket(rows)
        starts = np.sort(_DUPLICATE_PACKETS.values(duplicates, "starts")).astype(
            np.int64
        )
        doc_indices = bucket.documents_of(starts)
        is_span_start = run_starts(doc_indices) | (
            np.diff(starts, prepend=0) > self.min_words
        )
        doc_indices, first, last = (
            doc_indices[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + self.min_words - 1,
        )
        spans = [
            first - bucket.first_words[doc_indices],
            last - first + 1,
            bucket.word_starts[first] - bucket.first_bytes[doc_indices],
            bucket.word_ends[last] - bucket.first_bytes[doc_indices],
        ]
        offsets = np.flatnonzero(run_starts(doc_indices))
        repeats = pa.ListArray.from_arrays(
            np.append(offsets, len(doc_indices)).astype(np.int32),
            pa.StructArray.from_arrays(
                [column.astype(np.int32) for column in spans], fields=list(_SPAN_TYPE)
            ),
        )
        return pa.table(
            [*zip(*(bucket.keys[index] for index in doc_indices[offsets])), repeats],
            schema=_REPEATS_SCHEMA,
        )

    def _anchored(
        self, bucket: _Bucket, hashes: np.ndarray, hits: pa.Table
    ) -> np.ndarray:
        """Return the start indices of passages in which a hit could be the original's first complete block."""
        hit_addresses = _HIT_PACKETS.senders(hits, "hits").astype(
            np.uint64
        ) << np.uint64(32) | _HIT_PACKETS.values(hits, "hits")
        is_hit = is_in(self._addresses(hashes, self.block_words), hit_addresses)
        is_anchored = is_hit.copy()
        for shift in range(1, self.block_words):
            is_anchored[:-shift] |= is_hit[shift:]
        starts = bucket.starts(self.min_words)
        return starts[is_anchored[starts]]

    def _addresses(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return an address per ``length``-word window: its shard in the high 32 bits and its hash in the low 32."""
        window_hashes = mix_bits(_rolling_hash(hashes, length))
        return (window_hashes >> np.uint64(32)) * np.uint64(
            self.parts
        ) & ~_LOW_32_MASK | window_hashes & _LOW_32_MASK


def _match_probes(packets: pa.Table) -> pa.Table:
    """Build per-bucket packets of the probes that match an indexed block and occur more than once in the corpus."""
    index = sorted_distinct(_PROBE_PACKETS.values(packets, "blocks"))
    probes = _PROBE_PACKETS.values(packets, "probes")
    positions = find_sorted(
        index, np.sort(np.append(probes, _PROBE_PACKETS.values(packets, "again")))
    )
    # Every block matches the window at its own position, so a hit requires a second match.
    is_hit = is_in(probes, index[positions[~run_starts(positions)]])
    return _HIT_PACKETS.pack(
        get_receiver(packets),
        hits=(_PROBE_PACKETS.senders(packets, "probes")[is_hit], probes[is_hit]),
    )


def _find_duplicate_passages(packets: pa.Table) -> pa.Table:
    """Build per-bucket packets of the start indices of all but the first occurrence of each passage."""
    packets = packets.sort_by("sender")
    hashes, digests, ids = (
        _PASSAGE_PACKETS.values(packets, name) for name in ("hashes", "digests", "ids")
    )
    order = np.lexsort((ids, hashes, digests))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~run_starts(hashes[order], digests[order])
    buckets = np.append(
        _PASSAGE_PACKETS.senders(packets, "starts")[is_duplicate],
        _PASSAGE_PACKETS.senders(packets, "known"),
    )
    starts = np.append(
        _PASSAGE_PACKETS.values(packets, "starts")[is_duplicate],
        _PASSAGE_PACKETS.values(packets, "known"),
    )
    return _DUPLICATE_PACKETS.pack(get_receiver(packets), starts=(buckets, starts))


def _hash_document_key(key: tuple[int | None, int]) -> int:
    """Hash a key for both bucketing and breaking ties between equal IDs, so bucket order matches tie-break order."""
    return xxhash.xxh3_64_intdigest(repr(key).encode())


def _rolling_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` values as a weighted sum, with a separate odd multiplier per position."""
    window_hashes = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for offset in range(length):
        window_hashes += hashes[offset : offset + len(window_hashes)] * np.uint64(
            xxhash.xxh3_64_intdigest(b"", offset) | 1
        )
    return window_hashes


def _to_shards(addresses: np.ndarray) -> Payload:
    return addresses >> np.uint64(32), addresses.astype(np.uint32)


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(content: Column) -> Column:
        starts = concat(array(lit(0)), spans["end_byte"])
        ends = concat(spans["start_byte"], array(F.length(content)))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return concat_ws("", gaps)

    return when(
        size(spans) > 0, evaluate_once(text.cast("binary"), concat_gaps)
    ).otherwise(text)
