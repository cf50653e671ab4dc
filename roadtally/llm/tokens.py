"""Encode texts as token IDs, packed into bytes as little-endian unsigned 32-bit integers.

Tokenizing a word is far more expensive than a cache lookup, and most words in a corpus are repeats.
For tokenizers that ignore whitespace, each distinct word is therefore encoded once and cached.
Splitting, lookups and ID concatenation are vectorized with Arrow and NumPy; only cache misses reach Python.
"""

import re
import string
import struct
from array import array
from collections.abc import Buffer, Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadtally.llm.arrays import iter_runs, mix_bits

ID_BYTES = 4
CACHED_WORDS = 800_000
CACHED_BYTES = 32 << 20
TEXT_BYTES_PER_STEP = 512 << 10

Encoder = Callable[[pa.Array], Iterator[bytes]]

# Latin-1 letters, which Unicode normalisation never combines with adjacent letters.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD_PATTERN = f"^{_LETTER}+$"
_VALIDATION_TEXTS = [
    "  The Café's 12 naïve\tstraße-signs,  unmistakably\n\nÉCLAIRÉS!? 東京 (é.g.) end. ",
    *(f"word{mark} word{mark}s word{mark}{mark}" for mark in string.punctuation),
]


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def text_encoder(tokenizer_json: str) -> Encoder:
    """Return a function that encodes an array of non-null strings as packed token IDs, without adding special tokens.

    Cached word-level encoding is used if it matches the tokenizer's output on the validation texts.
    Tokenizers that emit whitespace tokens fail this check and fall back to encoding whole texts.
    """
    encoder = _WordEncoder(Tokenizer.from_str(tokenizer_json))
    samples = pa.array(_VALIDATION_TEXTS)
    return (
        encoder.by_word
        if list(encoder.by_word(samples)) == list(encoder.whole(samples))
        else encoder.whole
    )


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._split_word = tokenizer.model.tokenize
        self._model_letters = pa.array(
            [
                self._as_model_input(char) if re.match(_LETTER, char) else ""
                for char in map(chr, range(256))
            ]
        )
        # Split punctuation from the preceding word, unless that could break up a special token.
        special_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        split_chars = set(string.punctuation) - set(special_chars)
        self._is_mark = bytes(chr(byte) in split_chars for byte in range(256))
        self._cache = _WordCache()

    def whole(self, texts: pa.Array) -> Iterator[bytes]:
        return (pack_ids(self._ids_of(text.as_py())) for text in texts)

    def by_word(self, texts: pa.Array) -> Iterator[bytes]:
        for _, batch_slice in iter_runs(
            np.cumsum(pc.binary_length(texts).to_numpy()) // TEXT_BYTES_PER_STEP
        ):
            encoded = self._encode_step(texts[batch_slice])
            # Arrow's allocator would otherwise retain freed pages for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
            yield from encoded

    def _encode_step(self, texts: pa.Array) -> list[bytes]:
        words, text_offsets = self._split(texts)
        offsets, ids = _get_buffers(self._cache.look_up(words, self._encode_words))
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(offsets[text_offsets].tolist())
        ]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and each text's offset into it."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        offsets, data = _get_buffers(word_lists.values)
        punct_positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[punct_positions[_follows_letter(data, punct_positions)]] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        return _binary_from_buffers(boundaries, data), np.searchsorted(
            boundaries, offsets[word_lists.offsets.to_numpy()]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        plain_mask = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        inputs = pc.replace_with_mask(
            words, plain_mask, self._prepare(words.filter(plain_mask))
        )
        ids, offsets = [], [0]
        for word, is_plain in zip(
            np.asarray(inputs).tolist(), np.asarray(plain_mask).tolist()
        ):
            if is_plain:
                for token in self._split_word(word):
                    ids.append(token.id)
            else:
                ids += self._ids_of(word)
            offsets.append(len(ids))
        return _binary_from_buffers(
            np.array(offsets, np.int32) * ID_BYTES, pack_ids(ids)
        )

    def _prepare(self, plain_words: pa.Array) -> pa.Array:
        """Normalise and pre-tokenize Latin-1 words with a per-letter lookup table, skipping the tokenizer's slowest steps."""
        letters = _get_buffers(plain_words)[1].tobytes().decode().encode("latin-1")
        offsets, data = _get_buffers(
            self._model_letters.take(np.frombuffer(letters, np.uint8))
        )
        word_offsets = np.r_[0, np.cumsum(pc.utf8_length(plain_words).to_numpy())]
        return _binary_from_buffers(offsets[word_offsets], data).cast(pa.string())

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_model_input(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )


class _WordCache:
    """LFU cache of token IDs by word. When full, it evicts the least frequently used entries down to half capacity.

    Each word hashes to a pair of slots, and each slot points to a row to compare the word against, so lookups
    take constant time regardless of cache size. A word displaced by a hash collision is encoded again.
    """

    def __init__(self):
        self._words = _AppendableBinaryArray()
        self._ids = _AppendableBinaryArray()
        self._rows = np.zeros(2 * CACHED_WORDS, np.int32)
        self._uses = np.zeros(CACHED_WORDS, np.uint16)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token IDs for each word, calling ``encode`` on the distinct cache misses."""
        if (
            len(self._words) > CACHED_WORDS
            or len(self._words.data) + len(self._ids.data) > CACHED_BYTES
        ):
            self._keep_most_used()
        slots = self._slots(words)
        rows = self._matching(self._rows.take(slots), words)
        misses = np.flatnonzero(rows == 0)
        rows[misses] = self._matching(self._rows[slots[misses] ^ 1], words.take(misses))
        self._uses[rows] += 1
        misses = misses[rows[misses] == 0]
        if len(misses):
            new_words = pc.dictionary_encode(words.take(misses))
            rows[misses] = len(self._words) + new_words.indices.to_numpy()
            self._add(new_words.dictionary, encode(new_words.dictionary))
        return self._ids.take(rows)

    def _matching(self, rows: np.ndarray, words: pa.Array) -> np.ndarray:
        """Return each word's candidate row index if that row stores the word, or 0 otherwise."""
        # Compare lengths first to avoid copying a very long word for every short word that shares its slot.
        rows = rows * (self._words.lengths(rows) == pc.binary_length(words).to_numpy())
        return rows * np.asarray(pc.equal(self._words.take(rows), words))

    def _add(self, words: pa.Array, ids: pa.Array) -> None:
        """Insert each word into the less frequently used of its two slots. If new words collide, the first takes priority."""
        slots = self._slots(words)[::-1]
        rows = len(self._words) + np.arange(len(words))[::-1]
        existing_rows = self._rows[np.stack([slots, slots ^ 1])]
        primary_counts, alternate_counts = np.where(
            existing_rows == 0, 0, self._uses[existing_rows] + 1
        )
        slots ^= alternate_counts < primary_counts
        self._rows[slots] = rows
        can_relocate = (self._rows[slots] != rows) & (self._rows[slots ^ 1] == 0)
        self._rows[slots[can_relocate] ^ 1] = rows[can_relocate]
        self._words.extend(words)
        self._ids.extend(ids)

    def _keep_most_used(self) -> None:
        top_rows = (
            1
            + np.argsort(~self._uses[1 : len(self._words)], kind="stable")[
                : CACHED_WORDS // 2
            ]
        )
        retained_rows = top_rows[
            np.cumsum(self._words.lengths(top_rows) + self._ids.lengths(top_rows))
            <= CACHED_BYTES // 2
        ]
        words = self._words.take(retained_rows)
        ids = self._ids.take(retained_rows)
        hit_counts = self._uses[retained_rows]
        self._words, self._ids = _AppendableBinaryArray(), _AppendableBinaryArray()
        self._rows[:] = self._uses[:] = 0
        self._add(words, ids)
        # Decay the hit counts by half so that newer words can displace stale entries.
        self._uses[1 : len(self._words)] = hit_counts - hit_counts // 2

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Hash each word to a slot using its first eight bytes and, for longer words, its last eight bytes and length."""
        offsets, data = _get_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        uint64_windows = np.ndarray(
            len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
        )
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint8)
        hashes = mix_bits(uint64_windows[starts] << excess_bits)
        long_indices = np.flatnonzero(lengths > 8)
        hashes[long_indices] += uint64_windows[offsets[long_indices + 1] - 8] + lengths[
            long_indices
        ].astype(np.uint64)
        return ((mix_bits(hashes) >> 32) * len(self._rows) >> 32).view(np.int64)


class _AppendableBinaryArray:
    """A binary array that, unlike an Arrow array, supports in-place appends. Row 0 is always the empty byte string."""

    def __init__(self):
        self._offsets = array("i", [0, 0])
        self.data = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def take(self, rows: np.ndarray) -> pa.Array:
        return _binary_from_buffers(self._offsets, self.data).take(rows)

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        offsets = np.frombuffer(self._offsets, np.int32)
        return offsets[1:].take(rows) - offsets.take(rows)

    def extend(self, values: pa.Array) -> None:
        offsets, data = _get_buffers(values)
        self._offsets.frombytes((offsets[1:] + len(self.data)).tobytes())
        self.data += memoryview(data)


def _follows_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each byte position in UTF-8 data immediately follows a Latin-1 letter."""
    padded = np.pad(data, (2, 0))
    lead_byte = padded[positions]
    lowercased = padded[positions + 1] | 0x20
    # 0xC3 is the lead byte for À through ÿ, all of which are letters except × and ÷.
    return ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (
        (lead_byte == 0xC3) & (lowercased != "÷".encode()[1])
    )


def _get_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to 0) and data buffer of a string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _binary_from_buffers(offsets: np.ndarray | array, data: Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
