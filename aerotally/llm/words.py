"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aerotally.llm.arrays import sizes_to_offsets, slice_by_cost

# Lookup tables of the bytes that can be part of a word after ASCII lowercasing.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

CHUNK_BYTES = 1 << 20
# Fixed per-row overhead, which also limits the size of chunks of very short texts.
_ROW_BYTES = 256


def slice_texts_by_bytes(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totaling about ``limit`` bytes, to bound task memory use."""
    return slice_by_cost(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], limit):
            yield batch[row_slice]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each newline-terminated, and return the bytes and text offsets."""
    texts = texts.cast(pa.string())
    terminated = pc.binary_join_element_wise(texts, "", "\n")
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``i`` is ``letters[starts[i]:ends[i]]``, ASCII-lowercased.

    Text ``j`` starts at byte ``origins[j]`` and spans words ``bounds[j]`` to ``bounds[j + 1]``.
    """

    letters: np.ndarray
    in_word: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Tokenize ``texts``, which must not contain nulls."""
        content, text_offsets = concat_texts(texts)
        in_word = np.frombuffer(content.translate(word_bytes), bool)
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        lowercased = np.frombuffer(content.lower(), np.uint8)
        return cls(
            lowercased,
            in_word,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def line_bounds(self) -> np.ndarray:
        """Return line boundaries as word offsets, skipping lines with no words."""
        newlines = np.flatnonzero(self.letters == ord("\n"))
        return np.union1d([0], np.searchsorted(self.starts, newlines))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as bytes and each word's index into that dictionary."""
        offsets = sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.letters[self.in_word]),
        ]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        terms, term_indices = self.vocabulary()
        term_hashes = map(
            xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(term_hashes, np.uint64, len(terms))[term_indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class PhraseHasher:
    """Hashes any word n-gram in constant time using a polynomial rolling hash modulo 2**64."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, word_hashes: np.ndarray) -> None:
        size = len(word_hashes)
        powers = np.cumprod(np.full(size, self._BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )
        self._inverses = np.cumprod(
            np.full(size, pow(self._BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(sums * self._inverses[starts])
