"""Cached tokenization that encodes each distinct text fragment once.

With the usual split patterns, a token never continues from a visible character into whitespace,
from a letter into punctuation, or past a lone line feed. Splitting at these boundaries leaves the
token ids unchanged, and a corpus has far fewer distinct fragments than words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.arrays import from_raw_bytes, to_raw_bytes, slice_by_weight

SLICE_BYTES = 8 << 20

# One- and two-byte UTF-8 letters that remain letters after NFC normalization and lowercasing.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x800))
    if letter.lower().isalpha() and unicodedata.is_normalized("NFC", letter)
)

_MEMORY_BYTES = 64 << 20
_NEW_BYTES_PER_CALL = 256 << 10

_BLANK, _SIGN = 1, 2
_BYTE_CLASSES = bytes(
    _BLANK if byte in b" \n" else _SIGN if byte in b"!#$%&*,.:;?" else 0
    for byte in range(256)
)
_SPACES = [space for space in map(chr, range(0x3001)) if space.isspace()]


def _build_suffix_table(characters) -> np.ndarray:
    """Build a lookup table of the possible last two bytes of a text ending in one of `characters`."""
    table = np.zeros((256, 256), bool)
    for *prefix, last_byte in (character.encode() for character in characters):
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table.ravel()


_MAY_END_SPACE = _build_suffix_table(_SPACES)
_ENDS_LETTER = _build_suffix_table(PLAIN_LETTERS)
_MAY_START_SPACE = np.isin(np.arange(256), [space.encode()[0] for space in _SPACES])


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where splitting is guaranteed not to change the token ids."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    candidates = np.flatnonzero(classes != 0)
    prev_bytes = data.take(candidates - 2, mode="clip").astype(np.intp) << 8
    prev_bytes |= data.take(candidates - 1, mode="clip")
    splits = candidates[
        np.where(
            classes[candidates] == _SIGN,
            _ENDS_LETTER[prev_bytes],
            ~_MAY_END_SPACE[prev_bytes],
        )
    ]
    line_starts = splits[data[splits] == ord("\n")] + 1
    return np.append(
        splits, line_starts[~_MAY_START_SPACE[data.take(line_starts, mode="clip")]]
    )


class Lexicon:
    """A memory-bounded cache of token ids for previously encoded fragments.

    `encode_fragments` maps an array of fragments to an array of their ids, packed as 32-bit
    integers. If `cut` is False, each text is treated as a single fragment.
    """

    def __init__(self, encode_fragments: Callable[[pa.Array], pa.Array], cut: bool):
        self._encode_fragments = encode_fragments
        self._cut = cut
        self._forget()

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, appending `end_id` if given."""
        pa.default_memory_pool().release_unused()
        data, text_offsets = to_raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cut:
            is_boundary[find_safe_split_points(data)] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = from_raw_bytes(data, boundaries).dictionary_encode()
        packed_ids, byte_offsets = to_raw_bytes(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        ids = packed_ids.view(np.int32)
        id_offsets = byte_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        if end_id is not None:
            ids = np.insert(ids, id_offsets[1:], end_id)
            id_offsets += np.arange(len(id_offsets))
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)

    def _forget(self) -> None:
        self._fragments: list[pa.Array] = []
        self._ids: list[pa.Array] = []

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        if sum(chunk.nbytes for chunk in self._fragments + self._ids) > _MEMORY_BYTES:
            self._forget()
        # Probe the few requested fragments with the cached ones to avoid a persistent hash table.
        matches = pc.index_in(
            pa.chunked_array(self._fragments, fragments.type), fragments
        )
        id_chunks = (
            pa.chunked_array(self._ids, fragments.type)
            .filter(matches.is_valid())
            .chunks
        )
        hit_idx = matches.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(fragments)), hit_idx)

        uncached = fragments.take(miss_idx)
        for chunk in slice_by_weight(
            pc.binary_length(uncached).to_numpy(), _NEW_BYTES_PER_CALL
        ):
            id_chunks.append(self._encode_fragments(uncached[chunk]))
            self._fragments.append(uncached[chunk])
            self._ids.append(id_chunks[-1])
        inverse_idx = np.empty(len(fragments), np.int64)
        inverse_idx[np.append(hit_idx, miss_idx)] = np.arange(len(fragments))
        return (
            pa.chunked_array(id_chunks, fragments.type)
            .combine_chunks()
            .take(inverse_idx)
        )
