"""Encode texts in word-level chunks, with a per-task cache to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cache size limit. Frequent words tend to appear early, so the cache keeps the first chunks seen and never evicts.
REMEMBERED_BYTES = 8 * 2**20

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_MAY_BEGIN_CHUNK = np.isin(_BYTES, list(b" .,;:!?")).tobytes()
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_BE_WHITE_SPACE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def read_tokenizer_json(file: str, base_dir: str | None = None) -> str:
    """Read a ``tokenizer.json``. A relative ``file`` is resolved against ``base_dir`` (default ``$TOKENIZER_DIR``).

    The contents are serialized with the tasks, so executors don't need a copy of the file.
    """
    return Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), file).read_text(
        encoding="utf-8"
    )


def split_into_chunks(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into zero-copy chunks, returning the chunks and the index of each text's first chunk.

    A chunk ends where a space follows a visible character, or where punctuation follows an ASCII letter. Neither
    words nor matches of the standard pre-tokenizer patterns span these boundaries.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    candidates = (
        np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_MAY_BEGIN_CHUNK), bool)[2:]
        )
        + 2
    )
    prev_bytes = data.take(candidates - 1)
    after_visible = np.where(
        prev_bytes < 0x80,
        prev_bytes > ord(" "),
        ~_MAY_BE_WHITE_SPACE.take(data.take(candidates - 2)),
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[candidates] = np.where(
        data.take(candidates) == ord(" "), after_visible, _IS_LETTER.take(prev_bytes)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


class ChunkedEncoder:
    """Caching encoder for non-null texts. ``encode_chunks`` must return one list of numbers per input chunk."""

    def __init__(self, encode_chunks: Callable[[list[str]], pa.LargeListArray]):
        self._convert = encode_chunks
        self._known = pa.array([], pa.large_string())
        self._lists = encode_chunks([])

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        chunks, text_offsets = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        encodings = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            encodings.offsets.take(text_offsets), encodings.values
        )

    def _look_up(self, chunks: pa.Array) -> pa.LargeListArray:
        # It is cheaper to build the hash table on the small input batch and probe it with the larger cache.
        batch_indices = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        decoded = [
            chunk.decode(errors="replace")
            for chunk in cache_misses.cast(pa.large_binary()).to_pylist()
        ]
        encodings = pa.concat_arrays([self._lists, self._convert(decoded)])
        if self._known.nbytes + cache_misses.nbytes <= REMEMBERED_BYTES:
            self._known, self._lists = (
                pa.concat_arrays([self._known, cache_misses]),
                encodings,
            )
        return encodings.take(cache_indices)
