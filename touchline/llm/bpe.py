"""Byte-pair encoding (BPE) and decoding of full texts using a byte-level ``tokenizer.json`` vocabulary.

Merging (:mod:`touchline.llm.rank_array`) and decoding are implemented in this package. Only the normalizer and
pre-tokenizer run in the ``tokenizers`` library, because token IDs depend on the exact Unicode tables it was built with.
"""

import functools
import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.batches import (
    BatchFunction,
    append_computed_columns,
    to_list_array,
    pack_token_ids,
    text_or_empty,
)
from touchline.llm.chunks import ChunkedEncoder, split_into_chunks, read_tokenizer_json
from touchline.llm.rank_array import MergeTable, merge_words


def _byte_level_alphabet() -> list[str]:
    """Return the character for each byte: visible Latin-1 maps to itself, the rest to code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


class Vocabulary:
    """Lookup tables for encoding and decoding, built from the contents of a ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        alphabet = _byte_level_alphabet()
        _validate_tokenizer_settings(settings, alphabet)
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }

        # Indexed by byte-level character code point: the token ID within a word and at the end of a word.
        self._letter_ids = np.zeros((ord(max(alphabet)) + 1, 2), dtype=np.int32)
        self._letter_ids[list(map(ord, alphabet))] = [
            (vocab[char], vocab[char + word_suffix]) for char in alphabet
        ]

        # Without a decoder, the raw token strings are joined with spaces.
        self._separator = b" " if settings["decoder"] is None else b""
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.encode()
                if self._separator
                else token.translate(char_to_byte).encode("latin-1")
            )
            for token, token_id in vocab.items()
            if token not in self._special_ids
        } | {token_id: token.encode() for token, token_id in self._special_ids.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        self._splitter_definition = json.dumps(settings | empty_model)
        _validate_chunk_boundaries(self._word_splitter())

    def encoder(self) -> Callable[[pa.Array], pa.LargeListArray]:
        """Return a function that encodes texts as lists of token IDs. Special tokens map to their reserved IDs."""
        split = _with_fast_path(self._word_splitter())
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )

        def encode_chunks(chunks: list[str]) -> pa.LargeListArray:
            words = []
            chunk_offsets = [0]
            special_ids_by_index = {}
            for chunk in chunks:
                plain_text, *rest = special_pattern.split(chunk)
                words += split(plain_text)
                for token, plain_text in zip(rest[::2], rest[1::2]):
                    # Any single-character word works as a placeholder, since no merges apply to it.
                    special_ids_by_index[len(words)] = self._special_ids[token]
                    words += ["!", *split(plain_text)]
                chunk_offsets.append(len(words))
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
            symbols = self._letter_ids[code_points, 0]
            word_ends = np.cumsum(lengths) - 1
            symbols[word_ends] = self._letter_ids[code_points[word_ends], 1]
            symbols[word_ends[list(special_ids_by_index)]] = list(
                special_ids_by_index.values()
            )
            ids, counts = merge_words(symbols, lengths, self._merges)
            return to_list_array(
                np.diff(np.append(0, np.cumsum(counts))[chunk_offsets]), ids
            )

        return ChunkedEncoder(encode_chunks)

    def decode(self, id_lists: pa.LargeListArray) -> list[str]:
        """Decode each list of token IDs to text. Unknown IDs are skipped and invalid UTF-8 becomes U+FFFD."""
        tokens = self._spellings.take(
            np.minimum(id_lists.values.to_numpy(), len(self._spellings) - 1)
        )
        offsets = id_lists.offsets
        if tokens.null_count:
            cumulative_valid = np.append(
                0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
            )
            tokens = tokens.drop_null()
            offsets = cumulative_valid[offsets]
        separator = pa.scalar(self._separator, pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _word_splitter(self) -> Callable[[str], list[str]]:
        """Return a function that normalizes text and pre-tokenizes it into words in the byte-level alphabet."""
        tokenizer = Tokenizer.from_str(self._splitter_definition)
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def encode_texts(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (token IDs packed as little-endian uint32) and ``n_tokens``.

    If ``with_decoded`` is set, the same pass also adds ``decoded``, matching the output of :func:`decode_ids`. No
    special tokens are inserted, and there is no truncation, padding or shuffle. Null text is treated as empty and
    has no tokens. Duplicate rows are preserved, and empty input produces empty output. Other columns pass through
    unless a new column has the same name.
    """
    vocabulary = Vocabulary(read_tokenizer_json(tokenizer_file))

    def make_batch_fn() -> BatchFunction:
        encode = vocabulary.encoder()

        def encode_batch(texts: pa.Array) -> list:
            id_lists = encode(texts)
            columns = [
                pack_token_ids(id_lists.offsets.to_numpy(), id_lists.values.to_numpy()),
                id_lists.value_lengths(),
            ]
            return [*columns, vocabulary.decode(id_lists)] if with_decoded else columns

        return encode_batch

    return append_computed_columns(
        docs,
        text_or_empty(),
        make_batch_fn,
        "ids binary, n_tokens bigint" + ", decoded string" * with_decoded,
    )


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the packed ``ids`` into ``decoded``, keeping special tokens. Null ``ids`` decode to an empty string."""
    vocabulary = Vocabulary(read_tokenizer_json(tokenizer_file))

    def decode_batch(packed_ids: pa.Array) -> list:
        id_lists = [np.frombuffer(ids, "<u4") for ids in packed_ids.to_pylist()]
        return [vocabulary.decode(pa.array(id_lists, pa.large_list(pa.uint32())))]

    return append_computed_columns(
        df, F.coalesce("ids", F.lit(b"")), lambda: decode_batch, "decoded string"
    )


def _with_fast_path(split: Callable[[str], list[str]]) -> Callable[[str], list[str]]:
    """Wrap ``split`` with a fast path for the most common chunk: a space followed by one Latin-script word.

    The fast path is only used if ``split`` does no more than trim and lowercase such chunks.
    """
    letters = "".join(
        chr(code) for code in (*range(0x80), *range(0xC0, 0x100)) if chr(code).isalpha()
    )
    lowercase, uppercase = (
        "".join(filter(predicate, letters)) for predicate in (str.islower, str.isupper)
    )
    is_single_word = re.compile(f" [{uppercase}{lowercase}][{lowercase}]*").fullmatch
    alphabet = _byte_level_alphabet()

    def fast_split(normalize: Callable[[str], str], text: str) -> list[str]:
        return (
            [normalize(text).encode().decode("latin-1").translate(alphabet)]
            if is_single_word(text)
            else split(text)
        )

    samples = [f" {first_letter}{lowercase}" for first_letter in letters]
    for normalize in (str, str.lower, str.lstrip, lambda text: text.lstrip().lower()):
        if all(fast_split(normalize, sample) == split(sample) for sample in samples):
            return functools.partial(fast_split, normalize)
    return split


def _validate_tokenizer_settings(settings: dict, alphabet: list[str]) -> None:
    model = settings["model"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "no byte-level alphabet": '"ByteLevel"'
        not in json.dumps(settings["pre_tokenizer"])
        or not all(char in model["vocab"] for char in alphabet),
        "a decoder other than ByteLevel": (
            settings["decoder"] or {"type": "ByteLevel"}
        )["type"]
        != "ByteLevel",
        "options on added tokens": any(
            token[option] for token in settings["added_tokens"] for option in options
        ),
        "spaces in added tokens": any(
            " " in token["content"] for token in settings["added_tokens"]
        ),
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
    }
    if violations := [name for name, is_present in unsupported.items() if is_present]:
        raise ValueError(
            f"This tokenizer isn't supported, as it has {', '.join(violations)}"
        )


def _validate_chunk_boundaries(split: Callable[[str], list[str]]) -> None:
    sample = "One word, it's 12 more... \n and  so on "
    chunks = split_into_chunks(pa.array([sample]))[0].to_pylist()
    if split(sample) != [word for chunk in chunks for word in split(chunk)]:
        raise ValueError(
            "This tokenizer isn't supported, as its words reach across spaces or sentence marks"
        )
