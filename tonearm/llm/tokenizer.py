"""Batch tokenization with a pretrained vocabulary."""

import os
import zlib
from array import array
from collections.abc import Callable, Collection, Iterator
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tonearm.llm.batches import SPACE, sizes_to_offsets, even_slices, flat_bytes
from tonearm.session import ship_with_tasks

ship_with_tasks(__name__)

ENCODING_BATCH_BYTES = 4 << 20
LIBRARY_BATCH_BYTES = 4 << 10
MEMO_BYTES = 128 << 20
MEMO_ENTRY_BYTES = 120

# The second-to-last byte of each multi-byte UTF-8 whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Detects vocabularies that add a start-of-text marker or contain multi-word tokens.
PROBE = "It's one of the best , in the  end, e.g. in a.com: 1 000 000 \n é \u00a0 漢 字 . . . <s> <|endoftext|> x "


class Tokenizer:
    """Encodes text to token IDs, using `tokenizers` for a .json vocabulary or `sentencepiece` for a .model one.

    Relative paths are resolved against TOKENIZER_DIR. Only the process that constructs the tokenizer needs access to
    the file. No special tokens are added, and no truncation or padding is applied.

    Texts are pre-tokenized at safe boundaries: before a space that follows a non-whitespace character, and before a
    period or comma that follows a letter in a-z. This spreads a long text over multiple library calls and lets each
    distinct word be encoded once and cached. If pre-tokenization changes the encoding of `PROBE`, the vocabulary has
    no safe boundaries and texts are encoded without splitting.
    """

    def __init__(self, path: str):
        vocab_file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if vocab_file.suffix not in (".json", ".model"):
            raise ValueError(
                f"{vocab_file} is neither a .json nor a .model vocabulary."
            )
        self._is_json = vocab_file.suffix == ".json"
        self._vocabulary = vocab_file.read_bytes()
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words, text_offsets = self._words(texts)
        byte_sizes = [
            pc.binary_length(ids).to_numpy().take(indices)
            for ids, indices in self._encoded(words)
        ]
        return (
            np.diff(
                sizes_to_offsets(np.concatenate([np.empty(0, np.int64), *byte_sizes]))[
                    text_offsets
                ]
            )
            // 4
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, with `eos_id` appended to each text, and the per-text offsets."""
        words, text_offsets = self._words(texts)
        chunks = [ids.take(indices) for ids, indices in self._encoded(words)]
        data, word_offsets = flat_bytes(
            pa.concat_arrays([pa.array([], pa.large_binary()), *chunks])
        )
        token_offsets = word_offsets[text_offsets] // 4
        return np.insert(
            data.view(np.int32), token_offsets[1:], eos_id
        ), token_offsets + np.arange(len(token_offsets))

    @cached_property
    def _library(self) -> Callable[[list[str]], list[list[int]]]:
        if not self._is_json:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._vocabulary
            )
            return lambda texts: processor.encode(texts, num_threads=1)
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if hasattr(tokenizer.model, "_resize_cache"):
            # Each word is passed to the library only once, so its internal cache would only add overhead.
            tokenizer.model._resize_cache(0)
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    @cached_property
    def _has_safe_boundaries(self) -> bool:
        words, _ = _cut_into_words(pa.array([PROBE]))
        return sum(self._library(words.to_pylist()), []) == self._library([PROBE])[0]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            _cut_into_words(texts)
            if self._has_safe_boundaries
            else (texts, np.arange(len(texts) + 1))
        )

    def _encoded(self, words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each batch, yield the packed token IDs of its distinct words and each word's dictionary index."""
        for batch_slice in even_slices(
            pc.binary_length(words).to_numpy(), 2 * ENCODING_BATCH_BYTES
        ):
            dict_encoded = words[batch_slice].dictionary_encode()
            yield self._packed_ids(
                dict_encoded.dictionary
            ), dict_encoded.indices.to_numpy()

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        if self._memo_bytes > MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be inserted early.
            self._memo = dict(islice(self._memo.items(), len(self._memo) // 2))
            self._memo_bytes = _memo_bytes(self._memo.keys(), self._memo.values())
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._memo.get, words)), pa.large_binary())
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_words = words[is_miss].tolist()
        sizes = pc.binary_length(distinct_words).to_numpy()[is_miss]
        packed_ids = []
        for batch_slice in even_slices(sizes, LIBRARY_BATCH_BYTES):
            packed_ids += [
                array("i", ids).tobytes()
                for ids in self._library(new_words[batch_slice])
            ]
        self._memo.update(zip(new_words, packed_ids))
        self._memo_bytes += _memo_bytes(new_words, packed_ids)
        return pc.replace_with_mask(
            cached_ids, is_miss, pa.array(packed_ids, pa.large_binary())
        )


def _memo_bytes(words: Collection[str], packed_ids: Collection[bytes]) -> int:
    return (
        sum(map(len, words)) + sum(map(len, packed_ids)) + MEMO_ENTRY_BYTES * len(words)
    )


def _cut_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries, returning a flat array of words and the per-text offsets into it."""
    data, text_offsets = flat_bytes(texts)
    spaces = np.flatnonzero(data[2:] == SPACE) + 2
    prev_bytes = data[spaces - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (prev_bytes > SPACE) & (
        (prev_bytes < 0x80) | ~np.isin(data[spaces - 2], WIDE_SPACE_BYTES)
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def ids_crc32(lists: pa.Array) -> pa.Array:
    """Compute the unsigned CRC-32 of each list of token IDs, serialized as little-endian 32-bit integers."""
    values = lists.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(values[a:b]) for a, b in pairwise(lists.offsets.to_numpy())],
        pa.int64(),
    )
