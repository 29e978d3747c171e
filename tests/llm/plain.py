"""Brute-force reference implementations used to compute expected results."""

import os
import struct
import zlib
from collections.abc import Callable, Iterable
from functools import cache
from itertools import combinations

import numpy as np
import regex
import sentencepiece
import tokenizers
import xxhash


@cache
def encoder(vocabulary: str) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a whole text directly with the tokenizer library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    if vocabulary.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def words(text: str | None) -> list[str]:
    return regex.findall(r"[^\x20\x09-\x0D]+", text or "")


def wording(text: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()))


def bitwise_majority(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash(features: Iterable[str]) -> int:
    return bitwise_majority(
        [xxhash.xxh64_intdigest(feature.encode(), 42) for feature in features]
    )


def edit_distance(left: str, right: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from `left` to `right`, or to its closest substring if `anywhere` is set."""
    offsets = np.arange(len(right) + 1)
    code_points = np.array([ord(char) for char in right])
    row = offsets * (not anywhere)
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min() if anywhere else row[-1])


def brute_force_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(roots, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            low, high = sorted((roots[left], roots[right]))
            roots.update({node: low for node, root in roots.items() if root == high})
    return roots
