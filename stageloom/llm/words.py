"""Batch tokenization into flat arrays, and 64-bit hashing of words and word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stageloom.llm.batches import sizes_to_offsets


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. ``codes[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        ).spelled(encoded.dictionary)

    def spelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return the texts with a replacement vocabulary, dropping tokens that map to an empty string."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return TokenizedTexts(
            vocabulary,
            self.codes[is_nonempty],
            sizes_to_offsets(is_nonempty)[self.offsets],
        )

    def hashes(self) -> np.ndarray:
        """Return the token hashes of all texts as a flat array."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word."""
    return mix_hashes(sequence_hashes) + word_hashes
