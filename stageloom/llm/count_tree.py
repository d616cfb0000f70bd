"""Incremental token counting for edited text, without re-encoding the full text.

Byte-level BPE splits text into pre-tokens and encodes each independently. Some pre-token boundaries are stable: they
depend only on the two adjacent characters. Token counts of segments split at these boundaries sum to the total count.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Sequence
from pathlib import Path

import regex
import tiktoken

# Pre-tokenization pattern for the GPT-2 family of byte-level tokenizers.
_PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A pre-token always ends before a run of whitespace and after a run of letters or digits.
_STABLE_BOUNDARY_PATTERN = regex.compile(r"\S(?=\s)|\p{L}(?=\P{L})|\p{N}(?=\P{N})")
_LEAF_CHARS = 256
_MAX_CACHE_SIZE = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the vocabulary from a rank file with one base64-encoded token and its rank per line."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PreTokenCountCache(dict):
    """A bounded cache of token counts per pre-token, computed on demand."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks, self._encoding = ranks, None

    def __missing__(self, pre_token: str) -> int:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "unsplit",
                pat_str="(?s).+",
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        count = self[pre_token] = len(self._encoding.encode_ordinary(pre_token))
        return count

    def leaves(self, text: str) -> list[tuple[int, int]]:
        """Split text at stable pre-token boundaries and return each segment's character and token counts."""
        leaves, start = [], 0
        while start < len(text):
            boundary = _STABLE_BOUNDARY_PATTERN.search(
                text, start + _LEAF_CHARS, max(0, len(text) - _LEAF_CHARS // 2)
            )
            end = boundary.end() if boundary else len(text)
            leaves.append(
                (
                    end - start,
                    sum(
                        map(
                            self.__getitem__,
                            _PRE_TOKEN_PATTERN.findall(text[start:end]),
                        )
                    ),
                )
            )
            start = end
        return leaves


class CountTree:
    """A segment tree of character and token counts. Node 1 is the root; node ``i`` sums nodes ``2i`` and ``2i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: Sequence[tuple[int, int]]) -> CountTree:
        """Build a tree from the given leaves, padding with empty leaves to a power of two."""
        return cls(
            _build_sum_tree([chars for chars, _ in leaves]),
            _build_sum_tree([tokens for _, tokens in leaves]),
        )

    def edit(
        self,
        text: str,
        edits: Iterable[tuple[int, int, str]],
        counts: PreTokenCountCache,
    ) -> tuple[str, int]:
        """Apply (start, end, replacement) edits in order. Return the new text and the re-encoded character count."""
        encoded_chars = 0
        for start, end, replacement in edits:
            start = min(max(start, 0), len(text))
            end = min(max(end, start), len(text))
            # Include one character of context on each side so the region's outer boundaries stay stable.
            first_leaf, first_offset = self._leaf_at(max(start - 1, 0))
            last_leaf, last_offset = self._leaf_at(min(end, len(text) - 1))
            region = (
                text[first_offset:start]
                + replacement
                + text[end : last_offset + self.chars[last_leaf]]
            )
            self._replace(first_leaf, last_leaf, counts.leaves(region))
            text = text[:start] + replacement + text[end:]
            encoded_chars = encoded_chars + len(region)
        return text, encoded_chars

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. Empty text resolves to the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if self.chars[node + 1] and position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _replace(
        self, first_leaf: int, last_leaf: int, leaves: list[tuple[int, int]]
    ) -> None:
        free_slots = last_leaf + 1 - first_leaf - len(leaves)
        if free_slots < 0:
            old_nodes = list(zip(self.chars, self.tokens, strict=True))
            new_leaves = [
                *old_nodes[len(old_nodes) // 2 : first_leaf],
                *leaves,
                *old_nodes[last_leaf + 1 :],
            ]
            new_tree = self.over([leaf for leaf in new_leaves if leaf != (0, 0)])
            self.chars, self.tokens = new_tree.chars, new_tree.tokens
            return
        for node, (chars, tokens) in enumerate(
            leaves + [(0, 0)] * free_slots, first_leaf
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(0, len(leaves) - 1).bit_length()
    nodes = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes
