"""Exact token counts, updated incrementally as cleaning steps edit the documents.

The ``count_tree`` column holds a segment tree over each document's pre-tokens and can be persisted with it. An edit
re-encodes only the affected leaves and updates their ancestors' sums. No shuffle is needed.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stageloom.llm.batches import map_chunks, with_struct_fields
from stageloom.llm.count_tree import CountTree, PreTokenCountCache
from stageloom.llm.documents import sanitize_text

_EDITS_SCHEMA = "array<struct<start: bigint, end: bigint, replacement: string>>"
_COUNTED_SCHEMA = "n_tokens bigint, count_tree struct<chars: array<int>, tokens: array<int>, text_hash: bigint>"
_EDITED_SCHEMA = f"text string, {_COUNTED_SCHEMA}, encoded_chars bigint"


def with_count_trees(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``n_tokens`` and ``count_tree`` columns computed from ``text``. Null text is treated as empty."""
    cache = PreTokenCountCache(ranks)
    row_type = to_arrow_type(StructType.fromDDL(_COUNTED_SCHEMA))

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_count_tree(CountTree.over(cache.leaves(text)), text)
                for text in texts.to_pylist()
            ],
            row_type,
        )

    return with_struct_fields(
        docs, map_chunks(count_tokens, _COUNTED_SCHEMA, sanitize_text())
    )


def apply_edits(docs: DataFrame, edits: Column, ranks: dict[bytes, int]) -> DataFrame:
    """Apply edits to the ``text`` of rows from :func:`with_count_trees`, updating ``n_tokens`` and ``count_tree``.

    ``edits`` is an array of (start, end, replacement) structs with zero-based code point offsets. Edits are applied
    in order, each to the result of the previous one. Ranges are clamped to the text, and a range with end < start is
    an insertion. A null replacement deletes the range; a null array, edit, start or end is a no-op. Null text is
    treated and returned as an empty string. ``encoded_chars`` reports how many characters were encoded, including
    the full text if the tree is null or was built for a different text.
    """
    cache = PreTokenCountCache(ranks)
    row_type = to_arrow_type(StructType.fromDDL(_EDITED_SCHEMA))

    def edit_row(
        text: str, stored: dict | None, row_edits: list[dict | None] | None
    ) -> dict:
        is_current = stored is not None and stored["text_hash"] == _text_hash(text)
        tree = (
            CountTree(stored["chars"], stored["tokens"])
            if is_current
            else CountTree.over(cache.leaves(text))
        )
        valid_edits = (
            edit
            for edit in row_edits or ()
            if edit and None not in (edit["start"], edit["end"])
        )
        changes = (
            (edit["start"], edit["end"], edit["replacement"] or "")
            for edit in valid_edits
        )
        edited_text, encoded_chars = tree.edit(text, changes, cache)
        return _serialize_count_tree(tree, edited_text) | {
            "text": edited_text,
            "encoded_chars": encoded_chars + (0 if is_current else len(text)),
        }

    def edit_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(edit_row, *(column.to_pylist() for column in columns)), row_type
        )

    return with_struct_fields(
        docs,
        map_chunks(
            edit_batch,
            _EDITED_SCHEMA,
            sanitize_text(),
            F.col("count_tree"),
            edits.cast(_EDITS_SCHEMA),
        ),
    )


def _serialize_count_tree(tree: CountTree, text: str) -> dict:
    serialized = {
        "chars": tree.chars,
        "tokens": tree.tokens,
        "text_hash": _text_hash(text),
    }
    return {"n_tokens": tree.tokens[1], "count_tree": serialized}


def _text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
