"""Detect benchmark passages in a corpus, allowing word substitutions, using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions, so words at its 0 positions may differ. Corpus seeds are joined to
benchmark seeds, and each hit is verified by comparing the surrounding words. A fixed-size bitmap filters out corpus
seeds that cannot match, so the corpus is scanned once and only its hits are shuffled.

Benchmark items often share prompts or boilerplate, so identical passages are deduplicated before comparison. For hot
seeds (shared by many distinct passages), the join key includes an extra word, chosen so that no overlap is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stageloom.llm.batches import iter_chunk_slices, offsets_to_parent_indices
from stageloom.llm.documents import document_key, sanitize_text
from stageloom.llm.words import TokenizedTexts, mix_hashes
from stageloom.operators.skew import join_summary
from stageloom.runtime import materialize

_SEED_COLUMNS = "seed bigint, position int, n_words int, context array<int>"
_REFINED_KEYS_SQL = "transform(context, (word, place) -> if(word = 0, NULL, xxhash64(seed, place, word)))"
_BITMAP_BITS = 27
_SEEDS_PER_BATCH = 50_000
# A seed is treated as a hot key if it occurs in more than this many distinct passages.
_CROWD = 32


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    The ``masks`` must detect every possible overlap, which is validated on construction. Benchmark items shorter
    than the window must match exactly and in full, and items shorter than every mask are never detected.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("11111", "101111", "110111", "111011")

    def __post_init__(self) -> None:
        if self.window + self.margin > 63 or max(map(len, self.masks)) > self.window:
            raise ValueError(
                "the masks must fit the window, and the windows around a seed must fit 63 words"
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            mismatch_bits = sum(1 << position for position in positions)
            if all(mask_bits & mismatch_bits for mask_bits in shifted_masks):
                raise ValueError(
                    f"the masks miss an overlap with the substitutions {mismatch_bits:0{self.window}b}"
                )

    @property
    def margin(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per overlapping alignment of a document (``doc_id``) and a benchmark item (``item_id``).

    ``doc_word`` and ``item_word`` are the zero-based word offsets of the first overlap, and ``overlap_words`` spans
    from there to the end of the last. Words are lowercased and compared by letters and digits only. Null and empty
    texts never match, duplicate rows count once, and other columns are ignored.
    """
    benchmark_seeds = _extract_benchmark_seeds(benchmark, config)
    hits, passages = _build_join_inputs(docs, benchmark_seeds, config)
    windows_sql = f"explode(filter(array({_verified_windows_sql(config)}), found -> size(found) > 0)) AS windows"
    verified_hits = hits.join(passages, "key").selectExpr(
        "doc_id", "position", "passage", windows_sql
    )
    items = benchmark_seeds.selectExpr(
        "passage", "item_id", "position AS item_position", "width"
    )
    alignments = verified_hits.join(items, "passage").withColumn(
        "shift", F.expr("position - item_position")
    )
    spans = alignments.groupBy("doc_id", "item_id", "shift").agg(
        F.expr(
            f"min(item_position + array_min(windows)) - {config.margin} AS item_word"
        ),
        F.expr(
            f"max(item_position + array_max(windows) + width) - {config.margin} AS item_end"
        ),
    )
    return spans.selectExpr(
        "doc_id",
        "item_id",
        "item_word + shift AS doc_word",
        "item_word",
        "item_end - item_word AS overlap_words",
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report each row's ``doc_id``, a ``contaminated`` flag, and the number of matching benchmark items (``n_items``).

    ``item_id`` and ``overlap_words`` describe the longest overlap, with ties broken by the smallest item id. They
    are null and 0 for clean documents. Rows with null or duplicate ids are each checked on their own text.
    """
    keyed_docs = docs.select(document_key().alias("doc_id"), "text")
    overlaps = find_benchmark_overlaps(keyed_docs, benchmark, config)
    item_stats = overlaps.groupBy("doc_id", "item_id").agg(
        F.expr("-max(overlap_words) AS shortness")
    )
    doc_stats = item_stats.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("shortness", "item_id")).alias("longest"),
    )
    return keyed_docs.join(materialize(doc_stats), "doc_id", "left").selectExpr(
        "doc_id.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "longest.item_id",
        "coalesce(-longest.shortness, 0) AS overlap_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. All other rows, including duplicates, are returned unchanged."""
    keyed_docs = docs.select(document_key().alias("doc_id"), "text")
    hits, passages = _build_join_inputs(
        keyed_docs, _extract_benchmark_seeds(benchmark, config), config
    )
    # A semi join short-circuits on a hit's first overlap, no matter how many other items it matches.
    join_condition = F.expr(
        f"key = item_key AND size({_verified_windows_sql(config)}) > 0"
    )
    matches = hits.join(
        passages.withColumnRenamed("key", "item_key"), join_condition, "left_semi"
    )
    nested_docs = docs.select(
        document_key().alias("doc_id"), F.struct("*").alias("document")
    )
    return nested_docs.join(
        materialize(matches.select("doc_id").distinct()), "doc_id", "left_anti"
    ).select("document.*")


def _extract_benchmark_seeds(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract benchmark seeds with their window ``width``. Equal seeds with the same context share a ``passage`` id."""
    seeds = _extract_seeds(benchmark, "item_id", config).withColumn(
        "width", F.least("n_words", F.lit(config.window))
    )
    return materialize(
        seeds.withColumn("passage", F.xxhash64("seed", "width", "context")).drop(
            "n_words"
        )
    )


def _build_join_inputs(
    docs: DataFrame, benchmark_seeds: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return document hits and distinct benchmark passages such that every overlapping pair shares a join ``key``.

    The key is the seed, plus a context word and its position for hot seeds. Hits on a hot seed try every context word.
    """
    passages = benchmark_seeds.select("passage", "seed", "width", "context").distinct()
    seed_flags = benchmark_seeds.groupBy("seed").agg(
        F.expr(f"count(DISTINCT passage) > {_CROWD} AS is_crowded")
    )
    hot_seeds = materialize(seed_flags.filter("is_crowded"))
    cold_df = passages.join(hot_seeds, "seed", "left_anti").withColumn(
        "key", F.col("seed")
    )
    hot_df = _with_rarest_keys(passages.join(hot_seeds, "seed", "left_semi"), config)
    index = cold_df.union(hot_df.select(*cold_df.columns)).selectExpr(
        "key", "passage", "width", "context AS item_context"
    )

    seeds = _extract_seeds(
        docs,
        "doc_id",
        config,
        docs.sparkSession.sparkContext.broadcast(_build_seed_bitmap(benchmark_seeds)),
    )
    key_sql = f"explode(if(is_crowded, array_compact({_REFINED_KEYS_SQL}), array(seed))) AS key"
    return seeds.join(hot_seeds, "seed", "left").selectExpr(
        key_sql, "doc_id", "position", "context"
    ), materialize(index)


def _with_rarest_keys(passages: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each passage into one join key per context word, skipping its most frequent words (prefix filtering).

    If k words must match, only k - 1 are skipped, so every overlap still shares a key. On frequency ties, the words
    closest to the seed are skipped first, since a false-positive hit is most likely to contain them.
    """
    keyed_df = passages.selectExpr(
        "*", f"posexplode({_REFINED_KEYS_SQL}) AS (place, key)"
    ).dropna(subset="key")
    counts_df = join_summary(
        keyed_df, keyed_df.groupBy("key").agg(F.count("*").alias("holders")), ["key"]
    )
    seed_distance = F.abs(2 * F.col("place") + 1 - config.margin - config.window)
    window_spec = Window.partitionBy("passage").orderBy(
        F.desc("holders"), seed_distance, "place"
    )
    return counts_df.withColumn("rank", F.row_number().over(window_spec)).filter(
        f"rank >= {_min_matching_words_sql(config)}"
    )


def _extract_seeds(
    df: DataFrame, id_column: str, config: MatchConfig, bitmap: Broadcast | None = None
) -> DataFrame:
    """Extract seeds and their context word hashes from each text, optionally prefiltered by a bitmap."""
    texts = df.select(id_column, sanitize_text().alias("text"))
    schema = StructType([texts.schema[id_column], *StructType.fromDDL(_SEED_COLUMNS)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(batch.__getitem__, iter_chunk_slices(batch["text"])):
                for row_ids, *columns in _iter_seed_batches(
                    chunk["text"], config, bitmap.value if bitmap else None
                ):
                    yield pa.record_batch(
                        [chunk[id_column].take(row_ids), *columns], schema.names
                    )

    return texts.mapInArrow(process_partition, schema)


def _iter_seed_batches(
    texts: pa.Array, config: MatchConfig, bitmap: np.ndarray | None
) -> Iterator[tuple]:
    words = TokenizedTexts.of(texts)
    words = words.spelled(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
    )
    hashes = words.hashes()
    row_ids = offsets_to_parent_indices(words.offsets)
    ctx_offsets = np.arange(-config.margin, config.window)
    for mask in config.masks:
        seeds = _masked_hashes(hashes, mask)
        slots = seeds.view(np.int64) & ((1 << _BITMAP_BITS) - 1)
        positions = (
            np.arange(len(seeds))
            if bitmap is None
            else np.flatnonzero(bitmap[slots >> 6] >> (slots & 63) & 1)
        )
        positions = positions[row_ids[positions] == row_ids[positions + len(mask) - 1]]
        for batch_start in range(0, len(positions), _SEEDS_PER_BATCH):
            idx = positions[batch_start : batch_start + _SEEDS_PER_BATCH]
            start = words.offsets[row_ids[idx]]
            end = words.offsets[row_ids[idx] + 1]
            ctx_idx = idx[:, None] + ctx_offsets
            # Force word hashes to be odd, reserving zero as padding for positions outside the text.
            context = (hashes.take(ctx_idx, mode="clip") | 1) * (
                (ctx_idx >= start[:, None]) & (ctx_idx < end[:, None])
            )
            ctx_lists = pa.ListArray.from_arrays(
                np.arange(len(idx) + 1) * len(ctx_offsets),
                context.astype(np.int32).ravel(),
            )
            yield row_ids[idx], seeds[idx].view(np.int64), np.int32(
                idx - start
            ), np.int32(end - start), ctx_lists


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at each position by summing the hashes the mask selects, using mask-specific multipliers."""
    multipliers = (
        mix_hashes(np.arange(len(mask), dtype=np.uint64) + (int(mask, 2) << 6)) | 1
    )
    seeds = np.zeros(max(0, len(hashes) - len(mask) + 1), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds += hashes[offset : offset + len(seeds)] * multipliers[offset]
    return seeds


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by each seed's low-order bits. It uses 16 MB regardless of benchmark size."""
    slots = seeds.selectExpr(f"int(seed & {(1 << _BITMAP_BITS) - 1}) AS slot")
    cells = slots.groupBy(F.expr("shiftright(slot, 6) AS cell")).agg(
        F.expr("bit_or(shiftleft(1L, slot & 63)) AS bits")
    )
    cell_table = cells.toArrow()
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), np.int64)
    bitmap[cell_table["cell"].to_numpy()] = cell_table["bits"].to_numpy()
    return bitmap


def _min_matching_words_sql(config: MatchConfig) -> str:
    return f"if(width < {config.window}, width, {config.window - config.substitutions})"


def _verified_windows_sql(config: MatchConfig) -> str:
    """Build SQL for the start offsets of windows around a hit that fit in both texts and have enough matching words."""
    positions = range(config.margin + config.window)
    match_bits_sql = " + ".join(
        f"if(context[{i}] = item_context[{i}], {1 << i}L, 0L)" for i in positions
    )
    bounds_checks = (
        f"{side}[{pos}] <> 0"
        for side in ("context", "item_context")
        for pos in ("i", "i + width - 1")
    )
    match_check = f"bit_count(shiftright(agreement, i) & (shiftleft(1L, width) - 1)) >= {_min_matching_words_sql(config)}"
    windows_sql = f"filter(sequence(0, {config.margin}), i -> {' AND '.join([match_check, *bounds_checks])})"
    return f"transform(array({match_bits_sql}), agreement -> {windows_sql})[0]"
