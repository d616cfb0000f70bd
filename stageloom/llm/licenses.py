"""Detect license notices in texts using only built-in Spark functions.

A notice is a small part of a document, so whole-document similarity would miss it. Instead, documents and templates
are split into overlapping windows of a few shingles. Document windows are joined to template windows on their MinHash
band keys, and the passage around each hit is then verified by measuring how much of the template it contains.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.llm.documents import document_key, sanitize_text
from stageloom.llm.license_templates import STANDARD_NOTICES
from stageloom.operators.frames import create_literal_df, union_all
from stageloom.runtime import materialize

# Approximate row limit for each broadcast shard of the template index (roughly 150 MB).
_MAX_INDEX_ROWS = 1_500_000


@dataclass(frozen=True)
class ScanConfig:
    """Scan settings. ``containment`` is the minimum fraction of a template's distinct shingles a match must contain.

    A window of ``window_shingles`` shingles starts every ``stride`` words of a document. Each band has ``band_rows``
    hashes, and the band count is chosen to retrieve a matching passage with probability ``recall``, regardless of
    which template words were substituted.
    """

    containment: float = 0.8
    recall: float = 0.9999
    shingle_words: int = 2
    window_shingles: int = 4
    stride: int = 2
    band_rows: int = 2

    def spare_shingles(self, shingles: int) -> int:
        """Return the maximum number of template shingles that may be missing from a matching passage."""
        return math.floor(round((1 - self.containment) * shingles, 9))

    def least_shared(self, shingles: int) -> int:
        """Return the shingle overlap guaranteed for at least one window pair in a match with word substitutions."""
        window_size = self.window_shingles
        max_missing = self.spare_shingles(shingles)
        spacing = math.ceil(window_size / self.stride) * self.stride
        disjoint_windows = (shingles - window_size - self.stride + 1) // spacing + 1
        if disjoint_windows > 0:
            return max(0, window_size - max_missing // disjoint_windows)
        return max(0, min(shingles, window_size - self.stride + 1) - max_missing)

    def least_likeness(self, shingles: int) -> float:
        """Return the Jaccard similarity of a window pair with the overlap given by :meth:`least_shared`."""
        overlap = self.least_shared(shingles)
        return overlap / (
            self.window_shingles + min(self.window_shingles, shingles) - overlap
        )

    def bands(self, template_sizes: Sequence[int]) -> int:
        """Return the minimum band count for the worst-case window pair to collide with probability ``recall``."""
        collision_prob = (
            min(map(self.least_likeness, template_sizes), default=1) ** self.band_rows
        )
        if collision_prob == 0:
            raise ValueError(
                "these windows can miss a match entirely; widen them or raise the containment"
            )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_NOTICES,
    scan: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return one row per document and detected ``license_id``, given templates as (license ID, notice text) pairs.

    ``containment`` is the best passage's score, and ``start_word`` is the zero-based word index where the template
    aligns with it; ties go to the earliest passage. Words are lowercased runs of letters and digits. A passage that
    matches several templates counts only for the highest-scoring ones, so "version 3" is not also reported as
    "version 2". Null and empty texts produce no rows, duplicate rows count once, and other columns are ignored.

    If the template index is too large for one broadcast, it is sharded and the documents are scanned once per shard.
    """
    templates_df = _tokenize_templates(docs, templates, scan)
    template_sizes = [
        size for (size,) in templates_df.select("n_shingles").distinct().collect()
    ]
    band_count = scan.bands(template_sizes)
    index_df = materialize(
        _build_template_index(templates_df, template_sizes, scan, band_count)
    )
    shard_count = 1 + index_df.count() // _MAX_INDEX_ROWS
    shard = F.pmod(F.xxhash64("band_key", "template", "offset"), F.lit(shard_count))
    # The templates are smaller than their index, so they are safe to broadcast if it fits in one shard.
    templates_df = (
        F.broadcast(templates_df) if shard_count == 1 else materialize(templates_df)
    )

    tokenized_df = docs.select(
        document_key().alias("document"), _tokenize(sanitize_text()).alias("words")
    )
    windows_df = _compute_window_band_keys(tokenized_df, scan, scan.stride, band_count)
    shard_matches = (
        _matches(windows_df, index_df.filter(shard == i), templates_df, scan)
        for i in range(shard_count)
    )
    return _select_best_matches(union_all(map(materialize, shard_matches)))


def _matches(
    windows: DataFrame, index: DataFrame, wordings: DataFrame, scan: ScanConfig
) -> DataFrame:
    """Return the candidate passages for one index shard that meet the containment threshold."""
    candidates_df = _extract_candidate_passages(
        windows.join(F.broadcast(index), "band_key"), scan
    )
    containment = F.size(
        F.array_intersect("shingles", _build_shingles("passage", scan))
    ) / F.size("shingles")
    scored_df = candidates_df.join(wordings, "template").withColumn(
        "containment", containment
    )
    matches_df = scored_df.filter(F.col("containment") >= scan.containment)
    return matches_df.select(
        "document", "license_id", "start_word", "n_words", "containment"
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words_col: str, scan: ScanConfig) -> Column:
    starts = f"sequence(1, greatest(1, size({words_col}) - {scan.shingle_words - 1}))"
    return F.expr(
        f"transform({starts}, i -> array_join(slice({words_col}, i, {scan.shingle_words}), ' '))"
    )


def _tokenize_templates(
    docs: DataFrame, templates: Sequence[tuple[str, str]], scan: ScanConfig
) -> DataFrame:
    """Return a DataFrame of templates with their ``words`` and distinct ``shingles``."""
    records = (
        (template_id, *template) for template_id, template in enumerate(templates)
    )
    raw_df = create_literal_df(
        docs.sparkSession, records, "template int, license_id string, text string"
    )
    templates_df = raw_df.select(
        "template", "license_id", _tokenize(sanitize_text()).alias("words")
    ).withColumns(
        {
            "n_words": F.size("words"),
            "n_shingles": F.size("words") - scan.shingle_words + 1,
            "shingles": F.array_distinct(_build_shingles("words", scan)),
        }
    )
    if not templates_df.filter("n_shingles < 1").isEmpty():
        raise ValueError(f"a template needs at least {scan.shingle_words} words")
    return templates_df


def _build_template_index(
    wordings: DataFrame,
    template_sizes: Sequence[int],
    scan: ScanConfig,
    band_count: int,
) -> DataFrame:
    """Build an index of the band keys and shingle hashes of the window at every ``offset`` of each template."""
    records = (
        (size, scan.spare_shingles(size), scan.least_shared(size))
        for size in template_sizes
    )
    thresholds_df = create_literal_df(
        wordings.sparkSession, records, "n_shingles int, room int, least_shared int"
    )
    shingles_expr = f"array({', '.join(f'shingle_{pos}' for pos in range(scan.window_shingles))}) AS own_shingles"
    return _compute_window_band_keys(
        wordings.join(thresholds_df, "n_shingles"), scan, 1, band_count
    ).selectExpr(
        "band_key",
        "template",
        "window_start AS offset",
        "n_words",
        "room",
        "least_shared",
        shingles_expr,
    )


def _compute_window_band_keys(
    tokenized_df: DataFrame, scan: ScanConfig, stride: int, band_count: int
) -> DataFrame:
    """Explode ``words`` into one row per window and band, with the window's shingle hashes and ``band_key``.

    Higher-order functions are avoided so that whole-stage codegen can fuse this step and the following join into
    nested loops without materializing these rows.
    """
    last_shingle = f"size(words) - {scan.shingle_words}"
    last_start = f"greatest(0, {last_shingle} - {scan.window_shingles - 1})"
    starts = f"if({last_shingle} < 0, array(), sequence(0, {last_start} + {stride - 1}, {stride}))"
    windows_df = tokenized_df.selectExpr("*", f"explode({starts}) AS step").withColumn(
        "window_start", F.expr(f"least(step, {last_start})")
    )

    def build_shingle_expr(pos: int) -> str:
        words = (
            f"words[least(window_start + {pos}, {last_shingle}) + {i}]"
            for i in range(scan.shingle_words)
        )
        return f"xxhash64({', '.join(words)}) AS shingle_{pos}"

    def build_minhash_expr(band_row: int) -> str:
        hashes = (
            f"xxhash64(shingle_{pos} ^ (band | {band_row}))"
            for pos in range(scan.window_shingles)
        )
        return f"least({', '.join(hashes)}, {2**63 - 1}L)"

    bands_expr = f"explode(array({', '.join(f'{band << 16}L' for band in range(band_count))})) AS band"
    banded_df = windows_df.selectExpr(
        "*", *map(build_shingle_expr, range(scan.window_shingles))
    ).selectExpr("*", bands_expr)
    return banded_df.withColumn(
        "band_key", F.expr(" ^ ".join(map(build_minhash_expr, range(scan.band_rows))))
    )


def _extract_candidate_passages(hits_df: DataFrame, scan: ScanConfig) -> DataFrame:
    """Align the template on each shared shingle of a hit and extract the words it spans, padded for insertions.

    Most false positives share only one shingle, below the overlap the bands were sized for, and are filtered out here.
    """
    template_positions = [
        f"array_position(own_shingles, shingle_{pos})"
        for pos in range(scan.window_shingles)
    ]
    shifts = ", ".join(
        f"{pos + 1} - nullif(int({expr}), 0)"
        for pos, expr in enumerate(template_positions)
    )
    similar_df = hits_df.filter(
        f"{' + '.join(f'int({expr} > 0)' for expr in template_positions)} >= least_shared"
    )
    aligned_df = similar_df.withColumn(
        "shift", F.expr(f"explode(array_distinct(array({shifts})))")
    ).dropna(subset="shift")
    start = "greatest(0, start_word - room)"
    passage_expr = f"slice(words, {start} + 1, greatest(0, start_word + n_words + room - {start})) AS passage"
    candidates_df = aligned_df.withColumn(
        "start_word", F.expr("window_start - offset + shift")
    )
    return candidates_df.selectExpr(
        "document", "template", "start_word", passage_expr
    ).distinct()


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches whose midpoint falls inside a higher-scoring match, then keep the best per document and license."""
    exploded_df = matches_df.withColumn(
        "word", F.expr("explode(sequence(start_word, start_word + n_words - 1))")
    )
    max_containment_df = exploded_df.groupBy("document", "word").agg(
        F.max("containment").alias("containment")
    )
    # Force a sort-merge join: Spark estimates this side's size from the unexploded matches and might broadcast it.
    filtered_df = matches_df.withColumn(
        "word", F.expr("int(start_word + n_words DIV 2)")
    ).join(
        max_containment_df.hint("merge"),
        ["document", "word", "containment"],
        "left_semi",
    )
    best_df = filtered_df.groupBy("document", "license_id").agg(
        F.expr("max(struct(containment, -start_word AS earliness)) AS best")
    )
    start_word_expr = "greatest(0, -best.earliness) AS start_word"
    return best_df.selectExpr(
        "document.doc_id", "license_id", "best.containment", start_word_expr
    )
