"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in Spark functions.

Every n-gram of ``gram_words`` words is hashed. The minimum of each sliding ``window`` of hashes is selected with its
position, taking the rightmost on ties. Two texts that share ``gram_words + window - 1`` consecutive words therefore
share a selected hash, while overlaps shorter than ``gram_words`` do not produce a match.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.llm.documents import sanitize_text

NGRAM_WORDS = 5
WINDOW = 8

# A hash and its position are packed into one integer that sorts by hash, then by descending position.
_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def winnow(text: Column, gram_words: int = NGRAM_WORDS, window: int = WINDOW) -> Column:
    """Compute a text's fingerprint: an array of ``hash`` and zero-based word ``position`` structs, in text order.

    Text is lowercased and split on whitespace. Hashes are 64-bit and ranked by their upper 33 bits. A text with fewer
    than ``gram_words`` words is treated as one n-gram, and one with fewer than ``window`` n-grams as one window. Null
    or blank text has an empty fingerprint.
    """
    if gram_words < 1 or window < 1:
        raise ValueError("gram_words and window must be positive")
    words = F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(r"\S+"), 0)
    ngrams = _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: _ngram_hashes(hashes, gram_words),
    )
    return _let(ngrams, lambda hashes: _window_minima(hashes, window))


def with_fingerprints(
    docs: DataFrame, gram_words: int = NGRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add a ``fingerprint`` column by applying :func:`winnow` to each row's ``text`` independently."""
    return docs.withColumn("fingerprint", winnow(F.col("text"), gram_words, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""

    def compute_jaccard(left_set: Column, right_set: Column) -> Column:
        total = F.size(left_set) + F.size(right_set)
        return _let(
            F.size(F.array_intersect(left_set, right_set)),
            lambda shared: F.try_divide(shared, total - shared),
        )

    hash_sets = F.array(F.array_distinct(left["hash"]), F.array_distinct(right["hash"]))
    return F.coalesce(
        _let(hash_sets, lambda pair: compute_jaccard(pair[0], pair[1])), F.lit(1.0)
    )


def shared_fingerprint_entries(left: Column, right: Column) -> Column:
    """Return the entries of ``left`` whose hash also occurs in ``right``. Each entry locates a shared passage."""
    return _let(
        F.sort_array(right["hash"]),
        lambda hashes: F.filter(
            left, lambda entry: _sorted_array_contains(hashes, entry["hash"])
        ),
    )


def fingerprint_digest(fingerprint: Column) -> Column:
    """Return the hex SHA-256 digest of a fingerprint's hash sequence, for grouping and reporting."""
    return F.sha2(F.array_join(fingerprint["hash"].cast("array<string>"), ","), 256)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated only once, even if ``body`` references it inside a loop."""
    return F.transform(F.array(value), body)[0]


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value, using binary search to avoid quadratic time on long texts."""

    def advance(low: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, low + step - 1) < value, low + step
        ).otherwise(low)

    steps = F.lit([1 << power for power in reversed(range(_POSITION_BITS))])
    return F.get(sorted_array, F.aggregate(steps, F.lit(0), advance)) == value


def _window_start_values(values: Column, width: int) -> Column:
    """Return the first value of each sliding window of size ``width``, treating a shorter array as one window."""
    return F.slice(values, 1, F.greatest(F.size(values) - (width - 1), F.lit(1)))


def _ngram_hashes(hashes: Column, gram_words: int) -> Column:
    """Compute the rolling hash ``h = (h << 1) ^ incoming ^ (outgoing << gram_words)`` at every position.

    SQL has no array scan to carry ``h`` forward, so the recurrence is unrolled over the word hashes of each n-gram.
    """

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return F.shiftleft(acc, 1).bitwiseXOR(word_hash)

    def hash_ngram(first_hash: Column, start: Column) -> Column:
        return reduce(
            update_hash,
            (hashes[start + offset] for offset in range(1, gram_words)),
            first_hash,
        )

    full_text_hash = F.transform(
        _window_start_values(hashes, gram_words),
        lambda _: F.aggregate(hashes, F.lit(0).cast("bigint"), update_hash),
    )
    return F.when(F.size(hashes) < gram_words, full_text_hash).otherwise(
        F.transform(_window_start_values(hashes, gram_words), hash_ngram)
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct sliding-window minima with their positions, doubling the width for O(log window) passes."""

    def decode_entry(sort_key: Column) -> Column:
        position = (_LAST_POSITION - sort_key.bitwiseAND(_LAST_POSITION)).cast("int")
        return F.struct(hashes[position].alias("hash"), position.alias("position"))

    sort_keys = F.transform(
        hashes, lambda value, position: value.bitwiseOR(_LAST_POSITION) - position
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        sort_keys = _widen_minima(sort_keys, step)
        width = width + step
    return F.transform(F.array_distinct(sort_keys), decode_entry)


def _widen_minima(minima: Column, step: int) -> Column:
    def merge_with_shifted(values: Column) -> Column:
        shifted = F.slice(
            values, -F.greatest(F.size(values) - step, F.lit(1)), F.size(values)
        )
        return F.zip_with(
            _window_start_values(values, step + 1),
            shifted,
            lambda left, right: F.least(left, right),
        )

    return _let(minima, merge_with_shifted)
