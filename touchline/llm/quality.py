"""Text quality filters based on repetition counts and compression ratio bands.

The zstandard compression ratio of prose depends mostly on its length. A ratio well below the expected band indicates
repetitive text; one above it indicates encoded data or noise. The full text and each fixed-size chunk are checked
against the band for their length. Chunk checks catch low-quality spans that the document-level ratio would hide.
"""

import functools
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    BatchFunction,
    append_computed_columns,
    to_utf8_bytes,
    filter_by_computed_columns,
    text_or_empty,
)

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

# Fitted limits are the lower and upper tail quantiles of trusted texts' ratios, widened by this factor.
FITTED_MARGIN = 1.02
TAIL_FRACTION = 0.002
# Limits are fitted per log-scale length bucket, skipping buckets with too few texts.
LENGTH_BUCKETS_PER_DOUBLING = 2
MIN_TEXTS_PER_BUCKET = 50

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# (text size in bytes, min ratio, max ratio), where ratio is compressed size over uncompressed size. Intermediate
# sizes are interpolated on a log scale. Lower limits are about two thirds of the ratio of the most compressible prose.
# Upper limits separate prose from base64; the two are indistinguishable below roughly 200 bytes.
PROSE_LIMITS = (
    (64, 0.50, np.inf),
    (128, 0.40, 1.15),
    (256, 0.34, 0.92),
    (512, 0.30, 0.81),
    (1_024, 0.26, 0.76),
    (4_096, 0.20, 0.71),
    (16_384, 0.17, 0.68),
    (262_144, 0.13, 0.66),
)


@dataclass(frozen=True)
class CompressionBands:
    """Compression filter settings: ratio limits by length, chunk size, and the allowed fraction of outlier chunks.

    Multibyte scripts can compress better (Cyrillic) or worse (Chinese) than Latin text, so both limits are widened
    by a factor of ``multibyte_margin`` for mostly multibyte text.
    """

    limits: tuple[tuple[int, float, float], ...] = PROSE_LIMITS
    chunk_bytes: int = 1_024
    max_outside_share: float = 0.3
    multibyte_margin: float = 1.3
    level: int = 3

    def band(
        self, n_bytes: np.ndarray, is_multibyte: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for the given text sizes."""
        sizes, min_ratios, max_ratios = np.array(self.limits).T
        log_bytes = np.log(np.maximum(n_bytes, 1))
        margin = np.where(is_multibyte, self.multibyte_margin, 1.0)
        is_bounded = np.isfinite(max_ratios)
        upper_limit = np.interp(
            log_bytes,
            np.log(sizes[is_bounded]),
            max_ratios[is_bounded],
            left=max_ratios[0],
        )
        return (
            np.interp(log_bytes, np.log(sizes), min_ratios) / margin,
            upper_limit * margin,
        )


_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    ratio double, min_ratio double, max_ratio double, n_chunks bigint, n_low_chunks bigint, n_high_chunks bigint
"""


def assess_quality(
    docs_df: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add quality metrics and a pass/fail result for each full ``text``, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
      (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by repeated 5-grams)
    - ``base_failed``: fewer than ten words, or more than 20% of words in repeated 5-grams
    - ``ratio`` with its limits ``min_ratio`` and ``max_ratio``; ``n_chunks``, ``n_low_chunks``, ``n_high_chunks``
    - ``reason`` (the first failed rule, or null if all pass) and ``kept``

    Rows are evaluated independently, including duplicates. Null text is treated as empty and rejected as too short.
    Ratio limits are inclusive. Other columns are preserved unless an output column has the same name. Empty input
    yields empty output.
    """
    metrics_df = append_computed_columns(
        docs_df,
        text_or_empty(),
        functools.partial(_make_metrics_fn, bands),
        _METRICS_SCHEMA,
    )

    def exceeds_outlier_limit(count_col: str) -> Column:
        return F.col(count_col) > bands.max_outside_share * F.col("n_chunks")

    too_short = F.col("n_words") < MIN_WORDS
    too_many_repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(exceeds_outlier_limit("n_low_chunks"), "repetitive_chunks")
        .when(exceeds_outlier_limit("n_high_chunks"), "incompressible_chunks")
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def drop_low_quality(
    docs_df: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their original columns unchanged."""
    return filter_by_computed_columns(
        docs_df, lambda df: assess_quality(df, bands), F.col("kept"), reads=["text"]
    )


def fit_bands(
    trusted_df: DataFrame, bands: CompressionBands = CompressionBands()
) -> CompressionBands:
    """Return a copy of ``bands`` with its generic prose limits replaced by limits fitted to ``trusted_df``.

    Duplicates are counted; rows that fail the base rules, including null texts, are excluded. Only a histogram of
    lengths and ratios is shuffled. Existing limits are retained outside the fitted length range and for empty input.
    """
    valid_df = assess_quality(trusted_df.select("text"), bands).filter(
        ~F.col("base_failed")
    )
    bucket = F.round(
        LENGTH_BUCKETS_PER_DOUBLING * F.log2(F.octet_length(text_or_empty()))
    )
    size = (
        F.round(F.pow(F.lit(2), bucket / LENGTH_BUCKETS_PER_DOUBLING))
        .cast("bigint")
        .alias("size")
    )
    histogram_df = valid_df.groupBy(size, F.round("ratio", 3).alias("ratio")).count()
    quantiles = F.percentile(
        "ratio", [TAIL_FRACTION, 1 - TAIL_FRACTION], F.col("count")
    )
    bucket_stats_df = histogram_df.groupBy("size").agg(
        quantiles, F.sum("count").alias("texts")
    )
    eligible_buckets = bucket_stats_df.filter(
        F.col("texts") >= MIN_TEXTS_PER_BUCKET
    ).collect()
    fitted = sorted(
        (size, low / FITTED_MARGIN, high * FITTED_MARGIN)
        for size, (low, high), _ in eligible_buckets
    )
    fallback_limits = [
        limit
        for limit in bands.limits
        if not fitted or not fitted[0][0] <= limit[0] <= fitted[-1][0]
    ]
    return replace(bands, limits=tuple(sorted(fitted + fallback_limits)))


def _make_metrics_fn(bands: CompressionBands) -> BatchFunction:
    compress = zstandard.ZstdCompressor(level=bands.level).compress

    def compute_ratios(
        segments: list[bytes],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's compression ratio with its lower and upper limits."""
        sizes = np.array([len(segment) for segment in segments])
        char_counts = np.array(
            [len(segment.translate(None, _CONTINUATION_BYTES)) for segment in segments]
        )
        ratios = np.array(
            [
                len(compress(segment)) / len(segment) if segment else 1.0
                for segment in segments
            ]
        )
        return ratios, *bands.band(sizes, sizes > 1.5 * char_counts)

    def compute_metrics(values: pa.Array) -> list:
        texts = to_utf8_bytes(values)
        chunks = [_split_into_chunks(text, bands.chunk_bytes) for text in texts]
        n_chunks = np.array([len(text_chunks) for text_chunks in chunks])
        text_indices = np.repeat(np.arange(len(texts)), n_chunks)
        ratios, min_ratios, max_ratios = compute_ratios(
            [chunk for text_chunks in chunks for chunk in text_chunks]
        )
        n_outliers = [
            np.bincount(text_indices[mask], minlength=len(texts))
            for mask in (ratios < min_ratios, ratios > max_ratios)
        ]
        return [
            *zip(*map(_compute_text_stats, texts)),
            *compute_ratios(texts),
            n_chunks,
            *n_outliers,
        ]

    return compute_metrics


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text longer than ``size`` into chunks of exactly ``size`` bytes. The last two chunks may overlap."""
    if len(text) <= size:
        return []
    return [
        *(text[start : start + size] for start in range(0, len(text) - size, size)),
        text[-size:],
    ]


def _compute_text_stats(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(
        np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.minimum(np.diff(starts), WINDOW_WORDS).sum()) + WINDOW_WORDS
