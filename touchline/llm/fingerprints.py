"""Document fingerprints via consistent weighted sampling (Ioffe, 2010), using only built-in Spark functions.

For each sample of a fingerprint, every term draws r and c from Gamma(2, 1) and b from Uniform(0, 1), seeded by the
term alone. A term with weight w has step ``t = floor(ln w / r + b)`` and score ``a = c / exp(r (t - b + 1))``.
The sample is the (term, step) pair with the minimum score. The collision probability for two documents equals their
generalized Jaccard similarity: the sum of per-term minimum weights divided by the sum of per-term maximum weights.

The draws are reparameterized so that most terms skip the arithmetic. With x, y and e exponential, ``c = x + y``,
``r = e + ln(c / x)`` and ``b = e / r`` are independent and distributed as above, giving ``a = x exp(-r t)``. A term
with weight 1 has t = 0 and needs only x, or just the uniform variate that x is derived from.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import evaluate_once, named
from touchline.llm.batches import text_or_empty

NUM_SAMPLES = 64
# At this width, distinct samples collide with probability 1/65,536, which inflates similarity by at most that much.
HEX_DIGITS_PER_SAMPLE = 4
# Samples computed per aggregation. With many more, the generated code would be too large for the JVM to compile.
SAMPLES_PER_LANE = 16


def term_frequencies(text: Column) -> Column:
    """Return an array with the hash (``term``) and count (``weight``) of each distinct lowercased word in the text."""

    def count_terms(hashes: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                weight = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
                return F.struct(
                    F.get(hashes, end).alias("term"), weight.alias("weight")
                )

            return F.transform(run_ends, encode_run)

        indices = F.sequence(F.lit(0), F.size(hashes) - 1)
        run_ends = F.filter(
            indices, lambda i: ~F.get(hashes, i).eqNullSafe(F.get(hashes, i + 1))
        )
        return evaluate_once(run_ends, encode_runs)

    words = F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)
    return evaluate_once(
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))), count_terms
    )


def fingerprint_texts(
    docs: DataFrame,
    key_columns: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return one row per key with the ``fingerprint`` of its full ``text``, weighting words by term frequency.

    Identical texts have identical fingerprints; null and blank texts all share one. Rows with the same key (compared
    null-safely) form one document, in which each word takes its maximum count across those rows, so duplicate rows
    have no effect. Other columns are ignored. Empty input produces empty output.
    """
    key_aliases = [f"key_{i}" for i in range(len(key_columns))]
    terms = docs.select(
        *map(Column.alias, map(named, key_columns), key_aliases),
        F.inline_outer(term_frequencies(text_or_empty())),
    )
    return sample_weighted_terms(
        terms.fillna({"term": 0, "weight": 1}), key_aliases, samples
    ).toDF(*key_columns, "fingerprint")


def sample_weighted_terms(
    terms: DataFrame, key_columns: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return one row per key with the hex-encoded ``fingerprint`` of its ``term`` and ``weight`` values.

    Weights may be any positive number; all other rows are dropped. Each task partially aggregates its terms to their
    minimum scores, so only samples are shuffled. No shuffle is needed if the input is already partitioned by the key.
    """
    if samples <= 0 or samples % SAMPLES_PER_LANE:
        raise ValueError(
            f"The number of samples must be a positive multiple of {SAMPLES_PER_LANE}"
        )
    lanes = F.explode(
        F.sequence(F.lit(0), F.lit(samples // SAMPLES_PER_LANE - 1))
    ).alias("lane")
    seeded = terms.filter(F.col("weight") > 0).select(
        *key_columns, "term", "weight", lanes
    )
    seeded = seeded.withColumn("seed", F.xxhash64("term", "lane"))
    # A score is determined by its term and step, so the minimum score identifies the sample.
    min_scores = [
        F.min(_sampling_score(F.col("seed"), F.col("weight"), i))
        for i in range(SAMPLES_PER_LANE)
    ]
    digits = F.concat(
        *(
            F.right(
                F.lpad(F.hex(F.xxhash64(score)), 16, "0"), F.lit(HEX_DIGITS_PER_SAMPLE)
            )
            for score in min_scores
        )
    )
    by_lane = seeded.groupBy(*key_columns, "lane").agg(digits.alias("digits"))
    ordered_digits = F.sort_array(F.collect_list(F.struct("lane", "digits")))["digits"]
    return by_lane.groupBy(*key_columns).agg(
        F.lower(F.array_join(ordered_digits, "")).alias("fingerprint")
    )


def estimate_jaccard(first: Column, second: Column) -> Column:
    """Estimate generalized Jaccard similarity as the fraction of matching samples in two fingerprints."""
    samples = (
        F.regexp_extract_all(col, F.lit("." * HEX_DIGITS_PER_SAMPLE), 0)
        for col in (first, second)
    )
    matches = F.filter(
        F.zip_with(*samples, lambda left, right: left == right),
        lambda is_match: is_match,
    )
    return F.size(matches) * HEX_DIGITS_PER_SAMPLE / F.length(first)


def _sampling_score(seed: Column, weight: Column, sample_index: int) -> Column:
    """Return ``-exp(-a)``, which sorts terms in the same order as ``a`` and needs no logarithm when the step is 0."""

    def draw_uniform(draw_index: int) -> Column:
        return (
            F.shiftrightunsigned(
                F.xxhash64(seed, F.lit(3 * sample_index + draw_index)), 12
            )
            + 0.5
        ) * 2.0**-52

    def draw_exponential(draw_index: int) -> Column:
        # Return null for a weight of 1 so that Spark short-circuits the dependent expressions.
        return -F.log(F.when(weight != 1, draw_uniform(draw_index)))

    x, y, e = map(draw_exponential, range(3))
    c = x + y
    r = e + F.log(c / x)
    t = F.floor((F.log(F.when(weight != 1, weight)) + e) / r)
    return -F.coalesce(F.exp(-x * F.exp(-r * F.when(t != 0, t))), draw_uniform(0))
