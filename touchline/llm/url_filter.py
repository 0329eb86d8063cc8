"""URL filtering with allow/block rules and a model fallback, using only built-in Spark functions.

The model is a logistic regression on hashed character n-grams of the host and path. Its weights are embedded in the
query plan as an array literal, so classification is a projection: it needs no join or shuffle and is unaffected by skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.columns import evaluate_once, complex_literal
from touchline.llm.batches import text_or_empty
from touchline.llm.url_parts import extract_host, extract_path
from touchline.scaling.scratch import materialize

NUM_BUCKETS = 2**17
NGRAM_SIZES = (3, 4, 5)
# Feature values are constant for URL parts with up to this many n-grams, and scaled down for longer parts.
TYPICAL_NGRAM_COUNT = 100
# The path is a weaker signal than the host.
PART_WEIGHTS = {"host": 1.0, "path": 0.6}
# Maximum number of labelled URLs used for training, sampled by hash.
MAX_EXAMPLES = 100_000
REG_PARAM = 5e-5
TOLERANCE = 1e-4
UNWANTED_PRIOR = 0.25
BLOCK_THRESHOLD = 0.5

_INTERCEPT_INDEX = NUM_BUCKETS


class Rule(NamedTuple):
    """An allow or block rule that matches a lowercase host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram bucket, followed by the intercept."""

    weights: np.ndarray

    def score(self, url: Column) -> Column:
        """Return the probability that a URL is unwanted."""
        return _sigmoid(_margin(url_features(url), self.weights))


def url_features(url: Column) -> Column:
    """Return a ``(bucket, value)`` array. Host and path are normalized separately so a long path cannot dominate."""
    intercept = F.struct(
        F.lit(_INTERCEPT_INDEX).alias("bucket"), F.lit(1.0).alias("value")
    )
    return F.concat(
        F.array(intercept),
        _ngram_features(extract_host(url), "host"),
        _ngram_features(F.lower(extract_path(url)), "path"),
    )


def train_url_model(
    labelled: DataFrame,
    unwanted_prior: float = UNWANTED_PRIOR,
    max_examples: int = MAX_EXAMPLES,
) -> UrlModel:
    """Fit a Spark ML logistic regression on a DataFrame of ``url`` and ``unwanted``.

    The intercept is then adjusted from the sample's unwanted rate to ``unwanted_prior``, the rate expected in
    production. Rows with nulls and duplicate rows are dropped. Raises ``ValueError`` if either class has no rows.
    """
    valid_rows = (
        labelled.select("url", F.col("unwanted").cast("boolean")).dropna().distinct()
    )
    sample = valid_rows.orderBy(F.xxhash64("url"), "unwanted").limit(max_examples)
    # Weights are broadcast on every iteration, so index only the active buckets. The intercept comes last.
    feature_index = F.dense_rank().over(Window.orderBy("bucket")) - 1
    ngrams = sample.select("*", F.inline_outer(url_features(F.col("url")))).withColumn(
        "place", feature_index
    )
    feature_values = ngrams.groupBy("url", "unwanted", "place", "bucket").agg(
        F.sum("value").alias("value")
    )
    features = F.sort_array(F.collect_list(F.struct("place", "bucket", "value"))).alias(
        "features"
    )
    examples = materialize(feature_values.groupBy("url", "unwanted").agg(features))
    total_count, unwanted_count = examples.select(
        F.count("*"), F.count_if("unwanted")
    ).first()
    if not 0 < unwanted_count < total_count:
        raise ValueError("Training needs both wanted and unwanted urls")

    active_buckets = (
        examples.select(F.explode("features.bucket"))
        .select(F.sort_array(F.collect_set("col")))
        .first()[0]
    )
    vector = _sparse_vector(
        len(active_buckets), F.col("features.place"), F.col("features.value")
    )
    estimator = LogisticRegression(
        regParam=REG_PARAM, tol=TOLERANCE, standardization=False
    )
    model = estimator.fit(
        examples.select(
            vector.alias("features"), F.col("unwanted").cast("int").alias("label")
        )
    )
    weights = np.zeros(NUM_BUCKETS + 1)
    weights[active_buckets] = model.coefficients.toArray()
    weights[_INTERCEPT_INDEX] += model.intercept
    weights[_INTERCEPT_INDEX] += math.log(
        unwanted_prior
        / (1 - unwanted_prior)
        * (total_count - unwanted_count)
        / unwanted_count
    )
    return UrlModel(weights)


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) for each ``url``.

    The longest matching rule takes precedence, and ``rule`` holds its host and path. Ties go to the longer host, then
    to block over allow. If no rule matches, ``rule`` is null and the URL is blocked when ``score >= block_threshold``.
    URLs that are null or lack ``://`` get an empty host and path. Rows are classified independently. Existing columns
    are preserved unless an output column has the same name. Empty input produces empty output.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A verdict is allow or block, not {sorted(invalid_verdicts)}")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_literal = complex_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict string, host string, path string>>",
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = (F.col("host") == rule["host"]) | F.col("host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    url = text_or_empty("url")
    best_rule = F.get(F.filter(rules_literal, matches_rule), 0)
    scored = df.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "score": model.score(url),
        }
    )
    model_verdict = F.when(F.col("score") >= block_threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumns(
        {
            "rule": F.concat(best_rule["host"], best_rule["path"]),
            "verdict": F.coalesce(best_rule["verdict"], model_verdict),
        }
    )


def _margin(features: Column, weights: np.ndarray) -> Column:
    bucket_weights = complex_literal(weights.round(8).tolist(), "array<double>")
    return F.aggregate(
        features,
        F.lit(0.0),
        lambda acc, feature: acc + bucket_weights[feature["bucket"]] * feature["value"],
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its ``VectorUDT`` fields from JSON, since no built-in function creates one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _ngram_features(text: Column, part: str) -> Column:
    """Return the hashed character n-gram features of one URL part. An empty part has no features."""

    def hash_ngrams(chars: Column) -> Column:
        def hash_ngrams_of_size(size: int) -> Column:
            starts = F.slice(
                F.sequence(F.lit(1), F.size(chars)),
                1,
                F.greatest(F.size(chars) - size + 1, F.lit(0)),
            )
            return F.transform(
                starts,
                lambda start: F.pmod(
                    F.hash(F.lit(part), F.slice(chars, start, size)), NUM_BUCKETS
                ),
            )

        return F.array_distinct(F.concat(*map(hash_ngrams_of_size, NGRAM_SIZES)))

    def to_normalized_features(buckets: Column) -> Column:
        value = PART_WEIGHTS[part] / F.sqrt(
            F.greatest(F.size(buckets), F.lit(TYPICAL_NGRAM_COUNT))
        )
        return F.transform(
            buckets,
            lambda bucket: F.struct(bucket.alias("bucket"), value.alias("value")),
        )

    # Collapse punctuation and digits into one delimiter, so a word has the same n-grams between dots, hyphens or numbers.
    normalized_text = F.regexp_replace(
        F.concat(F.lit("."), text, F.lit(".")), r"[\p{Punct}\d]+", "."
    )
    return evaluate_once(
        evaluate_once(F.split(normalized_text, ""), hash_ngrams), to_normalized_features
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
