"""Toxicity filtering with a text-only convolutional classifier and per-language thresholds.

The network (:mod:`touchline.llm.text_cnn`) is trained on a bounded sample of the labelled documents. Thresholds are
calibrated on the remaining, held-out documents. Scoring a corpus then takes a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import text_cnn
from touchline.llm.batches import (
    BatchFunction,
    append_computed_columns,
    filter_by_computed_columns,
    text_or_empty,
)
from touchline.llm.chunks import ChunkedEncoder
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.scaling.scratch import materialize

# Per-class limits on the training sample: document count and total text size.
MAX_CLASS_DOCUMENTS = 4_000
MAX_CLASS_BYTES = 16 * 2**20
# One in this many texts is always held out from training, to reserve data for calibration.
HOLDOUT_MODULUS = 5

DEFAULT_THRESHOLD = 0.5
# A language with fewer labelled documents than this in either class keeps the default threshold.
MIN_CALIBRATION_DOCUMENTS = 20
THRESHOLD_STEPS = 1_024


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its lookup table of ``lang`` and ``threshold``."""

    network: text_cnn.TextCnn
    thresholds: DataFrame


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_class_documents: int = MAX_CLASS_DOCUMENTS,
    max_class_bytes: int = MAX_CLASS_BYTES,
) -> ToxicityModel:
    """Fit a model on the ``docs`` (``doc_id``, ``text``, ``lang``) whose ``toxic`` value in ``labels`` is 0 or 1.

    Sampling is by hash of text and label, so the sample is deduplicated and deterministic. Labels that are null or
    match no document are ignored, and a document with conflicting labels counts as toxic. If either class is missing,
    all texts get the same score, which is below the threshold unless all labels are toxic.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), F.col("lang").cast("string")
    )
    sampling_columns = {
        "ticket": F.xxhash64("text", "toxic"),
        "size": F.octet_length("text"),
    }
    labelled = materialize(
        texts.join(broadcast_if_small(valid_labels), "doc_id").withColumns(
            sampling_columns
        )
    )
    sample_keys = F.broadcast(
        _sample_per_class(labelled, max_class_documents, max_class_bytes)
    )
    network = _train_network(
        labelled.join(sample_keys, "ticket", "left_semi").dropDuplicates(["ticket"])
    )
    holdout = labelled.join(sample_keys, "ticket", "left_anti")
    return ToxicityModel(
        network, materialize(calibrate_thresholds(score_texts(holdout, network)))
    )


def score_texts(docs: DataFrame, network: text_cnn.TextCnn) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic. Null text is scored as an empty string."""

    def make_batch_scorer() -> BatchFunction:
        score = network.scorer()
        return lambda texts: [score(texts)]

    return append_computed_columns(
        docs, text_or_empty(), make_batch_scorer, "score double"
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximizes F1 against ``toxic`` for each ``lang``, including null.

    Ties go to the threshold closest to the default. Languages with too few rows in either class are omitted.
    """
    score_bins = scored.groupBy(
        "lang",
        (F.floor(F.col("score") * THRESHOLD_STEPS) / THRESHOLD_STEPS).alias("step"),
    )
    histogram = score_bins.agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    lang_window = Window.partitionBy("lang")
    descending_window = lang_window.orderBy(F.desc("step"))
    true_positives, false_positives = (
        F.sum(name).over(descending_window) for name in ("toxic", "clean")
    )
    total_toxic, total_clean = (
        F.sum(name).over(lang_window) for name in ("toxic", "clean")
    )
    # All thresholds from the top of the next lower non-empty bin to the start of this bin give the same predictions.
    lower_bound = F.coalesce(
        F.lead("step").over(descending_window) + 1 / THRESHOLD_STEPS, F.lit(0.0)
    )
    candidates = histogram.select(
        "lang",
        F.least("step", F.greatest(lower_bound, F.lit(DEFAULT_THRESHOLD))).alias(
            "threshold"
        ),
        (2 * true_positives / (true_positives + false_positives + total_toxic)).alias(
            "f1"
        ),
        F.least(total_toxic, total_clean).alias("support"),
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.filter(F.col("support") >= MIN_CALIBRATION_DOCUMENTS)
    return eligible.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold")
    )


def classify_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the ``threshold`` for the row's ``lang``, and ``rejected`` (``score >= threshold``).

    Rows are classified independently, and identical texts get identical scores. Languages with no calibrated
    threshold use the default. Existing columns are preserved unless an output column has the same name. Empty input
    produces empty output.
    """
    scored = score_texts(docs.drop("threshold"), model.network)
    with_thresholds = lookup_join(
        scored, broadcast_if_small(model.thresholds), ["lang"]
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return with_thresholds.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows rejected by :func:`classify_toxicity`, leaving the input columns unchanged."""
    return filter_by_computed_columns(
        docs,
        lambda df: classify_toxicity(df, model),
        ~F.col("rejected"),
        reads=["text", "lang"],
    )


def _sample_per_class(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return each class's lowest non-holdout hash keys (``ticket``), up to the document and byte limits."""
    eligible = labelled.filter(
        (F.col("size") <= max_bytes) & (F.col("ticket") % HOLDOUT_MODULUS != 0)
    )
    candidates = eligible.select("ticket", "toxic", "size").distinct()
    toxic, clean = (
        candidates.filter(class_filter).orderBy("ticket").limit(max_documents)
        for class_filter in ("toxic", "!toxic")
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("ticket"))
    sample = (
        toxic.union(clean)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
    )
    return materialize(sample.select("ticket"))


def _train_network(sample: DataFrame) -> text_cnn.TextCnn:
    def make_batch_hasher() -> BatchFunction:
        hash_words = ChunkedEncoder(text_cnn.word_hashes)
        return lambda texts: [
            [hashes.values.to_numpy().tobytes() for hashes in hash_words(texts)]
        ]

    table = (
        append_computed_columns(
            sample, F.col("text"), make_batch_hasher, "hashes binary"
        )
        .drop("text")
        .toArrow()
    )
    sorted_indices = np.argsort(table["ticket"].to_numpy())
    texts = [
        np.frombuffer(table["hashes"][i].as_buffer(), np.int32) for i in sorted_indices
    ]
    return text_cnn.train(texts, table["toxic"].to_numpy().astype(bool)[sorted_indices])
