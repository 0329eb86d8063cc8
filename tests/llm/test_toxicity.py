"""Tests for the toxicity classifier, evaluated on held-out documents. Toxic phrases use made-up nonsense words."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import (
    roc_auc,
    assert_same_rows,
    collect_by_key,
    read_stored_rows,
)
from touchline.llm import queries, text_cnn, toxicity
from touchline.llm.chunks import ChunkedEncoder

TOXIC_PHRASE = "you grobnik, you Snarfle, you utter dunderwump"


def generate_labelled_texts(count):
    return [
        f"{generate_text(n, 20)} {TOXIC_PHRASE if n % 4 == 0 else 'you'} {generate_text(-n, 10)}"
        for n in range(count)
    ]


def train_text_cnn(texts, is_positive):
    hashes = ChunkedEncoder(text_cnn.word_hashes)(pa.array(texts))
    return text_cnn.train(
        [text_hashes.values.to_numpy() for text_hashes in hashes], np.array(is_positive)
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    rows = collect_by_key(queries.toxicity_scores(spark, medium_dir), "doc_id")
    assert rows.keys() == {
        row["doc_id"] for row in read_stored_rows(medium_dir, "documents")
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows.values()
    )
    labelled_rows = [
        label | rows[label["doc_id"]]
        for label in read_stored_rows(medium_dir, "labels")
    ]
    held_out = [row for row in labelled_rows if row["held_out"]]
    assert (
        roc_auc(
            [row["score"] for row in held_out], [row["toxic"] == 1 for row in held_out]
        )
        >= 0.85
    )
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) >= 0.93


def test_detects_toxic_phrase_at_either_end_of_long_text():
    scorer = train_text_cnn(
        generate_labelled_texts(200), np.arange(200) % 4 == 0
    ).scorer()
    long_text = generate_text(999, 70_000)
    scores = scorer(
        pa.array(
            [
                long_text,
                f"{TOXIC_PHRASE} {long_text}",
                f"{long_text} {TOXIC_PHRASE.upper()}",
                "",
                long_text,
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [False, True, True, False, False]
    assert scores[0] == scores[-1]


def test_multi_word_filters_learn_word_order():
    texts = [
        f"{generate_text(n % 7, 4)} {'wump off' if n % 2 else 'off wump'} {generate_text(n % 5, 4)}"
        for n in range(700)
    ]
    scorer = train_text_cnn(texts, np.arange(700) % 2 == 1).scorer()
    assert (scorer(pa.array(["ba wump off di", "ba off wump di"])) >= 0.5).tolist() == [
        True,
        False,
    ]


def reference_logit(embeddings, filters, output_weights, bias):
    padded = np.vstack([embeddings, np.zeros((5, text_cnn.EMBEDDING_DIM))])
    for kernel, pooled_weights in zip(filters, output_weights.T):
        activations = [
            kernel @ padded[start : start + 3].ravel()
            for start in range(len(embeddings) + 3)
        ]
        bias = bias + pooled_weights @ sorted(activations, reverse=True)[:3]
    return bias


def test_scores_match_reference_forward_pass_and_depend_on_embeddings():
    network = train_text_cnn(generate_labelled_texts(200), np.arange(200) % 4 == 0)
    vector_by_bucket = dict(zip(network.buckets, network.vectors))
    texts = ["", "You", generate_text(7, 40), f"{generate_text(8)} {TOXIC_PHRASE}"]
    for text, score in zip(texts, network.scorer()(pa.array(texts))):
        hashes = text_cnn.word_hashes([text]).values.to_numpy()
        vectors = np.array(
            [
                vector_by_bucket.get(bucket, np.zeros(text_cnn.EMBEDDING_DIM))
                for bucket in hashes
            ]
        )
        embeddings = vectors.reshape(
            -1, text_cnn.HASHES_PER_WORD, text_cnn.EMBEDDING_DIM
        ).sum(axis=1)
        logit = reference_logit(
            embeddings, network.filters, network.output, network.bias
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))
    assert (
        len(
            set(replace(network, vectors=0 * network.vectors).scorer()(pa.array(texts)))
        )
        == 1
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    n_words = np.array([6, 0, 2])
    labels = np.array([True, False, False])
    embeddings, filters, output_weights, bias = (
        rng.normal(0, 0.5, shape) for shape in ((8, 8), (4, 24), (3, 4), 1)
    )

    def loss():
        logits = np.hstack(
            [
                reference_logit(text_embeddings, filters, output_weights, bias)
                for text_embeddings in np.split(embeddings, [6, 6])
            ]
        )
        return np.mean(np.logaddexp(0, np.where(labels, -logits, logits)))

    def first_text_logsumexp():
        padded = np.vstack([embeddings[:6], np.zeros((5, 8))])
        saliences = [
            output_weights.sum(axis=0) @ filters @ padded[start : start + 3].ravel()
            for start in range(9)
        ]
        return np.logaddexp.reduce(saliences)

    def numerical_gradient(func, params):
        grad, baseline = np.zeros(params.shape), func()
        for index in np.ndindex(params.shape):
            params[index] += 1e-7
            grad[index] = (func() - baseline) / 1e-7
            params[index] -= 1e-7
        return grad

    embedding_grads, *param_grads = text_cnn.compute_gradients(
        embeddings, n_words, labels, filters, output_weights, bias[0]
    )
    for gradient, params in zip(param_grads, (filters, output_weights, bias)):
        assert np.atleast_1d(gradient) == pytest.approx(
            numerical_gradient(loss, params), abs=1e-6
        )
    expected_direction = -numerical_gradient(first_text_logsumexp, embeddings)[:6]
    assert embedding_grads[:6] / np.linalg.norm(embedding_grads[:6]) == pytest.approx(
        expected_direction / np.linalg.norm(expected_direction), abs=1e-5
    )


def test_thresholds_are_calibrated_per_language(spark):
    scores = {"timid": (0.1, 0.25), "loud": (0.75, 0.9), None: (0.2, 0.8)}
    rows = [
        (lang, score, bool(toxic))
        for lang, pair in scores.items()
        for toxic, score in enumerate(pair)
    ] * 20
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.1, True)], "lang string, score double, toxic boolean"
    )
    thresholds = dict(toxicity.calibrate_thresholds(scored_df).collect())
    assert thresholds == {
        "timid": 0.25,
        "loud": pytest.approx(0.751, abs=0.001),
        None: 0.5,
    }


def test_caps_training_sample_calibrates_on_remainder_and_handles_edge_cases(
    spark, monkeypatch
):
    class_counts = []
    calibration_rows = []
    original_train = text_cnn.train
    original_calibrate = toxicity.calibrate_thresholds
    monkeypatch.setattr(
        text_cnn,
        "train",
        lambda texts, toxic: class_counts.append(np.bincount(toxic))
        or original_train(texts, toxic),
    )
    monkeypatch.setattr(
        toxicity,
        "calibrate_thresholds",
        lambda df: calibration_rows.extend(df.collect()) or original_calibrate(df),
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    model = toxicity.fit_toxicity(
        create_documents_df(spark, generate_labelled_texts(200)),
        create_labels_df(spark, labels),
        max_class_documents=60,
    )
    monkeypatch.undo()
    toxic_holdout_buckets = [
        row.ticket % toxicity.HOLDOUT_MODULUS for row in calibration_rows if row.toxic
    ]
    assert set(toxic_holdout_buckets) == {0} and class_counts[0].tolist() == [
        60,
        50 - len(toxic_holdout_buckets),
    ]
    assert class_counts[0].sum() + len(calibration_rows) == 200

    texts = [*EDGE_CASE_TEXTS, (None, "no id"), (3, "one"), (99, TOXIC_PHRASE)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, lang=None), "score", "threshold", "rejected"
    )
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model), docs_df.filter("NOT doc_id <=> 99")
    )
    assert toxicity.classify_toxicity(docs_df.limit(0), model).collect() == []


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = create_documents_df(spark, [TOXIC_PHRASE, None])
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.fit_toxicity(docs_df, create_labels_df(spark, []))
        ).count()
        == 2
    )
