"""Predefined queries over the ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` tables.

Each query applies one operator to a full table. Large outputs, such as token ids, are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import complex_literal
from touchline.llm import (
    bpe,
    conversations,
    fingerprints,
    licenses,
    main_text,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
    url_filter,
    warc,
    whitening,
)
from touchline.llm.url_examples import generate_example_urls
from touchline.scaling.groups import ensure_parallelism
from touchline.scaling.joins import broadcast_if_small
from touchline.scaling.scratch import materialize, scratch_path
from touchline.sources.files import exists
from touchline.sources.tables import get_table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5

# Embeddings are quantized to this many steps per unit so that they can be deduplicated and summed exactly.
GRID_STEPS = 256
WHITENED_COMPONENTS = 4


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full corpus table from Parquet."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = packing.tokenize_and_chunk(
        _read_documents(spark, data_dir), PACKING_TOKENIZER
    )
    return packing.assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split.

    ``predicted`` flags scores of at least 0.5, and ``rejected`` flags scores at or above the per-language threshold.
    """
    docs_df = _read_documents(spark, data_dir, "lang")
    model = toxicity.fit_toxicity(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    classified_df = toxicity.classify_toxicity(docs_df, model)
    return classified_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint, built from weighted samples of its words."""
    return fingerprints.fingerprint_texts(
        read_corpus_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the reference page it was compared with."""
    return main_text.extract_main_text(
        ensure_parallelism(read_corpus_table(spark, data_dir, "pages"))
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC files, read them back, and return each page's record and payload metadata."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_pages(
        ensure_parallelism(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    size = F.length("payload").cast("bigint")
    digest = F.sha1("payload")
    pages_df = warc.read_pages(
        spark, archive_dir, payload_bytes=size, payload_digest=digest
    )
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, reporting the matching rule or falling back to the model.

    The model is trained on the ``url_labels`` table (url, unwanted) if it exists, otherwise on synthetic examples.
    """
    urls_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    has_labels = exists(spark, get_table_path(data_dir, "url_labels"))
    training_df = (
        read_corpus_table(spark, data_dir, "url_labels")
        if has_labels
        else generate_example_urls(spark)
    )
    classified_df = url_filter.classify_urls(
        urls_df, url_filter.train_url_model(training_df), URL_RULES
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, compression ratio, pass/fail result and rejection reason."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed_df = quality.assess_quality(_read_documents(spark, data_dir))
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def fitted_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document against per-length compression limits fitted to the documents labeled high quality."""
    docs_df = _read_documents(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    trusted_ids_df = broadcast_if_small(
        labels_df.filter("quality = 1").select("doc_id")
    )
    assessed_df = quality.assess_quality(
        docs_df, quality.fit_bands(docs_df.join(trusted_ids_df, "doc_id", "left_semi"))
    )
    return assessed_df.select(
        "doc_id", "n_words", "ratio", "min_ratio", "max_ratio", "kept", "reason"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = bpe.encode_texts(
        _read_documents(spark, data_dir), WORD_TOKENIZER, with_decoded=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "detections"
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation repaired to alternate roles, with its errors and the minimum-cost edits applied."""
    return conversations.repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a mix 1.5 times the corpus size, capped at two epochs."""
    sizes_df = materialize(
        mixing.compute_document_sizes(_read_documents(spark, data_dir, "source"))
    )
    plan = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), [MIX_BUDGET]
    )
    return mixing.compute_sampled_words(sizes_df, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid embedding onto the first four whitened components of the ``n`` distinct quantized vectors.

    ``deviation`` is n squared times the squared distance from their mean. It is exact, or null on 64-bit overflow.
    ``identity_error`` is measured on the distinct vectors after whitening.
    """
    valid_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector(F.col("embedding"))
    )
    quantized_df = valid_df.selectExpr(
        "vec_id",
        f"transform(embedding, entry -> floor({GRID_STEPS} * double(entry))) AS x",
    )
    distinct_df = materialize(quantized_df.select("x").distinct())
    model = whitening.fit_whitening(distinct_df, WHITENED_COMPONENTS, "x")
    dimension_sums = (
        distinct_df.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    n = F.lit(model.count).cast("bigint")
    scaled_diffs = F.zip_with(
        "x",
        complex_literal(
            [total for _, total in sorted(dimension_sums)], "array<bigint>"
        ),
        lambda value, total: F.try_subtract(
            F.try_multiply(n, F.coalesce(value, F.lit(0))), total
        ),
    )
    deviation = F.aggregate(
        scaled_diffs,
        0 * n,
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    return (
        whitening.whiten(quantized_df.withColumn("deviation", deviation), model, "x")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            complex_literal(model.explained.tolist(), "array<double>")[
                F.col("place")
            ].alias("explained"),
            F.lit(whitening.identity_error(distinct_df, model, "x")).alias(
                "identity_error"
            ),
        )
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_cols
        )
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
