"""Mix data sources to target weights using deterministic hash-threshold sampling.

Each source contributes as many full epochs as its target allows, then a partial epoch up to a hash threshold. The
threshold comes from word-count histograms by source and hash bucket, refining only the bucket where the budget runs
out. Documents are never sorted or shuffled. Thresholds grow with the budget, so the mix for a smaller budget is a
subset of the mix for any larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import named
from touchline.llm.batches import text_or_empty
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.scaling.look_back import number_rows
from touchline.scaling.scratch import materialize

MAX_REPEATS = 2.0
# Each histogram pass resolves BUCKET_BITS more threshold bits: two passes cover a million documents, four a trillion.
SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12

_QUOTA_KEY = ("source", "budget")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, full-text word count (``size``) and sampling hash (``ticket``).

    Null text has zero words. Other columns are ignored. Materialize the result, since planning reads it several times.
    """
    return docs.select("doc_id", "source", *_size_and_hash_columns(seed))


def assign_cyclic_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = materialize(doc_sizes.select("source").distinct()).selectExpr(
        "*", "0 AS list", "source IS NULL AS is_null"
    )
    weight = F.lit(list(map(float, weight_cycle)))[
        ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    ]
    return number_rows(sources, ["list"], ["is_null", "source"], "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Return the ``source_size``, ``target`` word count and sampling parameters per ``source`` and ``budget``.

    A budget is a multiple of the total corpus size. It is allocated by ``weight``, with each source capped at
    ``max_repeats`` times its size and any excess redistributed to sources below their cap. Null is treated as a regular
    source. Sources without a positive weight get no allocation, and multiple weights for a source are summed.
    """
    histogram = materialize(
        _build_hash_histogram(doc_sizes, SAMPLE_HASH_BITS - BUCKET_BITS)
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        lookup_join(source_sizes, source_weights, ["source"]).fillna(0.0, ["weight"])
    )
    targets = [
        sources.select(
            "source",
            F.lit(budget).alias("budget"),
            "source_size",
            _target_word_count(sources, budget, max_repeats),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    quotas = reduce(DataFrame.union, targets).selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS missing",
    )
    return materialize(
        lookup_join(
            quotas.drop("missing"),
            _find_hash_thresholds(doc_sizes, histogram, quotas),
            _QUOTA_KEY,
        )
    )


def compute_sampled_words(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``source_size``, ``target`` and the words sampled across epochs (``taken``) per input row and ``budget``.

    The document at its source's threshold contributes only the words still needed, so each target is met exactly.
    Rows with the same id and text have the same hash; at the threshold they split those words, each rounded to the
    nearest word. Null ids are allowed. The result is independent of partitioning, and empty input produces empty output.
    """
    partial_epoch_sql = "CASE WHEN ticket < threshold THEN size WHEN ticket = threshold THEN round(share * size) ELSE 0 END"
    docs_with_plan = lookup_join(
        doc_sizes, broadcast_if_small(plan), ["source"], "inner"
    )
    sampled_words = F.expr(f"epochs * size + bigint({partial_epoch_sql})")
    return docs_with_plan.withColumn("taken", sampled_words).drop(
        "ticket", "epochs", "threshold", "share"
    )


def sample_documents(
    docs: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Build the mix for one of the plan's budgets, emitting a row with all its columns each time it is sampled.

    The last copy of a document at the threshold is truncated after its last sampled word. Texts with no words are
    dropped.
    """
    sampled_docs = compute_sampled_words(
        docs.select(
            "source",
            *_size_and_hash_columns(seed),
            F.struct(*map(named, docs.columns)).alias("row"),
        ),
        plan.filter(F.col("budget") == budget),
    )
    repeated_docs = sampled_docs.filter("taken > 0").withColumn(
        "left", F.expr("explode(sequence(taken, 1, -size))")
    )
    truncated_text = F.regexp_substr(
        "row.text",
        F.format_string(rf"\A(?:[\x20\x09-\x0D]*+{_WORD_PATTERN}+){{%d}}+", "left"),
    )
    text = F.when(F.col("left") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    return repeated_docs.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _size_and_hash_columns(seed: int) -> list[Column]:
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("bigint")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"mix:{seed}"), "doc_id", text_or_empty()),
        64 - SAMPLE_HASH_BITS,
    )
    return [word_count.alias("size"), sample_hash.alias("ticket")]


def _target_word_count(sources: DataFrame, budget: float, max_repeats: float) -> Column:
    """Allocate by water-filling: raise the words per unit weight until the budget is spent or all sources are capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, previous_n_capped = 0.0, None
    while True:
        is_capped = max_repeats * size <= words_per_weight * weight
        remaining_budget = budget * F.sum(size) - max_repeats * F.sum(
            F.when(is_capped, size).otherwise(0)
        )
        n_capped, remaining_words, uncapped_weight = sources.select(
            F.count_if(is_capped), remaining_budget, F.sum(F.when(~is_capped, weight))
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            return F.least(max_repeats * size, words_per_weight * weight).alias(
                "target"
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        previous_n_capped = n_capped


def _build_hash_histogram(doc_sizes: DataFrame, shift: int) -> DataFrame:
    buckets = doc_sizes.groupBy("source", F.shiftright("ticket", shift).alias("bucket"))
    return buckets.agg(
        F.sum("size").alias("size"),
        F.min("ticket").alias("low"),
        F.max("ticket").alias("high"),
    )


def _find_hash_thresholds(
    doc_sizes: DataFrame, histogram: DataFrame, quotas: DataFrame
) -> DataFrame:
    """For each quota with ``missing`` words, find the hash that fills it and the ``share`` to sample at that hash."""
    pending_quotas = quotas.filter("missing > 0").selectExpr(
        *_QUOTA_KEY, "missing", "0L AS parent"
    )
    # Each window partition is bounded by the 2 ** BUCKET_BITS buckets under one parent.
    remaining_words = (
        F.col("missing")
        + F.col("size")
        - F.sum("size").over(Window.partitionBy(*_QUOTA_KEY).orderBy("bucket"))
    )
    thresholds = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        buckets = histogram.withColumn("parent", F.shiftright("bucket", BUCKET_BITS))
        candidate_buckets = lookup_join(
            buckets, pending_quotas, ["source", "parent"], "inner"
        ).withColumn("missing", remaining_words)
        boundary_buckets = materialize(
            candidate_buckets.filter("missing BETWEEN 1 AND size")
        )
        thresholds.append(
            boundary_buckets.filter("low = high").selectExpr(
                *_QUOTA_KEY, "low AS threshold", "missing / size AS share"
            )
        )
        pending_quotas = boundary_buckets.filter("low < high").selectExpr(
            *_QUOTA_KEY, "missing", "bucket AS parent"
        )
        if pending_quotas.isEmpty():
            break
        bucketed_docs = doc_sizes.select(
            "source", "size", "ticket", F.shiftright("ticket", shift).alias("parent")
        )
        doc_sizes = materialize(
            lookup_join(
                bucketed_docs,
                broadcast_if_small(pending_quotas),
                ["source", "parent"],
                "left_semi",
            )
        )
        histogram = _build_hash_histogram(doc_sizes, shift - BUCKET_BITS)
    return reduce(DataFrame.union, thresholds)
