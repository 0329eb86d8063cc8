"""Finding license statements by ordered signature rules (:mod:`touchline.llm.license_rules`), in built-in functions.

One pass over a text finds which keywords it has, and only the few rules whose keywords are all there run their
regular expressions. What is shuffled after that is a row of numbers for each document and each match, never text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import evaluate_once, complex_literal, translate
from touchline.llm.batches import text_or_empty
from touchline.llm.license_rules import CONFIDENCE_BY_PRIORITY, SIGNATURES, Signature

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_TYPE = "array<struct<number int, label string, priority int, is_base boolean, regex string, keywords array<string>>>"
_DOCUMENT_KEY = ("doc_id", "text_hash")


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """One row for each document, from its whole ``text``. Words end at ASCII punctuation, controls and spaces.

    - ``n_words``
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: how often base phrases occur, where the first and the
      last begin (in words from 0, or null), and their labels
    - ``labels``: those and the labels of all ``detections``, distinct, sorted and joined by commas
    - ``detections``: the matches that no other suppresses, as ``start``, ``stop`` (in words) and ``label``
    - ``score``: the confidence of the surest of them, from 0 to 1

    A match is suppressed by one of higher priority that overlaps it, and by one of its own priority that contains it;
    of two with the same words, the earlier rule stays. A null text is empty, and has no labels and a score of 0. Rows
    equal in ``doc_id`` and text are one document, also if the id is null. Other columns are ignored.
    """
    matches = _flag_unsuppressed_matches(
        _find_matches(docs, signatures),
        {signature.priority for signature in signatures},
    )
    is_base = F.coalesce("is_base", F.lit(False))
    stands = F.col("stands")

    def labels(chosen: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(chosen, F.col("label")))), ","
        )

    scanned = matches.groupBy(*_DOCUMENT_KEY).agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        labels(is_base).alias("base_labels"),
        labels(is_base | stands).alias("labels"),
        F.coalesce(
            F.max(F.when(stands, translate(F.col("priority"), CONFIDENCE_BY_PRIORITY))),
            F.lit(0.0),
        ).alias("score"),
        F.sort_array(
            F.collect_list(F.when(stands, F.struct("start", "stop", "label")))
        ).alias("detections"),
    )
    return scanned.drop("text_hash")


def _find_matches(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """A row for each match, with its rule and its words from ``start`` to ``stop``, and a blank one per document."""
    rules = [
        one._asdict()
        | {
            "number": number,
            "regex": f"(?i) {one.pattern}(?= )",
            "keywords": one.keywords,
        }
        for number, one in enumerate(signatures)
    ]
    keywords = complex_literal(
        sorted({word for rule in rules for word in rule["keywords"]}), "array<string>"
    )

    def scanned(spaced: Column) -> Column:
        def stretches(rule: Column) -> Column:
            """The text cut at the rule's matches, which are the odd stretches, with the number of words in each."""
            cut = F.split(F.regexp_replace(spaced, rule["regex"], F.lit(",$0,")), ",")
            about = [
                rule[name].alias(name)
                for name in ("number", "label", "priority", "is_base")
            ]
            return F.transform(
                cut,
                lambda text, place: F.struct(
                    *about, place.alias("place"), _count_spaces(text).alias("size")
                ),
            )

        def gated(found: Column) -> Column:
            def passes(rule: Column) -> Column:
                return F.forall(
                    rule["keywords"], lambda word: F.array_contains(found, word)
                )

            return F.filter(complex_literal(rules, _RULES_TYPE), passes)

        tried = evaluate_once(
            F.array_intersect(F.split(F.lower(spaced), " "), keywords), gated
        )
        all_stretches = F.array_append(
            F.flatten(F.transform(tried, stretches)), F.lit(None)
        )
        return F.array(
            F.struct(
                (_count_spaces(spaced) - 1).alias("n_words"),
                all_stretches.alias("stretches"),
            )
        )

    # Every word gets one space before it, and the last also one after it.
    spaced = F.regexp_replace(
        F.concat(F.lit(" "), text_or_empty(), F.lit(" ")), _SEPARATORS, " "
    )
    texts = docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.inline(evaluate_once(spaced, scanned)),
    )
    stretches = (
        texts.select(*_DOCUMENT_KEY, "n_words", F.inline_outer("stretches"))
        .distinct()
        .repartition(*_DOCUMENT_KEY)
    )
    stop = F.sum("size").over(
        Window.partitionBy(*_DOCUMENT_KEY, "number").orderBy("place")
    )
    placed = stretches.withColumn("stop", stop).withColumn(
        "start", F.col("stop") - F.col("size")
    )
    return placed.filter("place IS NULL OR place % 2 = 1")


def _flag_unsuppressed_matches(matches: DataFrame, priorities: set[int]) -> DataFrame:
    """Add ``stands``. Two sweeps over a document's matches take the place of comparing all their pairs."""
    by_start = Window.partitionBy(*_DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = by_start.orderBy("start", F.desc("stop"), F.desc("priority"), "number")
    later = by_start.orderBy(F.desc("start"), "stop", "priority", F.desc("number"))
    priority = F.col("priority")
    start = F.col("start")
    stop = F.col("stop")

    def is_suppressed(own: int) -> Column:
        contained = F.max(F.when(priority == own, stop)).over(earlier) >= stop
        reached_from_before = F.max(F.when(priority > own, stop)).over(earlier) > start
        reaches_into_next = F.min(F.when(priority > own, start)).over(later) < stop
        return contained | reached_from_before | reaches_into_next

    suppressed = translate(
        priority, {own: is_suppressed(own) for own in sorted(priorities)}
    )
    return matches.withColumn(
        "stands", priority.isNotNull() & ~F.coalesce(suppressed, F.lit(False))
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
