"""Packing tokenized documents into as few training sequences of a fixed capacity as possible.

Documents are cut into pieces. One plan for the whole corpus is made from the histogram of their lengths
(:mod:`touchline.llm.packing_plan`), and each piece finds its place by its number among those of its length.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import complex_literal, named
from touchline.llm.batches import pack_token_ids, slice_batches, text_or_empty
from touchline.llm.bpe import Vocabulary
from touchline.llm.chunks import read_tokenizer_json
from touchline.llm.packing_plan import PackingPattern, plan_sequences
from touchline.scaling.scratch import materialize

MAX_SEQUENCE_LENGTH = 2_048
EOS_TOKEN_ID = 0
# Pieces are numbered in at most this many groups beyond one for each length, none meant to be under the minimum.
NUMBERING_GROUPS = 16_384
MIN_GROUP_CHUNKS = 64
# A plan with more slots than this, which takes a very large capacity, is joined without a broadcast.
MAX_BROADCAST_SLOTS = 1_000_000


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each whole ``text``, append ``end_id``, and cut only what is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit). All
    pieces but a document's first are full. A null or empty text is the one token ``end_id``. The ids are those
    that the ``tokenizers`` library gives for the byte-level BPE file. Other columns of ``docs`` are ignored.
    """
    vocabulary = Vocabulary(read_tokenizer_json(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = None
        for batch in slice_batches(batches, "text"):
            tokenize = tokenize or vocabulary.encoder()
            yield _pieces(batch["doc_id"], tokenize(batch["text"]), capacity, end_id)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def assign_chunks_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``doc_id``, a ``piece`` and a ``length``.

    Sequences are numbered from 0, and their offsets run from 0 without gaps. The result doesn't depend on how the
    input is partitioned: pieces of equal length take their places in a fixed order. Repeated rows, and rows with a
    null ``doc_id``, each get a place of their own. Other columns stay, unless a new one has their name. An empty
    table stays empty. A length that is null or not from 1 to ``capacity`` is a ``ValueError``.
    """
    own = [
        named(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    stored = materialize(
        pieces.select("doc_id", "piece", "length", F.struct(*own).alias("row"))
    )
    counts = dict(
        stored.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces don't have a length from 1 to {capacity}"
        )

    slot_table = _build_slot_table(plan_sequences(counts, capacity))
    slots = pieces.sparkSession.createDataFrame(slot_table)
    slots = F.broadcast(slots) if len(slot_table) <= MAX_BROADCAST_SLOTS else slots
    in_slot = F.expr(
        "length = slot_length AND number BETWEEN first_number AND last_number"
    )
    sequence_id = F.expr("first_sequence + number - first_number").alias("sequence_id")
    return (
        _number_within_length(stored, counts)
        .join(slots, in_slot)
        .select("row.*", sequence_id, "offset")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """:func:`cut_into_pieces`, then :func:`place_pieces`: one row per piece, with its ids and its place."""
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer_file, capacity, end_id), capacity
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces for attention masks."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), in_order
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda joined, piece: F.concat(joined, piece)
    ).alias("ids")
    return sequences.select(
        "sequence_id",
        "length",
        ids,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pieces(
    doc_ids: pa.Array, id_lists: pa.LargeListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:], end_id)
    totals = id_lists.value_lengths().to_numpy() + 1
    n_pieces = -(-totals // capacity)
    docs = np.repeat(np.arange(len(totals)), n_pieces)
    numbers = np.arange(len(docs)) - (np.cumsum(n_pieces) - n_pieces)[docs]
    stops = totals[docs] - (n_pieces[docs] - 1 - numbers) * capacity
    starts = np.maximum(stops - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(docs),
            "piece": numbers.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": pack_token_ids(np.append(0, np.cumsum(stops - starts)), ids).cast(
                pa.binary()
            ),
        }
    )


def _number_within_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add each piece's ``number``, from 0, among those of its length. A common length is counted in many groups."""
    group_pieces = max(
        MIN_GROUP_CHUNKS, math.ceil(sum(counts.values()) / NUMBERING_GROUPS)
    )
    groups = [
        math.ceil(counts.get(length, 0) / group_pieces)
        for length in range(max(counts, default=0) + 1)
    ]
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"),
        complex_literal(groups, "array<int>")[F.col("length").cast("int")],
    )
    salted = pieces.withColumn("salt", salt)

    # At most NUMBERING_GROUPS + capacity rows, whatever the size of the corpus.
    sizes = salted.groupBy("length", "salt").count()
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col(
        "count"
    )
    openings = F.broadcast(sizes.select("length", "salt", earlier.alias("earlier")))

    within_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(
            "doc_id", "piece", _tiebreaker(pieces)
        )
    )
    numbered = salted.withColumn("place", within_group).join(
        openings, ["length", "salt"]
    )
    return numbered.withColumn("number", F.expr("earlier + place - 1"))


def _tiebreaker(pieces: DataFrame) -> Column:
    """Orders different rows under one ``doc_id`` alike in a task and in its retry. Maps can't be hashed."""
    fields = [
        field.name
        for field in pieces.schema["row"].dataType
        if "map<" not in field.dataType.simpleString()
    ]
    return F.xxhash64(*(F.col("row")[name] for name in fields))


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """One row per place in a pattern: which numbers of a length go there, and into which sequences."""
    rows, used, first_sequence = [], Counter(), 0
    for lengths, copies in plan:
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            rows.append(
                (
                    length,
                    used[length],
                    used[length] + copies - 1,
                    first_sequence,
                    offset,
                )
            )
            used[length] += copies
        first_sequence += copies
    names = ["slot_length", "first_number", "last_number", "first_sequence", "offset"]
    return pa.table(
        list(np.array(rows, dtype=np.int64).reshape(-1, len(names)).T), names
    )
