"""Build training sequences from raw documents: filter toxic, low-quality and near-duplicate ones, then pack the rest.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder holds ``documents.parquet`` (doc_id, text, lang and any other columns) and ``labels.parquet`` (doc_id,
toxic). Each stage takes ``(spark, docs, sf_dir)``. Filter stages preserve all input columns, regardless of their
names, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import packing, quality, simhash, toxicity
from touchline.llm.queries import PACKING_TOKENIZER, read_corpus_table
from touchline.scaling.groups import ensure_parallelism
from touchline.scaling.scratch import ScratchTable, scratch_scope
from touchline.session import build_session, write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    The model is trained on the labelled documents in the data folder. Null text is scored as an empty string, and a
    null language is treated as a separate language.
    """
    corpus_df, labels_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(
        ensure_parallelism(docs),
        toxicity.fit_toxicity(ensure_parallelism(corpus_df), labels_df),
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or has a compression ratio atypical of prose."""
    return quality.drop_low_quality(ensure_parallelism(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the row with the smallest id in each cluster.

    Clusters are connected components of fingerprints within a Hamming distance of four. Null text is fingerprinted as
    an empty string, and exact duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(ensure_parallelism(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a 2,048-token sequence.

    Each output row includes the chunk's token ids and their checksum. Null text encodes to just the end-of-text token,
    and duplicate rows are packed separately.
    """
    return packing.pack_documents(
        ensure_parallelism(docs), PACKING_TOKENIZER
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_table = None
    for _, stage in STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            scratch_table = (
                scratch_table.advance(result_df)
                if scratch_table
                else ScratchTable(result_df)
            )
        docs = scratch_table.rows
    return docs


def main() -> None:
    """Parse command-line arguments, run the pipeline and write the packed sequences."""
    parser = argparse.ArgumentParser(
        description="Filter documents and pack them into training sequences."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args()
    write_parquet(
        packing.assemble_sequences(run(build_session(), args.data_folder)),
        args.output_folder,
    )


if __name__ == "__main__":
    main()
