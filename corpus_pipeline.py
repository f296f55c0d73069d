"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return exactly the columns of the `documents` table. Nulls, empty or very long texts and duplicate rows
are handled as documented by each stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.cluster import stored
from footfall.llm.corpus import DOCUMENTS, read_benchmark
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from footfall.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from footfall.llm.quality_rules import drop_low_quality
from footfall.llm.queries import END_OF_DOCUMENT, RANKS_FILE, TOKENIZER_FILE
from footfall.llm.secret_scan import SecretScanner, redact_secrets
from footfall.llm.vocabularies import vocabulary_path
from footfall.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS), SecretScanner(vocabulary_path(RANKS_FILE))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids`, their checksum and its position in a training sequence.

    A null text yields only the end token. `packing.assemble_sequences` turns the result into padded sequences.
    """
    chunks = tokenize_and_chunk(docs, vocabulary_path(TOKENIZER_FILE), END_OF_DOCUMENT)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    previous = None
    for name, stage in STAGES:
        materialized = stored(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs


def write_sequences(
    spark: SparkSession, sf_dir: str, output: str, pad_id: int = END_OF_DOCUMENT
) -> None:
    """Run the pipeline and write the padded training sequences to `output`, which must not exist yet."""
    assemble_sequences(run(spark, sf_dir), pad_id).write.parquet(output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id",
        type=int,
        default=END_OF_DOCUMENT,
        help="the token that fills up a sequence",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit chooses it"
    )
    args = parser.parse_args()
    write_sequences(
        build_session("corpus pipeline", args.master),
        args.data_dir,
        args.output,
        args.pad_id,
    )


if __name__ == "__main__":
    main()
