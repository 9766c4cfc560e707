"""Convert raw documents to token ids: filter by language, deduplicate, mix sources and tokenize.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the previous stage's output, and all but the last preserve the input columns. See each
operator's docstring for how it handles nulls, empty and long texts, ties and duplicate rows.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from eventlake.llm import exact_dedup, language_id, mixing, near_dedup, sentence_pieces
from eventlake.llm.corpus import read_corpus
from eventlake.session import get_or_create_session
from eventlake.storage.scratch import interim_tables, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled texts and drop texts that match no language or have no letters.

    If there are no labels, only texts with no letters are dropped.
    """
    return language_id.drop_rejected(docs, language_id.fit_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts linked by 80% overlap in five-word shingles and keep the row with the lowest id per cluster."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample rows to the default source mix. Upsampled rows are repeated with the same id."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    return mixing.mix_sources(wrapped, **mixing.DEFAULT_MIX).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best SentencePiece segmentations, verified by decoding. Null texts have none."""
    return sentence_pieces.encode(
        docs, sentence_pieces.load_vocabulary(), verify=True
    ).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared work directory."""
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_corpus(spark, sf_dir)
    with interim_tables(spark) as materialize_interim:
        for _, stage in intermediate_stages:
            docs = materialize_interim(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run_pipeline(get_or_create_session(), data_dir).write.parquet(output)
