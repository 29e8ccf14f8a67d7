"""Convert raw documents to training tokens: language filter, near-dedup, source mixing, encoding.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the
cluster's shared directory and read back as the next stage's input.

All stages process full texts of any length and return an empty table for empty input. The first
three preserve every input column, regardless of its name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.language_id import LanguageIdentifier
from candlemill.llm.near_duplicates import drop_near_duplicates
from candlemill.llm.queries import (
    load_multilingual_vocabulary,
    read_corpus,
    round_trip_digests,
    plan_default_mixture,
)
from candlemill.llm.staging import materialise, write_and_reload
from candlemill.session import setting
from candlemill.sources.folders import scratch_folder

ARROW_BATCH_BYTES = 4_000_000
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a probability above 0.5 of being in one of the labelled languages.

    Drops texts in other scripts, random letters, null texts and texts without letters. If no
    document is labelled, all are dropped, but a document needs no label of its own to be kept.
    Retained rows are unchanged, including duplicates. Scoring uses bounded memory, even for a
    text without spaces.
    """
    _limit_arrow_batch_size(spark)
    return LanguageIdentifier.fit(
        docs, load_multilingual_vocabulary().tokens
    ).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Duplicate rows are kept once, null IDs sort last, and all texts without words form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    A document sampled twice yields two rows with the same ``doc_id``. Documents without a source
    are treated as a separate source, and documents without words are dropped.
    """
    return plan_default_mixture(docs).documents(epoch_column=None)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids``, with digests of the tokens and the decoded text.

    Null texts yield no tokens, and duplicate rows are each encoded. Of the other columns, only
    ``doc_id`` is preserved.
    """
    _limit_arrow_batch_size(spark)
    return round_trip_digests(docs, load_multilingual_vocabulary())


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, because idle workers do not release their memory."""
    spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The session config is restored afterwards, and only the last stage's output is retained.
    """
    docs, (*upstream_stages, (last_name, last_stage)) = (
        read_corpus(spark, sf_dir),
        STAGES,
    )
    arrow_batch_limit = setting(spark, _ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    with arrow_batch_limit, scratch_folder(spark, "pipeline") as scratch_dir:
        for name, stage in upstream_stages:
            docs = write_and_reload(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return materialise(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline in the session configured by ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the table of tokens")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("candlemill corpus pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
