"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve the input columns.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stratafit.llm import bpe
from stratafit.llm.corpus import read_table
from stratafit.llm.decontamination import drop_contaminated
from stratafit.llm.jaccard import drop_near_duplicates
from stratafit.llm.language import fit_language_identifier
from stratafit.llm.line_dedup import drop_repeated_lines, add_deduplicated_variants
from stratafit.llm.queries import BYTE_VOCABULARY
from stratafit.llm.vocabulary import Vocabulary
from stratafit.session import ScratchSpace, build_session, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop texts that clearly match no known language.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` or ``doc_id``
    does not cause a row to be dropped.
    """
    return fit_language_identifier(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last of those documents.

    All rows are kept, even if the text is null or becomes empty. Duplicate rows count as one
    document.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of exact and near duplicates.

    Rows with no words or a null id are not clustered and are always kept. Rows with the same id
    are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a ``benchmark`` item, or did so before line deduplication.

    Null and empty texts never match and are kept. Rows with the same id are kept or dropped
    together.
    """
    return drop_contaminated(
        docs, add_deduplicated_variants(read_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ``ids``, with digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are each encoded.
    """
    return bpe.round_trip(docs, Vocabulary.load(BYTE_VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.discard(*previous_outputs)
            previous_outputs = [docs]
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data_folder).write.parquet(
        arguments.output_folder
    )
