"""Run each corpus operator on a full table in a data directory, with production settings.

Each query returns a report that replaces large outputs with digests, so runs are easy to compare.
Models are trained on all but one fold of the documents; that fold is flagged as ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from stratafit.llm import bpe
from stratafit.llm.context_tree import ContextTree
from stratafit.llm.corpus import in_fold, read_table, select_texts
from stratafit.llm.decontamination import find_contamination
from stratafit.llm.jaccard import find_similarity_groups
from stratafit.llm.language import fit_language_identifier
from stratafit.llm.line_dedup import deduplicate_lines
from stratafit.llm.pii import PersonalDataTagger
from stratafit.llm.pii_examples import generate_synthetic_examples
from stratafit.llm.pii_patterns import PATTERN_KINDS
from stratafit.llm.quality import fit_quality
from stratafit.llm.token_counts import count_tokens
from stratafit.llm.top_k import VectorIndex, quantise
from stratafit.llm.unigram import UnigramModel
from stratafit.llm.vocabulary import Vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the ids and decoded text."""
    vocabulary = Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).drop(
        "ids"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a k-NN classifier fitted on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    classifier = fit_quality(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= threshold).cast("int")
    scored = classifier.score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped per document, with the SHA-256 of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicate_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", text_digest
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the smallest id in its connected component of near-duplicates."""
    return find_similarity_groups(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    tagger = PersonalDataTagger.fit(generate_synthetic_examples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    tagged = select_texts(docs).select(
        "doc_id", tagger.spans(col("text")).alias("spans")
    )
    return tagged.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with benchmark contamination, with the matching item and its similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    predictions = fit_language_identifier(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100, scale: int = 1024
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each ``vec_id`` divisible by ``every``."""
    vector = quantise(col("embedding"), scale).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return VectorIndex.build(vectors).search(
        vectors.where(col("vec_id") % every == 0), k
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-tree model of the corpus and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=7)
    unigram = UnigramModel.fit(docs.where(~held_out))
    tree = ContextTree.fit(docs.where(~held_out))
    unigram_scores = unigram.score(docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    tree_scores = tree.score(docs).withColumnsRenamed(
        {"doc_id": "id", "log10_probability": "score"}
    )
    return unigram_scores.join(tree_scores, col("doc_id").eqNullSafe(col("id"))).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    vocabulary = Vocabulary.load(WORD_VOCABULARY, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > limit)
