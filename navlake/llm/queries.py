"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.decontamination import benchmark_leaks
from navlake.llm.hidden_markov import text_likelihood
from navlake.llm.language_id import document_languages, learn_languages
from navlake.llm.mixing import mix_plan
from navlake.llm.near_duplicates import near_duplicate_groups
from navlake.llm.quality_rules import judged_documents
from navlake.llm.sampling import fold
from navlake.llm.sentence_pieces import token_digests
from navlake.llm.source_divergence import source_divergence
from navlake.llm.substring_dedup import passage_report
from navlake.llm.toxicity import learn_toxicity, toxicity_scores
from navlake.llm.url_filters import judged_pages
from navlake.llm.web_archive import read_captures, write_archive
from navlake.llm.whitening import whitened_components
from navlake.tables import table_path
from navlake.workspace import fresh_dir

#: Addresses decided by hand; the others follow the templates of their host.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of three words and a similarity of 0.9."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), words=3, percent=90)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a web archive, read the archive back and report what each capture holds."""
    path = fresh_dir(spark, "web-archive")
    write_archive(_table(spark, data_dir, "pages"), path)
    fact = lambda name: F.element_at("metadata.fields", name)
    return read_captures(spark, path, payloads=False).select(
        fact("page-id").cast("long").alias("page_id"),
        fact("payload-bytes").cast("long").alias("payload_bytes"),
        "response.payload_digest",
        "response.record_type",
        fact("refers-to").cast("long").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents, and which of them the base rules and the learned rules keep."""
    judged = judged_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    plan = mix_plan(_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("doc.doc_id", "size", "source_size", "target", taken)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by rule or by the templates of its host."""
    return judged_pages(_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of fifty words that an earlier one holds."""
    return passage_report(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them by crc32 of the doc_id is held out from learning."""
    documents = _table(spark, data_dir, "documents")
    model = learn_toxicity(documents.where(fold(3) != 1), _table(spark, data_dir, "labels"))
    predicted = F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    return toxicity_scores(documents, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", predicted)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them by crc32 of the doc_id is held out from learning."""
    documents = _table(spark, data_dir, "documents")
    judged = document_languages(documents, learn_languages(documents.where(fold(4) != 2)))
    return judged.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds every document; a fifth of them by crc32 of the doc_id is held out."""
    documents = _table(spark, data_dir, "documents")
    scores = text_likelihood(documents, documents.where(fold(5) != 1))
    return scores.select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading components of all embeddings, uncorrelated and of equal spread."""
    return whitened_components(_table(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digests of the tokens of every document, and a digest of the text they give back.

    The model is read from the folder ``tokenizers``, by default the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return token_digests(_table(spark, data_dir, "documents"), file.read())


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabulary of each source lies from the other sources of its language, and which terms set it apart."""
    return source_divergence(_table(spark, data_dir, "documents"))
