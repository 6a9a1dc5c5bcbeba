"""Corpus queries that run each operator with production parameters on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.llm.columns import assign_fold
from entrylens.llm.corpus import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_table,
    tokenizer_path,
)
from entrylens.llm.language_id import fit_language_identifier
from entrylens.llm.language_model import fit_language_model
from entrylens.llm.line_dedup import dedupe_lines
from entrylens.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from entrylens.llm.neighbours import find_nearest_neighbours
from entrylens.llm.packing import build_packing_plan
from entrylens.llm.page_archive import archive_pages, read_archived_pages
from entrylens.llm.pieces import PieceTokenizer
from entrylens.llm.quality import fit_quality_rules, evaluate_quality
from entrylens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_classifier,
    classify_urls,
    label_urls_by_rules,
)
from entrylens.runtime import scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    return build_packing_plan(
        read_table(spark, folder, "documents"), tokenizer_path(BYTE_BPE_FILE)
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line spans that occur earlier in the corpus and return each document with its removed spans."""
    return dedupe_lines(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and those learned from labels."""
    documents = read_table(spark, folder, "documents")
    return evaluate_quality(
        documents, fit_quality_rules(documents, read_table(spark, folder, "labels"))
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability. One of seven folds is excluded from training and marked `held_out`."""
    documents = read_table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 7) == 2
    scores = fit_language_model(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and marked `held_out`."""
    documents = read_table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    language = fit_language_identifier(documents.filter(~held_out)).identify(
        F.col("text")
    )
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode documents as SentencePiece ids, verified against the sentencepiece library and by round-trip decoding."""
    tokenizer = PieceTokenizer(spark, tokenizer_path(SENTENCEPIECE_FILE))
    return tokenizer.encode_verified(read_table(spark, folder, "documents"))


def page_archive_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a scratch folder and read them back."""
    archive_folder = scratch_folder(spark, "archives")
    archive_pages(read_table(spark, folder, "pages"), archive_folder)
    return read_archived_pages(spark, archive_folder)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a classifier trained on the URLs they match."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_classifier(label_urls_by_rules(pages, URL_RULES))
    )
