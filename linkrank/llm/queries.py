"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import recipe
from linkrank.llm.archives.reader import read_archives
from linkrank.llm.archives.writer import parse_page_id, write_archives
from linkrank.llm.recipe import read_corpus_table
from linkrank.llm.text.cross_entropy import cross_entropy_difference
from linkrank.llm.text.near_duplicates import near_duplicates
from linkrank.llm.text.phrases import collocations, top_collocations
from linkrank.llm.text.repeats import remove_repeats
from linkrank.llm.text.signatures import MinHashSettings
from linkrank.llm.urls.rules import apply_url_rules, parse_rule_strings
from linkrank.llm.vectors.near_duplicates import find_near_duplicate_vectors
from linkrank.llm.vectors.search import quantise_vectors, top_k_search
from linkrank.session import new_scratch_path
from linkrank.sources import files


def _format_findings(findings: Column) -> Column:
    spans = F.transform(
        findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(spans, ",")


def _count_secrets(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast(
        "long"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (word-bigram Jaccard similarity >= 0.8)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs, MinHashSettings(shingle_words=2)).drop("n_rows")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = recipe.is_held_out().alias("held_out")
    return recipe.with_quality(docs, labels).select(
        "doc_id", held_out, "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in an earlier document, and hash the rest."""
    cleaned = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a training sequence of at most 2048 tokens."""
    return recipe.tokenize_and_pack(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantised inner product for every twentieth vector."""
    corpus = quantise_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return top_k_search(
        corpus.filter("vec_id % 20 = 0"), corpus, k=20, skip_own_id=True
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    files.register_dir_cleanup(spark, archive_dir)
    return read_archives(spark, archive_dir, strict=True).select(
        parse_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id(F.col("refers_to")).alias("refers_to"),
    )


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under the target mixture and whether it was sampled."""
    docs = recipe.with_mixture_sample(read_corpus_table(spark, data_dir, "documents"))
    sampling_cols = ("probability", "sampled", "target_miss")
    return docs.select("doc_id", "source", "lang", "topic", "n_tokens", *sampling_cols)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster (same label, cosine similarity >= 0.93)."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference against those labelled good and non-toxic."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return cross_entropy_difference(docs, labels.filter("quality = 1 AND toxic = 0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching URL rule and allow/block verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, parse_rule_strings(spark, recipe.URL_RULES)).drop(
        "url"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations per language by association score."""
    scored_phrases = collocations(read_corpus_table(spark, data_dir, "documents"))
    return top_collocations(scored_phrases, 2000).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "word_total AS n",
        "score",
    )
