"""Corpus table locations and the production settings shared by the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.text import mixing, near_duplicates, packing, quality, tokens, topics
from linkrank.sources.tables import table_path

HOLDOUT_MODULUS = 5
QUALITY_THRESHOLD = 0.3

# The tables have no topic column, so this many topics are learned from the text.
TOPIC_COUNT = 8
MIXTURE_TARGETS = {
    "topic": mixing.Target(exponent=0.9),
    "lang": mixing.Target(
        {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}, others=0.01
    ),
    "source": mixing.Target(exponent=0.5),
}
SAMPLE_FRACTION = 0.5

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def pipeline_settings() -> dict[str, tuple]:
    """Return the settings that determine each stage's output, for versioning stored results."""
    return {
        "quality": (HOLDOUT_MODULUS, QUALITY_THRESHOLD),
        "near_duplicates": (near_duplicates.DEFAULTS,),
        "mixture": (TOPIC_COUNT, MIXTURE_TARGETS, SAMPLE_FRACTION),
        "packing": (TOKENIZER_FILE, SEQUENCE_TOKENS, END_OF_DOCUMENT),
    }


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train the quality model on the non-holdout labels and add ``score`` and ``predicted``."""
    model = quality.fit_quality_model(docs, labels.filter(~is_held_out()))
    return quality.score_quality(docs, model, QUALITY_THRESHOLD)


def with_mixture_sample(docs: DataFrame) -> DataFrame:
    """Fit word counts to the target mixture by raking (iterative proportional fitting) and sample.

    Adds ``n_tokens``, ``topic``, ``probability`` and ``sampled``. ``target_miss``, the same on
    every row, is the mixture's deviation from the targets as a fraction of its tokens.
    """
    topic_docs = topics.with_topics(docs.drop("n_tokens"), TOPIC_COUNT)
    topic_docs = topic_docs.withColumnRenamed("n_words", "n_tokens")
    mixture = mixing.fit_mixture(
        topic_docs, MIXTURE_TARGETS, F.col("n_tokens"), SAMPLE_FRACTION
    )
    return mixing.sample_mixture(topic_docs, mixture).withColumn(
        "target_miss", F.lit(mixture.miss)
    )


def tokenize_and_pack(
    docs: DataFrame, *, with_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents. Each chunk has a token ID checksum and, optionally, the IDs.

    Args:
        tokenizer_dir: the tokenizer directory; defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokens.tokenize_documents(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["ids"] if with_ids else []
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        *metadata_cols, *token_cols
    )
    packed = packing.pack(chunks, SEQUENCE_TOKENS)
    return packed.select(*metadata_cols, "sequence_id", "offset", *token_cols)
