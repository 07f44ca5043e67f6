"""Pipeline that turns crawled documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the corpus tables. All stages except the last preserve the
columns of ``docs`` and pass extra columns through unchanged, regardless of their names. Empty input
produces empty output, and texts are never truncated. See each stage for how it handles null or
empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import recipe
from linkrank.llm.text.near_duplicates import drop_near_duplicates
from linkrank.llm.text.secrets import mask_secrets
from linkrank.session import new_scratch_path
from linkrank.sources.stored import PartitionedTable
from linkrank.sources.tables import table_path


def _nest_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid collisions with columns added later."""
    return docs.select(*input_cols, F.struct("*").alias("document"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their labels.

    Null texts are treated as empty, and identical texts get the same prediction. If there are no
    labels, all rows are kept.
    """
    labels = recipe.read_corpus_table(spark, sf_dir, "labels")
    scored = recipe.with_quality(_nest_document(docs, "doc_id", "text"), labels)
    return scored.filter("predicted = 1").select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest ``doc_id``.

    Duplicate ids are reduced to one row. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask confirmed secrets and adjust ``n_chars`` by the change in text length.

    Checksums and serial numbers are not masked. All rows are kept, including duplicates and nulls.
    """
    masked = mask_secrets(_nest_document(docs, "text"))
    length_delta = F.coalesce(F.length("text") - F.length("document.text"), F.lit(0))
    document = F.col("document").withField("text", F.col("text"))
    document = document.withField("n_chars", F.col("document.n_chars") + length_delta)
    return masked.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count to match the target source, language and topic mix.

    A null source or language is its own category, and duplicate rows get the same random draw. If
    the targets cannot be met, a warning reports how far the sample deviates from them.
    """
    flagged = recipe.with_mixture_sample(
        _nest_document(docs, "doc_id", "text", "source", "lang")
    )
    return flagged.filter("sampled").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text counts as one token. Rows with a null id are dropped.
    """
    return recipe.tokenize_and_pack(docs, with_ids=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def _build_run_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with the settings and a checksum of input file paths, sizes and mtimes."""
    table_paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    inputs = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(table_paths)
    )
    settings = repr(([name for name, _ in STAGES], recipe.pipeline_settings()))
    checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return inputs.agg(
        F.lit(settings).alias("settings"), checksum.alias("input_checksum")
    )


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet, and return the final one.

    Args:
        output: the output directory; defaults to a new one on shared storage. Rerunning with the
            same directory resumes after the last completed stage.

    Raises:
        StoredStateError: if the directory contains a run with different input or settings.
    """
    results = PartitionedTable(spark, output or new_scratch_path(spark, "corpus"))
    results.claim("run", _build_run_metadata(spark, sf_dir))
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = results.part(name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
