"""Build a packing plan for training sequences from raw documents: filter, deduplicate, redact and pack.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage processes texts
without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.llm.columns import null_to_empty
from scorewarden.llm.corpus import (
    sample_labelled_documents,
    read_documents,
    read_labels,
    stored,
    use_small_batches,
)
from scorewarden.llm.exact_dedup import drop_exact_duplicates
from scorewarden.llm.jaccard_join import drop_near_duplicates
from scorewarden.llm.packing import pack_sequences, pack_tokens
from scorewarden.llm.pii import redact_pii
from scorewarden.llm.prefixes import Similarity
from scorewarden.llm.queries import compile_corpus_codec
from scorewarden.llm.toxicity import TOXICITY_THRESHOLD, fit_lexicon

PAD_TOKEN = "<|endoftext|>"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the labelled documents in ``sf_dir``.

    Rows are scored independently, so duplicates get the same result. NULL and empty texts are kept.
    If there are no toxic labels, all rows are kept.
    """
    use_small_batches(spark)
    examples = sample_labelled_documents(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir), "toxic"
    )
    return docs.filter(
        fit_lexicon(examples).calibrated().score("text") < TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Identical rows are reduced to one. NULL, empty and blank texts are treated as equal, so one of them is kept.
    """
    return drop_exact_duplicates(docs, priority=F.length(null_to_empty("text")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Rows with a NULL id, NULL text or no words never match and are kept. Rows sharing an id are kept or dropped together.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped or merged.

    NULL text stays NULL and gets a NULL character count.
    """
    use_small_batches(spark)
    return docs.withColumn("text", redact_pii("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a training sequence, returning one row per non-empty document chunk.

    NULL and blank texts have no tokens. Rows with a NULL or duplicate id are packed normally; ties are broken by id.
    """
    use_small_batches(spark)
    return pack_sequences(docs, compile_corpus_codec(docs).count("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage to Parquet on shared storage.

    Intermediate tables last only as long as the application. If given, a new ``output_dir`` receives the training
    data: the cleaned ``documents.parquet``, and their tokens in ``sequences.parquet``, packed per the returned plan.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        cleaned_docs = docs
        docs = stored(stage(spark, docs, sf_dir), name)
    if output_dir is not None:
        cleaned_docs.write.parquet(f"{output_dir}/documents.parquet")
        codec = compile_corpus_codec(cleaned_docs)
        sequences = pack_tokens(
            cleaned_docs, codec.encode("text"), codec.special[PAD_TOKEN]
        )
        sequences.write.parquet(f"{output_dir}/sequences.parquet")
    return docs
