"""Queries that run each corpus operator on a full ``documents`` or ``embeddings`` table with production settings.

Operators that fit a model hold out a fixed fold of the documents, so that they can be evaluated on
unseen rows. Large outputs such as token ids are reported as digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewarden.llm.alignment import align_tokenizers
from scorewarden.llm.bpe import BytePairCodec, compile_codec
from scorewarden.llm.byte_tokenizers import ByteLevelBpe, SentencePieces
from scorewarden.llm.clustering import cluster_vectors
from scorewarden.llm.columns import null_to_empty, extract_words
from scorewarden.llm.corpus import (
    MAX_LABELLED,
    sample_labelled_documents,
    read_documents,
    read_embeddings,
    read_labels,
    use_small_batches,
)
from scorewarden.llm.exact_dedup import find_exact_duplicates
from scorewarden.llm.jaccard_join import similarity_groups
from scorewarden.llm.language_id import fit_language_identifier
from scorewarden.llm.language_model import fit_language_model
from scorewarden.llm.packing import pack_sequences
from scorewarden.llm.pii import PII_KINDS, detect_pii
from scorewarden.llm.prefixes import Similarity
from scorewarden.llm.quality import fit_likelihood_ratio, score_quality
from scorewarden.llm.sharding import assign_shards
from scorewarden.llm.substring_dedup import remove_repeated_passages
from scorewarden.llm.toxicity import TOXICITY_THRESHOLD, fit_lexicon

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
EMBEDDING_DIMENSIONS = 64


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and mark the longest in each group as kept."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), priority=F.length(null_to_empty("text"))
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Partition documents into shards of nearly equal byte size, clustered by text features.

    The features are size, line length and bytes per character. They depend only on the text, so
    identical texts share a shard unless there are too many of them.
    """
    text = null_to_empty("text")
    size = F.octet_length(text).cast("long") + 1
    features = {
        "log_size": F.log(size),
        "log_line_size": F.log(size / (F.regexp_count(text, F.lit("\n")) + 1)),
        "character_size": size / (F.length(text) + 1),
    }
    manifest_df = read_documents(spark, data_dir).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        *(x.alias(name) for name, x in features.items()),
    )
    return assign_shards(
        manifest_df, list(features), "size", shards=shards, group="text_crc32"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Score every document for toxicity, using a lexicon fitted with a third of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    lexicon = fit_lexicon(
        sample_labelled_documents(
            docs, read_labels(spark, data_dir).filter(~held_out), "toxic", max_labelled
        )
    )
    scored_df = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        lexicon.calibrated().score("text").alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Evaluate every document on the base rules and on its similarity to documents labelled high quality."""
    docs = read_documents(spark, data_dir)
    trusted_df = sample_labelled_documents(
        docs,
        read_labels(spark, data_dir).filter("quality = 1"),
        "quality",
        max_labelled,
    )
    scored_df = score_quality(docs, fit_likelihood_ratio(trusted_df, docs))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan how to pack every document's tokens into training sequences of 512 to 8,192 tokens."""
    docs = read_documents(spark, data_dir)
    return pack_sequences(docs, compile_corpus_codec(docs, tokenizer_dir).count("text"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document. The counts and the digest exclude obfuscated spans."""

    def format_spans(spans_column: str) -> Column:
        return F.array_join(
            F.transform(
                spans_column,
                lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = read_documents(spark, data_dir).select(
        "doc_id", detect_pii("text").alias("spans")
    )
    spans_df = spans_df.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    )
    digest = F.sha2(format_spans("plain"), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a network trained with a quarter of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions_df = docs.withColumn(
        "best", fit_language_identifier(docs.filter(~held_out)).predict("text")
    )
    language = F.col("best.language").alias("lang_pred")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), language, "best.score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability under a trigram model fitted with a 10% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    scored_df = fit_language_model(docs.filter(~held_out)).score(docs)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a 90% Jaccard similarity threshold on three-word shingles."""
    use_small_batches(spark)
    return similarity_groups(
        read_documents(spark, data_dir), Similarity(shingle_words=3, percent=90)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning the token count and digests of the ids and decoded text."""
    docs = read_documents(spark, data_dir)
    codec = compile_corpus_codec(docs, tokenizer_dir)
    return docs.withColumn("ids", codec.encode("text")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align every document's byte-level BPE (A) and SentencePiece (B) tokens, reporting the groups as a digest."""
    byte_tokenizer = ByteLevelBpe.load(_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir))
    piece_tokenizer = SentencePieces.load(
        _tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    )
    aligned_df = align_tokenizers(
        read_documents(spark, data_dir), byte_tokenizer, piece_tokenizer
    ).documents()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned_df.withColumn("groups_sha256", digest).drop("groups")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every valid embedding to one of eight clusters and report per-cluster and total inertia."""
    assignments_df, clusters_df = cluster_vectors(
        read_embeddings(spark, data_dir), EMBEDDING_DIMENSIONS
    )
    global_window = Window.partitionBy()
    total_inertia = F.when(
        F.every(F.col("inertia").isNotNull()).over(global_window),
        F.try_sum("inertia").over(global_window),
    )
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    stats_df = clusters_df.select("cluster", "inertia", total_inertia, digest)
    stats_df = stats_df.toDF("cluster", "cluster_inertia", "inertia", "centroid_sha256")
    return assignments_df.join(F.broadcast(stats_df), "cluster").select(
        "vec_id", "cluster", "distance", *stats_df.columns[1:]
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words, reporting the remaining words as a digest."""
    deduplicated_df = remove_repeated_passages(read_documents(spark, data_dir))
    num_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    counts_df = deduplicated_df.select(
        "doc_id", extract_words("text").alias("kept"), num_removed.alias("n_removed")
    )
    return counts_df.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def compile_corpus_codec(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Compile the codec for ``TOKENIZER_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return compile_codec(docs, _tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for a NULL id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
