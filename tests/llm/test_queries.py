"""Test the queries and the pipeline on sample corpora against reference SQL, brute force and held-out labels."""

import hashlib
import math
import os
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx
from tokenizers import Tokenizer

import corpus_pipeline
from scorewarden.llm import queries, queries_sql
from scorewarden.llm.corpus import stored
from tests.llm.support import CONFLICTING_COLUMNS, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, pairwise_auc


def run_documents_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def join_documents(run, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    assert sorted(run.table["doc_id"].to_pylist()) == sorted(docs.doc_id)
    docs["checksum"] = [zlib.crc32(str(doc_id).encode()) for doc_id in docs.doc_id]
    return (
        run.table.to_pandas()
        .merge(docs)
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"), how="left")
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )


@pytest.mark.job(queries.exact_duplicates, "medium_dir")
def test_exact_duplicates_match_reference_sql(run, medium_dir):
    assert_same_rows(
        run.table, run_documents_sql(queries_sql.EXACT_DUPLICATES, medium_dir)
    )


@pytest.mark.job(queries.near_duplicate_groups, "medium_dir")
def test_near_duplicate_groups_match_reference_sql(run, medium_dir):
    assert_same_rows(
        run.table, run_documents_sql(queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    )


@pytest.mark.job(queries.deduplicated_passages, "medium_dir")
def test_deduplicated_passages_match_reference_sql(run, medium_dir):
    assert_same_rows(
        run.table, run_documents_sql(queries_sql.DEDUPLICATED_PASSAGES, medium_dir)
    )


@pytest.mark.job(queries.embedding_clusters, "medium_dir")
def test_embedding_clusters_match_reference_sql(run, medium_dir):
    assert_same_rows(
        run.table, run_documents_sql(queries_sql.EMBEDDING_CLUSTERS, medium_dir)
    )


@pytest.mark.job(queries.quality_verdicts, "medium_dir")
def test_quality_counts_match_reference_sql_and_verdicts_match_labels(run, medium_dir):
    assert_same_rows(
        run.table.drop(["kept", "log_ratio"]),
        run_documents_sql(queries_sql.QUALITY_COUNTS, medium_dir),
    )
    retention_rates = (
        join_documents(run, medium_dir)
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[0] < 0.3 and retention_rates[1] > 0.99


@pytest.mark.job(queries.document_shards, "medium_dir")
def test_shards_are_balanced_by_size_and_colocate_duplicate_texts(run, medium_dir):
    rows = join_documents(run, medium_dir)
    assert list(zip(rows["size"], rows.text_crc32)) == [
        (len(x) + 1, zlib.crc32(x)) for x in map(str.encode, rows.text)
    ]
    assert rows.groupby("shard")["size"].sum().tolist() == approx(
        [rows["size"].sum() / 8] * 8, rel=0.05
    )
    assert rows.groupby("text").shard.nunique().max() == 1


@pytest.mark.job(queries.toxicity_scores, "medium_dir")
def test_toxicity_predictions_match_held_out_labels(run, medium_dir):
    rows = join_documents(run, medium_dir)
    assert (rows.held_out == (rows.checksum % 3 == 1)).all() and (
        rows.predicted == (rows.score >= 0.7)
    ).all()
    held_out = rows[rows.held_out & rows.toxic.notna()]
    assert (
        pairwise_auc(held_out.toxic, held_out.score) > 0.9
        and (held_out.toxic == held_out.predicted).mean() > 0.93
    )


@pytest.mark.job(queries.document_languages, "medium_dir")
def test_language_predictions_match_held_out_labels(run, medium_dir):
    rows = join_documents(run, medium_dir)
    assert (rows.held_out == (rows.checksum % 4 == 2)).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.97


@pytest.mark.job(queries.personal_data_spans, "medium_dir")
def test_pii_counts_and_digests_are_consistent_with_spans(run, medium_dir):
    rows = join_documents(run, medium_dir)
    assert (rows.base_sha256 == rows.spans.map(digest)).all()
    assert (rows.n_email == rows.text.str.count(r"\w@\w+\.\w")).all()
    for kind in ("email", "ip", "card", "phone"):
        assert (rows[f"n_{kind}"] == rows.spans.str.count(kind)).all() and rows[
            f"n_{kind}"
        ].any()


@pytest.mark.job(queries.language_model_scores, "small_dir")
def test_base_scores_are_consistent_with_training_counts(run, small_dir):
    rows = join_documents(run, small_dir)
    tokens = rows.text.map(lambda text: [*text.encode().lower().split(), None])
    counts = Counter(
        token for doc_tokens in tokens[rows.checksum % 10 != 0] for token in doc_tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert (
        set(rows.train_tokens) == {counts.total()}
        and (rows.held_out == (rows.checksum % 10 == 0)).all()
    )
    assert list(rows.base_score) == approx(
        [
            sum(math.log10((counts[x] + 0.1) / total) for x in doc_tokens)
            for doc_tokens in tokens
        ]
    )
    assert (rows.score > rows.base_score)[~rows.held_out].all()


@pytest.mark.job(queries.token_digests, "small_dir")
def test_token_digests_match_reference_tokenizer(run, small_dir, tokenizer):
    for row in join_documents(run, small_dir).itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            digest(" ".join(map(str, ids))),
        )
        assert row.decoded_sha256 == digest(
            tokenizer.decode(ids, skip_special_tokens=False)
        )


@pytest.mark.job(queries.packed_sequences, "small_dir")
def test_packed_sequences_preserve_token_counts(run, small_dir, tokenizer):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    packed_counts = run.table.to_pandas().groupby("doc_id").piece_tokens.sum()
    assert packed_counts.to_dict() == {
        row.doc_id: len(tokenizer.encode(row.text).ids) for row in docs.itertuples()
    }


def write_corpus(output_dir, rows, toxic_by_id):
    """Write the documents and labels tables. Documents get extra columns with conflicting names, and unset columns are NULL."""
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    schema = pa.schema(
        {**columns, **dict.fromkeys(["n_chars", *CONFLICTING_COLUMNS], pa.int64())}
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema),
        output_dir / "documents.parquet",
    )
    labels = {
        "doc_id": pa.array(list(toxic_by_id), pa.int64()),
        "toxic": pa.array(list(toxic_by_id.values()), pa.int32()),
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a corpus of clean texts plus cases that trigger each stage. The insults and email address are synthetic."""
    rows = [(i, generate_text(i + 10, 120)) for i in range(100)]
    rows += [
        (
            100 + i,
            f"{generate_text(200 + i, 9)} nitwit {generate_text(300 + i, 9)} dunce {generate_text(400 + i, 2)}",
        )
        for i in range(20)
    ]
    rows += [
        (200, rows[0][1].replace(" ", "\n")),
        (201, rows[1][1] + " more"),
        (202, "write to jo [at] example.org"),
    ]
    toxic_by_id = {doc_id: int(doc_id >= 100) for doc_id in range(115)}
    return write_corpus(
        tmp_path_factory.mktemp("planted"), [*rows, *make_edge_case_rows()], toxic_by_id
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [], {})


def test_each_pipeline_stage_affects_only_its_target_rows(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, stored(stage(spark, docs, planted_dir), name)
        assert docs.dtypes == input_df.dtypes
        removed_ids.append(
            Counter(row.doc_id for row in input_df.collect())
            - Counter(row.doc_id for row in docs.collect())
        )
    assert removed_ids == [
        Counter(ids)
        for ids in (range(100, 120), [200, 900, 901, 908, None], [201, 904], [])
    ]
    assert docs.where("doc_id = 202").select("text", "n_chars").collect() == [
        ("write to [EMAIL]", 16)
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, planted_dir)
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in docs.collect()
    } - {902}


@pytest.mark.job(corpus_pipeline.run, "empty_dir")
def test_pipeline_returns_no_sequences_for_empty_input(run):
    assert run.table.num_rows == 0 and "sequence_id" in run.table.column_names


@pytest.mark.job(corpus_pipeline.run, "planted_dir")
def test_written_sequences_match_packing_plan_and_redacted_text_tokens(run, tokenizer):
    docs = pd.read_parquet(
        run.folder / "documents.parquet", dtype_backend="pyarrow"
    ).to_dict("records")
    tokens = {
        row["doc_id"]: tokenizer.encode(row["text"], add_special_tokens=False).ids
        for row in docs
    }
    sequences = (
        pd.read_parquet(run.folder / "sequences.parquet")
        .set_index("sequence_id")
        .input_ids
    )
    assert (
        tokens[202]
        == tokenizer.encode("write to [EMAIL]", add_special_tokens=False).ids
    )
    assert sum(run.table["piece_tokens"].to_pylist()) == sum(map(len, tokens.values()))
    for piece in run.table.to_pylist():
        packed_tokens = sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["piece_tokens"]
        ]
        assert (
            packed_tokens.tolist()
            == tokens[piece["doc_id"]][piece["piece_start"] :][: piece["piece_tokens"]]
        )


PER_DOCUMENT_QUERIES = (
    queries.exact_duplicates,
    queries.document_shards,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.document_languages,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.token_digests,
    queries.token_alignments,
    queries.deduplicated_passages,
)


@pytest.mark.parametrize(
    "folder",
    [
        pytest.param(
            folder,
            id=f"{query.__name__}-{folder}",
            marks=pytest.mark.job(query, folder),
        )
        for query in PER_DOCUMENT_QUERIES
        for folder in ("planted_dir", "empty_dir")
    ],
)
def test_queries_return_one_row_per_document_for_edge_case_and_empty_input(
    run, request, folder
):
    ids = pq.read_table(f"{request.getfixturevalue(folder)}/documents.parquet")[
        "doc_id"
    ]
    assert Counter(run.table["doc_id"].to_pylist()) == Counter(ids.to_pylist())
    nullable_columns = {"doc_id", "keep_id", "component_id", "grown_shard"}
    assert {
        name for name in run.table.column_names if run.table[name].null_count
    } <= nullable_columns
