"""Tests for the built-in corpus queries and the corpus pipeline on the standard tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_embedding_dedup, test_repeated_spans
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_df
from tests.llm.test_secret_scan import find_pattern_matches
from tests.llm.test_token_counts import library
from tests.llm.test_toxicity import CLEAN_CLAUSES, TOXIC_CLAUSES
from tickerloom.llm import queries, queries_sql, toxicity
from tickerloom.llm.scratch import save

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(sample_dir):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
    ],
    ids=["exact copies", "near copies", "repeated lines"],
)
def test_dedup_queries_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_document_tokens(spark, sample_dir, texts):
    encode = library(queries.COUNTING_TOKENIZER)
    token_counts = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in token_counts.items()
    ]
    assert to_multiset(queries.document_tokens(spark, sample_dir)) == to_multiset(
        expected
    )


def test_repeated_passages(spark, sample_dir, texts):
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256_hex(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in test_repeated_spans.brute_force(
            texts.items(), 200
        )
    )


def test_document_secrets(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_pattern_matches(text, group=0)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256_hex(serialized_spans.encode()), serialized_spans)
        )
    assert to_multiset(
        queries.document_secrets(spark, sample_dir).drop("weakest_bits")
    ) == to_multiset(expected)


def test_reports_injected_secrets(spark, tmp_path):
    # Both credentials are fake test data.
    rows = [
        (1, "token=abc123 and my password is r8Kq#0zVm!2x."),
        (2, "the password is required."),
    ]
    create_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_secrets(spark, str(tmp_path)).select(
        "doc_id", "n_assign", "spans"
    )
    assert sorted(result_df.collect()) == [
        (1, 1, "assign:0:12,strong:32:44"),
        (2, 0, ""),
    ]


def test_secret_spans_cover_full_matches_sorted_by_start_offset(spark, tmp_path):
    # All credentials are fake test data.
    cases = {
        f'😀 Token = "{"a1" * 12}"': (1, 0, 1, "assign:2:35,hex:11:35"),
        f"API_KEY:AKIA{'Q' * 16}": (1, 1, 0, "assign:0:28,access:8:28"),
        f"AKIA{'Q' * 11}TOKEN=abcdef": (1, 1, 0, "access:0:20,assign:15:27"),
        "password=abcde": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    create_df(spark, list(enumerate(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.document_secrets(spark, str(tmp_path)).drop(
        "spans", "weakest_bits"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, *counts, sha256_hex(serialized_spans.encode()))
        for doc_id, (*counts, serialized_spans) in enumerate(cases.values())
    ]


def test_detects_injected_near_duplicate_vectors(spark, sample_dir, tmp_path):
    originals = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    )
    rng = np.random.default_rng(1)
    injected = (
        test_embedding_dedup.rotate_to_cosine(rng, originals[:20], cosine)
        for cosine in (0.99, 0.94)
    )
    vectors = np.vstack([originals, *injected])
    vectors_df = create_df(
        spark, list(enumerate(vectors.tolist())), test_embedding_dedup.VECTOR_SCHEMA
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.near_vectors(spark, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(
        test_embedding_dedup.brute_force(vectors)
    )


def test_source_mix(spark, sample_dir, texts):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    word_counts = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == word_counts
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    source_totals = mix_pdf.groupby(
        ["source_size", "target"], as_index=False
    ).taken.sum()
    assert source_totals.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.002
    )


def test_toxicity_recall_and_precision_on_held_out_labels(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = to_multiset(predictions_df.select("toxic", "predicted"))
    # About 5% of the documents labelled toxic are junk with no abusive words, which limits recall.
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])


def test_fitted_toxicity_model_applies_grammar_rules(spark, large_dir):
    sentences_df = create_df(spark, list(enumerate(TOXIC_CLAUSES + CLEAN_CLAUSES)))
    clean_df = toxicity.drop_toxic(
        sentences_df, queries.toxicity_model(spark, large_dir)
    )
    assert sorted(row.text for row in clean_df.collect()) == sorted(CLEAN_CLAUSES)


def test_mix_samples_long_documents_at_source_rate(spark, sample_dir):
    lengths_by_source = {"a": [10] * 400 + [1000] * 40, "b": [1000] * 31}
    rows = [
        (None, "word " * n, None, source, n)
        for source, lengths in lengths_by_source.items()
        for n in lengths
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_df(spark, rows, DOCUMENT_SCHEMA), sample_dir
    )
    counts_by_length = to_multiset(mixed_df.where("source = 'a'").select("n_chars"))
    assert [counts_by_length[10,] / 400, counts_by_length[1000,] / 40] == pytest.approx(
        [25 / 44] * 2, abs=0.08
    )


def test_packed_pieces(spark, sample_dir, texts):
    encode = library(queries.PACKING_TOKENIZER)
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts.items()
    }
    offsets = dict.fromkeys(tokens_by_doc, 0)
    for piece in queries.packed_pieces(spark, sample_dir).orderBy("start").collect():
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        offsets[piece.doc_id] += piece.length
    assert offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_pipeline_stages_output_expected_documents(spark, sample_dir):
    # All texts, including the insult, are synthetic test data.
    base_text = " ".join(f"word{i}" for i in range(200))
    synthetic_docs = [
        (1, base_text),
        (2, base_text + " "),
        (3, base_text + " more"),
        (4, "You stupid idiot."),
    ]
    synthetic_docs += [(5, f"{base_text}. " * 1000 + "You stupid idiot. " * 50)]
    rows = [(doc_id, text, None, "web", None) for doc_id, text in synthetic_docs * 2]
    docs_df = create_df(
        spark,
        rows + [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        DOCUMENT_SCHEMA,
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = save(stage(spark, docs_df, sample_dir), stage_name)
        ids_by_stage[stage_name] = to_multiset(docs_df.select("doc_id"))

    def to_id_multiset(*doc_ids):
        return to_multiset((doc_id,) for doc_id in doc_ids)

    assert ids_by_stage["toxicity"] == to_id_multiset(
        1, 1, 2, 2, 3, 3, 9001, 9002, 9003, 9004, 9005, None
    )
    assert ids_by_stage["exact_dedup"] == to_id_multiset(2, 3, 9003, 9004, 9005, None)
    assert ids_by_stage["near_dedup"] == to_id_multiset(2, 9003, 9004, 9005, None)
    assert (
        ids_by_stage["mixing"]
        == ids_by_stage["packing"]
        == to_id_multiset(2, 9003, *[9004, 9005, None] * 3)
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    for table_name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("labels", "doc_id long, toxic int"),
    ):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
