"""Tests for decoding documents in Python workers, using synthetic valid and malformed input."""

import weakref

import pyarrow as pa
from pyspark.sql import functions as F

from tickerloom.sources.documents import decode_and_parse


def make_parsed_df(spark, n_documents, content_expr, parse_fn, result_type):
    parsed_col = decode_and_parse(
        parse_fn, result_type, F.expr(content_expr).cast("binary"), F.lit("utf-8")
    )
    return spark.range(n_documents, numPartitions=1).select(
        "id", parsed_col.alias("parsed")
    )


def test_only_one_large_document_is_in_memory_at_a_time(spark):
    class Parsed(list):
        pass

    weak_refs = []

    def count_live_results(text):
        parsed = Parsed()
        weak_refs.append(weakref.ref(parsed))
        parsed.append(sum(ref() is not None for ref in weak_refs))
        return parsed

    live_counts_df = make_parsed_df(
        spark, 70, "repeat('x', 200000)", count_live_results, pa.list_(pa.int64())
    )
    assert [row.parsed for row in live_counts_df.collect()] == [[1]] * 70


def test_results_do_not_accumulate_in_worker_memory(spark):
    def expand_and_measure_memory(text):
        return pa.total_allocated_bytes(), text * 10

    result_type = pa.struct({"held": pa.int64(), "text": pa.string()})
    parsed_df = make_parsed_df(
        spark, 4000, "repeat('x', 1000)", expand_and_measure_memory, result_type
    )
    assert (
        parsed_df.selectExpr("max(parsed.held) - min(parsed.held)").first()[0] < 8 << 20
    )


def test_results_align_with_input_rows_for_mixed_document_sizes(spark):
    content_expr = """case id % 5 when 0 then binary(repeat('x', int(300000 - 1000 * id)))
        when 1 then null when 2 then x'ff' when 3 then x'' else binary(repeat('é', int(id))) end"""
    expected = [(n, [300_000 - 1000 * n, None, None, 0, n][n % 5]) for n in range(300)]
    assert (
        make_parsed_df(spark, 300, content_expr, len, pa.int64()).collect() == expected
    )
