"""End-to-end test that the output tokens reflect every pipeline stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    make_arrow_table,
    collect_by_id,
    make_df,
    random_text,
)
from tillstone.llm.byte_bpe import Vocabulary, decode


def test_pipeline_cleans_and_tokenizes_documents(spark, tmp_path):
    benchmark_item = random_text(99, 15)
    clean_texts = {n: random_text(n, 400, ("en", "de")[n % 2]) for n in range(10)}
    dirty_texts = {
        10: "1234 5678",
        12: clean_texts[0].upper(),
        14: f"{clean_texts[2]} and a little more",
        16: f"{random_text(16, 30)} {benchmark_item}",
        18: f"{random_text(18, 400)} {benchmark_item}.",
        # The password is a fake test credential.
        20: f"{random_text(20, 60)} password: made-up-123",
    }
    rows = [
        (n, text, ("en", "de")[n % 2], "books")
        for n, text in (clean_texts | dirty_texts).items()
    ]
    pq.write_table(make_arrow_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        make_arrow_table([(1, benchmark_item)], BENCHMARK_SCHEMA),
        tmp_path / "benchmark.parquet",
    )
    actual = collect_by_id(
        decode(corpus_pipeline.run(spark, str(tmp_path)), Vocabulary.read())
    )
    assert {n: row["decoded_text"] for n, row in actual.items()} == clean_texts | {
        18: f"{random_text(18, 400)} .",
        20: f"{random_text(20, 60)} password: [REDACTED]",
    }

    input_df = make_df(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    result_df = corpus_pipeline.remove_benchmark_text(spark, input_df, str(tmp_path))
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row["n_chars"] == len(row["text"]) for row in collect_by_id(result_df).values()
    )
