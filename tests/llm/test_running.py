from curbline.llm import __main__ as command_line
from curbline.llm import joins
from curbline.llm.jaccard import drop_near_duplicates
from curbline.sources.tables import materialize
from tests.comparing import to_sorted_rows
from tests.llm.samples import (
    documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def test_cli_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    command_line.main(
        f"page_main_texts --data {small_dir} --output {tmp_path}/texts".split()
    )
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_stored_rows(small_dir, "pages")
    )


def test_many_rows_in_small_files_are_not_broadcast(spark):
    small_df, large_df = (
        materialize(spark.range(n).selectExpr("1 AS id"), "test") for n in (9, 600_000)
    )
    assert joins.broadcast_if_within_limits(small_df) is not small_df
    assert joins.broadcast_if_within_limits(large_df) is large_df


def test_semi_and_anti_joins_are_exact_despite_prefilter_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "_SIEVE_PAGES", 2)
    docs_df = with_conflicting_columns(
        spark.range(60_000).selectExpr("int(id) AS doc_id"), "page", "bit", "bits"
    )
    ids_df = materialize(spark.range(0, 90_000, 3).toDF("doc_id"), "test")
    matched_df = joins.semi_join_ids(docs_df, ids_df)
    unmatched_df = joins.anti_join_ids(docs_df, ids_df)
    assert matched_df.columns == unmatched_df.columns == docs_df.columns
    assert to_sorted_rows(matched_df, "doc_id") == [(n,) for n in range(0, 60_000, 3)]
    assert to_sorted_rows(unmatched_df, "doc_id") == [
        (n,) for n in range(60_000) if n % 3
    ]


def test_drops_near_duplicates_with_id_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 0)
    texts = [
        generate_text(0, 99),
        generate_text(0, 100),
        generate_text(0, 99),
        generate_text(1, 99),
        generate_text(1, 99),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts, [1, 2, 3, 4, 4]))
    assert to_sorted_rows(deduplicated_df, "doc_id") == [(1,), (4,)]
