import corpus_pipeline
from curbline.sources.tables import materialize, create_local_dataframe
from tests.comparing import to_sorted_rows
from tests.llm.samples import generate_text, with_conflicting_columns, write_data_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SOFT, HARD = "aeilmnos", "aegkrtuß"
BENCHMARK_QUESTION = generate_text(0, 20, SOFT)
CLEAN_DOCS = [
    *[(n, generate_text(n, 200, SOFT), "soft", "web", 1) for n in range(1, 6)],
    *[(n, generate_text(n, 200, HARD), "hard", "web", 1) for n in range(6, 11)],
    (11, generate_text(11, 30_000, SOFT), None, None, None),
]
NON_ALPHABETIC_DOCS = [
    (20, None, "soft", "web", 0),
    (21, "", None, "web", 0),
    (22, "1+1", "hard", "web", 3),
]
FOREIGN_LANGUAGE_DOCS = [(25, generate_text(25, 60, "абвгдеклмно"), None, "web", 1)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (30, *CLEAN_DOCS[1][1:]),
    (31, f"{CLEAN_DOCS[6][1]} kurt", "hard", "web", 1),
    (None, generate_text(32, 50, SOFT), "soft", "web", 1),
]
CONTAMINATED_DOCS = [
    (
        40,
        f"{generate_text(40, 100, SOFT)} {BENCHMARK_QUESTION.upper()}",
        "soft",
        "web",
        1,
    )
]


def write_input_tables(spark, data_dir, rows):
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "rows",
        "start",
        "piece",
    )
    benchmark_df = create_local_dataframe(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    return docs_df, write_data_folder(
        data_dir, documents=docs_df, benchmark=benchmark_df
    )


def test_each_filter_drops_only_targeted_rows_and_preserves_schema(spark, tmp_path):
    docs_df, data_dir = write_input_tables(
        spark,
        tmp_path,
        CLEAN_DOCS
        + NON_ALPHABETIC_DOCS
        + FOREIGN_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
    )
    input_dtypes = docs_df.dtypes
    expected_by_stage = [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    for (_, stage), expected_rows in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), "test")
        expected_df = create_local_dataframe(spark, expected_rows, DOCUMENT_SCHEMA)
        assert docs_df.dtypes == input_dtypes
        assert to_sorted_rows(docs_df, *expected_df.columns) == to_sorted_rows(
            expected_df
        )


def test_run_packs_only_clean_documents(spark, tmp_path):
    _, data_dir = write_input_tables(
        spark,
        tmp_path,
        CLEAN_DOCS
        + NON_ALPHABETIC_DOCS
        + FOREIGN_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert to_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (row[0],) for row in CLEAN_DOCS
    ]
    assert packed_df.filter(
        "length(ids) != 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [])[1]
    ).isEmpty()
