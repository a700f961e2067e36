from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from curbline.llm import token_counts
from curbline.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    update_deltas,
)
from curbline.llm.tokenizing import Tokenizer, tokenizer_file
from curbline.sources.tables import materialize, create_local_dataframe, stream_tree
from curbline.streaming.sinks import Sink
from tests.comparing import to_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, text string"
CHANGE_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"


@pytest.fixture(scope="module")
def versions():
    return [
        Tokenizer.load(tokenizer_file(f"{n}.json"))
        for n in ("byte_bpe_50k", "word_bpe_49k")
    ]


def compute_expected_counts(spark, rows, versions):
    totals = defaultdict(lambda: np.zeros(3, int))
    for tokenizer in versions:
        reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
        reference_tokenizer.encode_special_tokens = True
        for _, source, lang, text in rows:
            tokens = reference_tokenizer.encode(text or "", add_special_tokens=False)
            totals[source, lang, tokenizer.version] += (
                1,
                len(tokens),
                len((text or "").encode()),
            )
    return to_sorted_rows(
        create_local_dataframe(
            spark, [(*key, *sums) for key, sums in totals.items()], CHANGE_SCHEMA
        )
    )


def change(spark, *measures):
    return create_local_dataframe(
        spark, [("web", "en", "v1", *measures)], CHANGE_SCHEMA
    )


def test_incremental_totals_match_full_recount_after_each_batch(
    spark, tmp_path, versions
):
    def compute_counts(rows):
        docs_df = with_conflicting_columns(
            create_local_dataframe(spark, rows, DOCUMENT_SCHEMA),
            "tokenizer",
            "n_tokens",
        )
        return materialize(count_tokens(docs_df.coalesce(1), versions), "test")

    unchanged = [(n, "web", None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    unchanged += [
        (None, None, "en", generate_text(0, 20_000)),
        *[(7, "web", "en", "twice")] * 2,
    ]
    before_update = [(8, "web", "en", "a draft"), (9, "web", "en", "un texte")]
    after_update = [
        (8, "web", "en", "a much longer final text"),
        (9, "web", "fr", "un texte"),
    ]
    deleted = [(10, "books", "en", "taken down")]

    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert to_sorted_rows(rollup.totals()) == []
    rollup.commit(compute_counts(unchanged + before_update + deleted), 0)
    rollup.commit(
        update_deltas(compute_counts(before_update), compute_counts(after_update)), 1
    )
    rollup.commit(deletion_deltas(compute_counts(deleted)), 10)
    rollup.commit(compute_counts([]), 11)
    assert to_sorted_rows(rollup.totals(0)) == compute_expected_counts(
        spark, unchanged + before_update + deleted, versions
    )
    assert to_sorted_rows(rollup.totals(9)) == compute_expected_counts(
        spark, unchanged + after_update + deleted, versions
    )
    assert to_sorted_rows(rollup.totals()) == compute_expected_counts(
        spark, unchanged + after_update, versions
    )


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit(change(spark, 1, 5, 20), 0)
    # Simulate an interrupted write, which leaves data files but no _SUCCESS marker.
    writer = change(spark, 9, 9, 9).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(str(tmp_path / "batch-2"))
    assert to_sorted_rows(rollup.totals(), "n_tokens") == [(5,)]

    assert rollup.commit(change(spark, 1, 3, None), 2)
    assert not rollup.commit(change(spark, 1, 3, None), 2)
    assert not rollup.commit(change(spark, 1, 5, 20), 0)
    with pytest.raises(ValueError, match="cannot follow"):
        rollup.commit(change(spark, 1, 1, 1), 1)
    with pytest.raises(Exception, match="never went in"):
        rollup.commit(change(spark, -1, -9, -1), 3)
    assert to_sorted_rows(rollup.totals(), *token_counts.MEASURES) == [(2, 8, 20)]


def test_change_stream_resumes_after_restart(spark, tmp_path):
    for batch_id, measures in enumerate([(2, 10, 40), (-1, -4, -15)]):
        changes_df = change(spark, *measures)
        changes_df.write.parquet(str(tmp_path / "changes" / str(batch_id)))
        stream_df = stream_tree(spark, str(tmp_path / "changes"), changes_df.schema)
        totals_df = token_counts.maintain_token_totals(
            stream_df, Sink(str(tmp_path / "out"))
        ).result()
    assert to_sorted_rows(totals_df, *token_counts.MEASURES) == [(1, 6, 25)]
