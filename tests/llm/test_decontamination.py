import random
from collections import Counter

import pytest

from curbline.llm import sql
from curbline.llm.decontamination import find_contamination
from curbline.llm.phrase_index import PhraseIndex
from curbline.llm.queries import benchmark_hits
from curbline.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    write_data_folder,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = generate_text(0, 30).split()
ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[15:]) + " and more"),
    (3, "Été"),
    (4, "la " * 12),
    (5, "two words"),
    (6, None),
    (7, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    ", ".join(PASSAGE).upper(),
    " ".join(PASSAGE[:9]),
    " ".join([*PASSAGE[:10], "gap", *PASSAGE[10:19], "gap", *PASSAGE[:11]]),
    " ".join(reversed(PASSAGE)),
    "été ÉTÉ",
    "la " * 9,
    "la_" * 500,
    "two words two-words words two",
    f"{generate_text(1, 30_000)} {' '.join(PASSAGE[20:])}",
]


@pytest.mark.parametrize(
    ("texts", "items"),
    [(TEXTS, ITEMS), ([], ITEMS), (TEXTS, [])],
    ids=["odd", "empty", "no items"],
)
def test_benchmark_hits_match_reference_sql(spark, tmp_path, texts, items):
    docs_df = with_conflicting_columns(
        documents(spark, texts), "term", "position", "word", "item_id"
    )
    data_dir = write_data_folder(
        tmp_path,
        documents=docs_df,
        benchmark=create_local_dataframe(spark, items, ITEM_SCHEMA),
    )
    assert_same_rows(
        benchmark_hits(spark, data_dir), run_corpus_sql(data_dir, sql.BENCHMARK_HITS)
    )


def test_benchmark_hits_match_reference_sql_on_sample_data(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, sql.BENCHMARK_HITS)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_hits(spark, medium_dir), expected)


def test_spans_with_slop_null_ids_and_duplicate_rows(spark):
    edited_text = "x a b new c d x x e f"
    docs_df = documents(
        spark, [edited_text, edited_text, edited_text, "a b x x x c d"], [1, 1, None, 2]
    )
    items_df = create_local_dataframe(
        spark, [(1, "a b c d"), (1, "a b c d"), (None, "e f")], ITEM_SCHEMA
    )
    result = find_contamination(docs_df, items_df, slop=1)
    assert to_sorted_rows(result.spans) == [(1, 1, 6), (1, 8, 10)]
    assert to_sorted_rows(result.documents) == [
        (1, 10, 7, ["1"]),
        (1, 10, 7, ["1"]),
        (2, 7, 0, []),
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(0)
    texts = [
        rng.choices("abcdef", [9, 5, 4, 3, 2, 1], k=rng.randrange(40))
        for _ in range(30)
    ]
    phrases = [rng.choices("abcdefg", k=rng.randint(1, 4)) for _ in range(40)]
    counts = Counter(word for words in texts for word in words)
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: counts[phrase[offset]]
        )
        for doc_id, words in enumerate(texts):
            for anchor in (
                pos for pos, word in enumerate(words) if word == phrase[rarest_offset]
            ):
                nearest = [
                    min(
                        [
                            (9, 0),
                            *(
                                (abs(p - expected_pos), p)
                                for p, w in enumerate(words)
                                if w == term
                            ),
                        ]
                    )
                    for expected_pos, term in enumerate(phrase, anchor - rarest_offset)
                ]
                distances, positions = zip(*nearest, strict=True)
                if max(distances) <= slop:
                    expected.append(
                        (
                            phrase_id,
                            doc_id,
                            min(positions),
                            max(positions) + 1,
                            max(distances),
                        )
                    )

    PhraseIndex.build(
        documents(spark, [" ".join(words) for words in texts]), str(tmp_path)
    )
    phrases_df = create_local_dataframe(
        spark, enumerate(phrases), "phrase_id long, terms array<string>"
    )
    assert to_sorted_rows(
        PhraseIndex.open(spark, str(tmp_path)).search(phrases_df, slop)
    ) == sorted(expected)
