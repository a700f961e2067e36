import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from curbline.llm.inputs import load_training_tokenizer
from curbline.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    sum_of_squares_fit,
)
from curbline.llm.queries import packed_pieces
from tests.comparing import to_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def encode_texts(texts):
    reference_tokenizer = tokenizers.Tokenizer.from_str(
        load_training_tokenizer().definition
    )
    reference_tokenizer.encode_special_tokens = True
    return [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in to_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths = random.Random(0).choices(range(1, 21), k=500)
    gaps = {}
    for index, (bin_id, offset) in enumerate(
        zip(*sum_of_squares_fit(lengths, 20), strict=True)
    ):
        length = lengths[index]
        costs = [
            sum_of_squares(gaps | {b: gap - length})
            for b, gap in gaps.items()
            if gap >= length
        ]
        assert offset == 20 - gaps.get(bin_id, 20)
        gaps[bin_id] = 20 - offset - length
        assert gaps[bin_id] >= 0
        assert sum_of_squares(gaps) == min(costs) if costs else bin_id == index


def test_sum_of_squares_fit_differs_from_best_fit():
    # Best fit would put the 2 in the only gap of 3, but using one of the three gaps of 4
    # gives a lower sum of squares.
    assert sum_of_squares_fit([7, 6, 6, 6, 2], 10)[1][-1] == 6
    with pytest.raises(ValueError, match="fits no sequence"):
        sum_of_squares_fit([11], 10)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[" a" * n for n in (14, 15, 16, 31, 32)],
        generate_text(0, 20_000),
        "tie",
        "tie",
    ]
    doc_ids = [*range(len(texts) - 3), None, 99, 99]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "piece", "length", "ids"
    )
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(docs_df, load_training_tokenizer(), 16),
        "offset",
        "opener",
        "group",
    )
    packed_df = pack_pieces(pieces_df, 16, pieces_per_group=4)
    count_gapless_sequences(packed_df, 16)

    sequences = dict(
        to_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    restored = defaultdict(list)
    expected = defaultdict(list)
    columns = "doc_id", "piece", "start", "length", "sequence_id", "offset"
    for doc_id, piece, start, length, sequence_id, offset in to_sorted_rows(
        packed_df, *columns
    ):
        assert (start, length) == (len(restored[doc_id]), 16) if piece else start == 0
        restored[doc_id].extend(
            np.frombuffer(sequences[sequence_id], "<u4")[offset : offset + length]
        )
    for doc_id, tokens in zip(doc_ids, encode_texts(texts), strict=True):
        expected[doc_id] += tokens
    assert restored == expected


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), load_training_tokenizer())
        ).count()
        == 0
    )


def test_sample_documents_pack_into_near_minimal_sequence_count(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents")
    tokens_by_doc = dict(
        zip(
            [r["doc_id"] for r in rows],
            encode_texts([r["text"] for r in rows]),
            strict=True,
        )
    )
    packed_df = packed_pieces(spark, small_dir)
    total_tokens = sum(map(len, tokens_by_doc.values()))
    pieces = to_sorted_rows(packed_df, "doc_id", "start", "length", "ids_crc32")
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
    assert sum(length for _, _, length, _ in pieces) == total_tokens
    assert count_gapless_sequences(packed_df, 2048) <= total_tokens / 2048 + 2
