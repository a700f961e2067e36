import random

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import classes, minhash
from curbline.llm.jaccard import JoinSettings, jaccard_classes, filter_candidate_pairs
from curbline.llm.queries import near_duplicate_classes
from curbline.llm.scratch import scratch_tables
from curbline.sources.tables import create_local_dataframe
from tests.comparing import to_sorted_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_links", "class_id")


def brute_force_components(ids, texts):
    def get_shingles(text):
        words = (text or "").lower().encode().split()
        return {
            tuple(words[n : n + 5])
            for n in range(max(len(words) - 4, min(len(words), 1)))
        }

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    shingle_sets = [get_shingles(text) for text in texts]
    return samples.brute_force_connected_components(ids, is_near_duplicate)


def apply_word_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def signatures_of(texts, settings):
    return minhash.compute_signatures(
        *minhash.shingle_hashes(pa.array(texts), 5), settings.values, 0
    )


@pytest.mark.parametrize("texts_per_block", [512, 16])
def test_similarity_join_matches_brute_force(spark, texts_per_block):
    base_text = generate_text(0, 150)
    long_text = generate_text(1, 50_000)
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[apply_word_edits(base_text, seed % 5, seed) for seed in range(120)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)],
        *[
            f"{generate_text(3, 60)} {generate_text(seed, 20)}"
            for seed in range(10, 50)
        ],
        *[
            long_text,
            apply_word_edits(long_text, 100, 0),
            long_text[:2000],
            base_text.upper().replace(" ", "\n "),
        ],
        # Jaccard similarities of 4/5 (exactly at the threshold) and 3/4 (below it).
        *[
            "a b c d e f g h i",
            "a b c d e f g h",
            "a b c d e f g",
            "x x x x x",
            "x x x x x x x",
        ],
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    texts = [*texts, texts[20], texts[-1]]
    ids = [*ids, ids[20], ids[-1]]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, base_text], [*ids, None]), "id", "group", "n_links"
    )
    result = jaccard_classes(docs_df, JoinSettings(texts_per_block=texts_per_block))
    assert to_sorted_rows(result, *COLUMNS) == brute_force_components(ids, texts)


def test_near_duplicate_classes_match_brute_force_on_sample_data(spark, small_dir):
    rows = samples.read_stored_rows(small_dir, "documents")
    expected = brute_force_components(
        [row["doc_id"] for row in rows], [row["text"] for row in rows]
    )
    assert (
        to_sorted_rows(near_duplicate_classes(spark, small_dir), *COLUMNS) == expected
    )


def test_empty_input_returns_no_classes(spark):
    assert to_sorted_rows(jaccard_classes(documents(spark, []))) == []


def test_posterior_matches_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**20 * (1 - similarity) ** 12
    expected = density[similarity >= 0.8].sum() / density.sum()
    assert minhash.probability_above_threshold(0.8, 20, 32) == pytest.approx(
        expected, rel=1e-3
    )
    min_matches = minhash.min_required_matches(0.8, 32, 1e-6)
    probs = [
        minhash.probability_above_threshold(0.8, matches, 32)
        for matches in (min_matches - 1, min_matches)
    ]
    assert probs[0] < 1e-6 <= probs[1]


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 500), (44, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    settings = JoinSettings()
    texts = [generate_text(seed, 104) for seed in range(500)]
    signatures = signatures_of(
        texts + [" ".join(t.split()[:shared_words]) for t in texts], settings
    )
    similarity = (shared_words - 4) / 100
    match_rates = (signatures[:500] == signatures[500:]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / 160, rel=0.2
    )
    left, _ = filter_candidate_pairs(
        signatures, np.arange(500), np.arange(500, 1000), settings.steps()
    )
    assert len(left) == survivors


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *[(199, leaf) for leaf in range(60, 100)]]
    edges += [tuple(rng.sample(range(100, 199), 2)) for _ in range(60)]
    edge_set = {frozenset(edge) for edge in edges}
    expected = samples.brute_force_connected_components(
        range(200), lambda a, b: {a, b} in edge_set
    )
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "id long, root long"
    )
    with scratch_tables(spark, "test") as store:
        actual = to_sorted_rows(classes.connected_components(edges_df, store))
    assert actual == [(node, root) for node, _, root in expected if node != root]
    local_roots = classes.local_component_roots(np.arange(200), *np.array(edges).T)
    assert local_roots.tolist() == [root for _, _, root in expected]
