"""Tests for the boosted-tree quality classifier. Low-quality examples are corrupted synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm.text.boosting import BoostSettings, _find_best_splits, fit_forest
from linkrank.llm.text.quality import fit_quality_model, score_quality
from linkrank.llm.text.statistics import compute_text_statistics, statistics_matrix
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, generate_text
from tests.support import make_df

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "## "),
    lambda text: text[:30] * 20,
]


def labelled_corpus(count):
    for doc_id in range(count):
        text = generate_text(doc_id, 40 + doc_id % 90)
        yield (
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, TEXT_CORRUPTIONS[doc_id % 3](text), 0)
        )


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


def predict_with_forest(forest, row):
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_forest_learns_interaction_and_matches_row_wise_prediction():
    matrix = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = ((matrix[:, 0] > 0.3) != (matrix[:, 1] > -0.3)).astype(float)
    forest = fit_forest(matrix[:3000], labels[:3000], BoostSettings())
    scores = forest.predict(matrix[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.97
    assert scores[:50] == pytest.approx(
        [predict_with_forest(forest, row) for row in matrix[3000:3050]]
    )


def test_statistics_match_hand_computed_values():
    actual = {
        name: values[0]
        for name, values in compute_text_statistics(
            pa.array(["Go on go on.\ngo"])
        ).items()
    }
    expected = {
        "bytes": 15,
        "words": 5,
        "word_length": 2.2,
        "upper_word_starts": 0.2,
        "stop_line_ends": 1,
        "repeated_1_grams": 0.2,
        "commonest_1_gram": 0.4,
        "repeated_2_grams": 0,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    batched = statistics_matrix(pa.array(EDGE_CASE_TEXTS * 3))
    unbatched = [
        statistics_matrix(pa.array([text], pa.string()))[0] for text in EDGE_CASE_TEXTS
    ]
    assert np.isfinite(batched).all() and np.array_equal(batched, unbatched * 3)


def test_model_trained_on_bounded_sample_generalizes_to_held_out_documents(spark):
    corpus = list(labelled_corpus(600))
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "no id"), corpus[1][:2]]
    docs = make_docs_df(spark, [row[:2] for row in corpus] + edge_cases)
    train_labels = [(doc_id, label) for doc_id, _, label in corpus[:400]]
    labels = make_labels_df(
        spark,
        [*train_labels, train_labels[1], (None, 1), (401, None), (402, 7), (9999, 0)],
    )
    model = fit_quality_model(docs, labels, max_training_rows=200)
    refit_model = fit_quality_model(
        docs.repartition(5), labels.repartition(2), max_training_rows=200
    )
    assert np.array_equal(model.leaves, refit_model.leaves)

    scored = score_quality(docs, model).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == 600 + len(edge_cases) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert (
        sum(by_id[doc_id].predicted == label for doc_id, _, label in corpus[400:])
        >= 198
    )
    assert by_id[1000].score == by_id[1001].score


@pytest.mark.parametrize(
    ("labels", "sign"), [([], 0), ([(0, 1), (1, 1)], 1), ([(0, 0)], -1)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, sign):
    docs = make_docs_df(spark, enumerate(["some text", None, "other"]))
    scored = score_quality(
        docs, fit_quality_model(docs, make_labels_df(spark, labels))
    ).collect()
    (score,) = {row.score for row in scored}
    assert np.sign(score - 0.5) == sign


def test_empty_input_returns_no_rows(spark):
    docs = make_docs_df(spark, [])
    model = fit_quality_model(docs, make_labels_df(spark, [(1, 1)]))
    assert score_quality(docs, model).collect() == []


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    settings = BoostSettings(bins=8)
    binned = rng.integers(8, size=(5, 300))
    nodes = rng.integers(4, size=300)
    gradients = rng.normal(size=300)
    hessians = rng.random(300)

    def score_leaf(mask):
        if mask.sum() < settings.min_leaf_rows:
            return -np.inf
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + settings.l2)

    def score_split(node, feature, last_bin):
        left_mask = binned[feature] <= last_bin
        return score_leaf((nodes == node) & left_mask) + score_leaf(
            (nodes == node) & ~left_mask
        )

    expected = [
        max(np.ndindex(5, 8), key=lambda split: score_split(node, *split))
        for node in range(4)
    ]
    assert (
        list(zip(*_find_best_splits(binned, nodes, 4, [gradients, hessians], settings)))
        == expected
    )
