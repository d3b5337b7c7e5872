import random

import numpy as np
import pyarrow as pa
import pytest

from samecar.llm import examples, quality
from samecar.llm.kernels import network, random_indexing
from samecar.llm.kernels.descent import sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    preserves_conflicting_columns,
    make_labels_df,
    prose,
    to_sorted_tuples,
    add_conflicting_columns,
)

QUALITY_LABELS = {doc_id: doc_id % 4 > 0 for doc_id in range(400)}
ROWS = [
    (doc_id, (prose if is_high_quality else junk)(40 + doc_id % 90, doc_id))
    for doc_id, is_high_quality in QUALITY_LABELS.items()
]
TRAINING_LABELS = [
    (doc_id, int(is_high_quality))
    for doc_id, is_high_quality in QUALITY_LABELS.items()
    if doc_id < 300
]


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_quality(
        add_conflicting_columns(documents(spark, ROWS)),
        make_labels_df(spark, TRAINING_LABELS),
    )


def test_classifies_held_out_documents_correctly(spark, model):
    scores = quality.score_quality(documents(spark, ROWS[300:]), model).collect()
    assert {doc_id: score >= 0.5 for doc_id, score in scores} == {
        doc_id: QUALITY_LABELS[doc_id] for doc_id in range(300, 400)
    }


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = quality.fit_quality(
        documents(spark, ROWS[::-1], partitions=5),
        make_labels_df(spark, TRAINING_LABELS),
    )
    assert np.array_equal(repartitioned_model.vectors, model.vectors)
    assert all(
        map(
            np.array_equal,
            repartitioned_model.classifier.layers,
            model.classifier.layers,
        )
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + ["we add numbers"]
    vectors = quality.learn_word_vectors(documents(spark, enumerate(texts)))
    cat, dog, add = random_indexing.pool_word_vectors(
        pa.array(["cat", "dog", "add"]), vectors
    )[:, : random_indexing.DIMENSIONS]
    assert cat @ dog > 0.7 > abs(cat @ add)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    prefix = prose(3_000, "opening")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prefix),
        (20, prefix),
        (None, prefix),
        (21, prefix + " | ba" * 200_000),
    ]
    scored_rows = quality.score_quality(documents(spark, rows), model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == pytest.approx(scores[1])
    assert scores[20] == pytest.approx(scores[None]) and scores[20] > 0.5 > scores[21]


def test_drops_low_quality_rows_and_preserves_columns(spark, model):
    filtered_df = quality.drop_low_quality(
        add_conflicting_columns(documents(spark, ROWS[300:] * 2)), model
    )
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples(row for row in ROWS[300:] * 2 if QUALITY_LABELS[row[0]])
    assert preserves_conflicting_columns(filtered_df)


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [([], [], 0.5), (ROWS[:3], [(0, None)], 0.5), (ROWS[:3], [(1, 1), (2, 1)], 0.75)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, labels, score
):
    model = quality.fit_quality(documents(spark, rows), make_labels_df(spark, labels))
    scores = quality.score_quality(documents(spark, rows), model).collect()
    assert [row.score for row in scores] == pytest.approx([score] * len(rows))


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark,
        [(n, f"{n} " + "x" * rng.randrange(50)) for n in range(100)]
        + [(None, "no id")],
    )
    invalid_labels = [(0, 1), (0, 0), (1, None), (2, 7), (None, 1), (500, 1)]
    labels_df = make_labels_df(spark, invalid_labels + [(n, 1) for n in range(3, 100)])

    def sample_texts(max_examples, max_bytes):
        return [
            row.text
            for row in examples.sample_labelled_documents(
                docs_df, labels_df, max_examples, max_bytes
            ).collect()
        ]

    assert sorted(int(text.split()[0]) for text in sample_texts(1000, 10**6)) == list(
        range(3, 100)
    )
    assert len(sample_texts(20, 10**6)) == 20
    assert 440 < len("".join(sample_texts(1000, 500))) <= 500
