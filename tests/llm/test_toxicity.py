import random

import pytest

from samecar.llm import toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    prose,
    add_conflicting_columns,
)

# Fictional insults used as test data.
INSULTS = ["snarg", "wretchle", "grumbok", "grumbokish", "grumboks", "zwölp"]
TOXICITY_LABELS = {doc_id: doc_id % 5 == 0 for doc_id in range(400)}


def make_document_text(doc_id):
    rng = random.Random(doc_id)
    tokens = prose(30 + doc_id % 200, doc_id).split()
    for _ in range(rng.randrange(2, 5) * TOXICITY_LABELS[doc_id]):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in TOXICITY_LABELS]
TRAINING_LABELS = [
    (doc_id, int(is_toxic))
    for doc_id, is_toxic in TOXICITY_LABELS.items()
    if doc_id < 300
]
DUPLICATE_DOCS = [
    (1000 + n, "You snarg and wretchle, mind the quixotic zebra.") for n in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark, TRAINING_LABELS + [(doc_id, 1) for doc_id, _ in DUPLICATE_DOCS]
    )
    return toxicity.fit_toxicity(
        add_conflicting_columns(documents(spark, ROWS + DUPLICATE_DOCS)), labels_df
    )


def score_texts(spark, model, texts, *options):
    return sorted(
        toxicity.score_toxicity(
            documents(spark, enumerate(texts)), model, *options
        ).collect()
    )


def test_classifies_held_out_documents_correctly(spark, model):
    predictions = score_texts(spark, model, [text for _, text in ROWS[300:]])
    assert [row.score >= 0.5 for row in predictions] == [
        TOXICITY_LABELS[doc_id] for doc_id in range(300, 400)
    ]


def test_toxic_sentence_spans_use_code_point_offsets(spark, model):
    text = (
        "Café \U0001f600 bace. Fo SNARG di wretchle!\nHa ke\nLi zwölp grumbok mo? Nu."
    )
    (prediction,) = score_texts(spark, model, [text])
    assert [text[s.start : s.end] for s in prediction.sentences] == [
        "Fo SNARG di wretchle",
        "Li zwölp grumbok mo",
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    clean, toxic = score_texts(
        spark, model, ["Ba ce.", "Ba snarg. Ce di. Fo zwölp."], 0
    )
    first_score, second_score = (sentence.score for sentence in toxic.sentences)
    assert 1 - toxic.score == pytest.approx(
        (1 - clean.score) * (1 - first_score) * (1 - second_score)
    )


def test_flags_unseen_inflections_but_not_benign_words_from_duplicate_docs(
    spark, model
):
    inflected, benign = score_texts(
        spark, model, ["Ba grumboking grumboked.", "Mind the quixotic zebra."]
    )
    assert inflected.score > 0.5 and benign.score < 0.1


def test_long_text_causes_no_false_negatives_or_false_positives(spark, model):
    long_text = prose(200_000, "long")
    clean, toxic = score_texts(
        spark, model, [long_text, long_text + " You snarg, you wretchle."]
    )
    assert (
        clean.score < 0.5 < toxic.score
        and toxic.sentences[-1].start == len(long_text) + 1
    )


def test_scores_every_edge_case_and_duplicate_row(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, None)]
    predictions = toxicity.score_toxicity(
        add_conflicting_columns(documents(spark, rows, 9)), model
    ).collect()
    assert (
        len(predictions) == len(rows) and len({row.score for row in predictions}) == 1
    )
    assert all(0 < row.score < 0.1 and row.sentences == [] for row in predictions)


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        ([], [], 1 / 3),
        (ROWS[:3], [(0, None)], 1 / 3),
        (ROWS[:3], [(1, 0), (2, 0)], 0.2),
        ([(1, None)], [(1, 1)], 0.5),
    ],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, labels, score
):
    model = toxicity.fit_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    predictions = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert [row.score for row in predictions] == pytest.approx(
        [score] * len(rows), abs=1e-3
    )
