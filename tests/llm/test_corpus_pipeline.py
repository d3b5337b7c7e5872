from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from samecar.llm.queries import BYTE_TOKENIZER
from samecar.llm.tokenizer_files import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    preserves_conflicting_columns,
    make_labels_df,
    prose,
    add_conflicting_columns,
)

CLEAN = {doc_id: prose(100 + doc_id, doc_id) for doc_id in range(150)}
JUNK = {doc_id: junk(100, doc_id) for doc_id in range(200, 260)}
# This is a fake password, used only for testing.
TEXT_WITH_SECRET = prose(200, "leak") + " password=Ba7ce-di9fo-gu2ha"
REDACTED_TEXT = prose(200, "leak") + " password=[SECRET]"
ROWS = [
    *CLEAN.items(),
    *JUNK.items(),
    (300, CLEAN[1]),
    (301, CLEAN[2] + " Ba ce."),
    (302, TEXT_WITH_SECRET),
]


def make_docs_with_lengths(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_docs_with_lengths(spark, ROWS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK]
    )
    labels.toDF("doc_id", "quality").write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_output_sequences_decode_to_expected_documents(spark, root):
    token_ids_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, root).orderBy("start").collect():
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    expected = {doc_id: text for doc_id, text in CLEAN.items() if doc_id != 1} | {
        300: CLEAN[1],
        302: REDACTED_TEXT,
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


def test_masking_updates_length_only_for_redacted_texts(spark, root):
    docs = documents(
        spark, [(1, TEXT_WITH_SECRET), (2, "clean"), (3, None)]
    ).withColumn("n_chars", F.lit(-1).cast("long"))
    masked = corpus_pipeline.mask_secrets(spark, docs, root)
    assert sorted(masked.collect()) == [
        (1, REDACTED_TEXT, len(REDACTED_TEXT)),
        (2, "clean", -1),
        (3, None, -1),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, root, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, CLEAN[5]),
        (20, CLEAN[5]),
        (None, CLEAN[6]),
        (21, " ".join(CLEAN.values())),
    ]
    docs = add_conflicting_columns(make_docs_with_lengths(spark, rows))
    result = stage(spark, docs, root)
    assert {row.doc_id for row in result.collect()} >= {20, None, 21}
    if name != "packing":
        assert result.dtypes == docs.dtypes and preserves_conflicting_columns(result)
    assert stage(spark, docs.limit(0), root).collect() == []
