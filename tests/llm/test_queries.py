"""Validate query results on the sample tables against SQL, the `tokenizers` library and held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from samecar.llm import queries, queries_sql, secret_scan
from samecar.llm.tokenizer_files import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, run_duckdb_query

CLASSIFIERS = [
    (queries.quality_scores, "quality", 3, 1),
    (queries.toxicity_scores, "toxic", 5, 0),
]


def write_tables(output_dir, **tables):
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(data_dir):
    """Load the sample tables and append edge-case rows."""
    names = "documents", "embeddings", "labels"
    tables = {
        name: pq.read_table(data_dir / "sf0.01" / f"{name}.parquet") for name in names
    }
    vector = tables["embeddings"]["embedding"][0].as_py()
    vectors = [None, [None, *vector[1:]], [float("nan")] * len(vector), vector, vector]
    edge_case_rows = {
        "documents": [
            {"doc_id": -1 - n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "embeddings": [
            {"vec_id": -100 * n, "embedding": embedding}
            for n, embedding in enumerate(vectors, 1)
        ],
    }
    for name, rows in edge_case_rows.items():
        tables[name] = pa.concat_tables(
            [tables[name], pa.Table.from_pylist(rows, tables[name].schema)]
        )
    return tables


@pytest.fixture(scope="module")
def root(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def texts(tables):
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"].to_pylist()}


@pytest.mark.parametrize(
    "job",
    [
        queries.exact_copies,
        queries.repeated_passages,
        queries.nearest_vectors,
        queries.near_copies,
    ],
)
def test_results_match_reference_sql(spark, root, job):
    result_df = job(spark, root)
    expected = run_duckdb_query(root, getattr(queries_sql, job.__name__.upper()))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_shard_manifest_covers_every_document(spark, root, texts):
    rows = queries.shard_manifest(spark, root).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(n, 16) for n in range(len(texts))
    ]


def test_secret_findings_include_all_known_pattern_matches(spark, root, texts):
    def find_pattern_spans(text):
        assignments = (
            m
            for m in re.finditer(secret_scan.ASSIGNMENT, text, re.ASCII)
            if len(m[2]) >= 12
        )
        matches_by_kind = (
            assignments,
            re.finditer("AKIA[A-Z0-9]{14,}", text),
            re.finditer("[0-9a-f]{16,}", text),
        )
        findings = sorted(
            (m.start(), kind, m.end())
            for kind, matches in enumerate(matches_by_kind)
            for m in matches
        )
        return [
            f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in findings
        ]

    rows = queries.secret_findings(spark, root).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        counts = Counter(span.partition(":")[0] for span in spans)
        assert row[1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(",".join(spans)),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ] == spans


def test_packed_sequences_cover_all_reference_token_ids(spark, root, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    token_counts = Counter()
    for row in sorted(queries.packed_sequences(spark, root).collect()):
        chunk = ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert (row.start, row.ids_crc32, row.offset) == (
            token_counts[row.doc_id],
            zlib.crc32(chunk),
            0,
        )
        token_counts[row.doc_id] += row.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_token_round_trip_matches_reference_tokenizer(spark, root, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_ids = (
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(texts, token_ids)
    ]
    assert_same_rows(queries.token_round_trip(spark, root).collect(), expected)


@pytest.mark.parametrize(("job", "column", "folds", "fold"), CLASSIFIERS)
def test_classifiers_have_high_held_out_recall_for_both_classes(
    spark, data_dir, job, column, folds, fold
):
    root = data_dir / "sf0.1"
    labels = {
        row["doc_id"]: row[column]
        for row in pq.read_table(root / "labels.parquet").to_pylist()
    }
    rows = job(spark, str(root)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 10 * confusion_matrix[1, 0]
    )


@pytest.mark.parametrize(("job", "column", "folds", "fold"), CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tables, root, tmp_path, job, column, folds, fold
):
    labels = tables["labels"]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold
        for doc_id in labels["doc_id"].to_pylist()
    ]
    flipped_labels = {
        "doc_id": labels["doc_id"],
        column: pc.if_else(held_out, pc.subtract(1, labels[column]), labels[column]),
    }
    flipped_root = write_tables(
        tmp_path,
        documents=tables["documents"].select(["doc_id", "text"]),
        labels=pa.table(flipped_labels),
    )
    assert_same_rows(job(spark, flipped_root).collect(), job(spark, root).collect())
