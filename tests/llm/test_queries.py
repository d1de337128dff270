"""Integration tests for the corpus jobs on realistic tables."""

import hashlib
import zlib

import pytest

from quayside.llm import definitions, queries
from quayside.llm.__main__ import main
from quayside.llm.training_order import read_sequences
from tests.llm.support import DOCUMENTS
from tests.support import row_multiset, make_df, rows, run_duckdb_query


def table(data_dir, statement):
    return run_duckdb_query(data_dir, statement)[1]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_duplicate_groups, definitions.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["exact_duplicate_groups", "benchmark_contamination"],
)
def test_job_matches_reference_sql(spark, shop_dir, job, statement):
    result, (columns, expected) = job(spark, shop_dir), run_duckdb_query(
        shop_dir, statement
    )
    assert result.columns == columns
    assert row_multiset(result) == row_multiset(expected)


def test_predicts_language_of_held_out_documents(spark, shop_dir):
    labels = dict(table(shop_dir, "SELECT doc_id, lang FROM documents"))
    result = queries.document_languages(spark, shop_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_keeps_good_documents_and_rejects_most_low_quality_ones(spark, large_shop_dir):
    keep_by_id = dict(
        rows(queries.document_quality(spark, large_shop_dir), "doc_id", "keep")
    )
    labels = table(large_shop_dir, "SELECT doc_id, quality FROM labels")
    bad_kept, good_kept = (
        [keep_by_id[doc_id] for doc_id, label in labels if label == target]
        for target in (0, 1)
    )
    assert [(len(keep_by_id),)] == table(
        large_shop_dir, "SELECT count(*) FROM documents"
    )
    assert sum(good_kept) >= 0.98 * len(good_kept) and sum(bad_kept) <= 0.3 * len(
        bad_kept
    )


def test_language_model_is_trained_only_on_training_folds(spark, shop_dir):
    result = queries.language_model_scores(spark, shop_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in result
    )
    training, held_out = (
        [row for row in result if row.held_out == flag] for flag in (False, True)
    )
    assert {row.train_tokens for row in result} == {
        sum(row.n_known for row in training)
    }
    assert any(row.n_known < row.n_tokens for row in held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_all_tokens_are_packed_tightly_and_written_in_training_order(spark, shop_dir):
    pieces = queries.packed_sequences(spark, shop_dir).collect()
    total_tokens = sum(row.length for row in pieces)
    assert len({row.sequence_id for row in pieces}) <= total_tokens // 4096 + 2
    sequences = queries.training_sequences(spark, shop_dir).collect()
    assert sum(row.n_tokens for row in sequences) == total_tokens


def test_spans_and_fingerprints_are_serialized_as_strings(spark, tmp_path):
    # The email address and token are fake test values.
    records = [(1, "😀 1.2.3.4@example.org token=0123456789abcdef"), (2, None)]
    make_df(spark, DOCUMENTS, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def with_digest(serialized_spans):
        return hashlib.sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    assert sorted(
        rows(queries.personal_data_spans(spark, str(tmp_path)).drop("scores"))
    ) == [
        (1, 1, 1, 0, 0, *with_digest("email:2:21,ip:2:9")),
        (2, 0, 0, 0, 0, *with_digest("")),
    ]
    assert sorted(rows(queries.secret_spans(spark, str(tmp_path)).drop("scores"))) == [
        (1, 1, 0, 1, *with_digest("assign:22:44,hex:28:44")),
        (2, 0, 0, 0, *with_digest("")),
    ]
    assert (2, "0" * 16, 2) in rows(queries.near_duplicate_groups(spark, str(tmp_path)))


def test_cli_writes_shards_to_store_path(spark, tmp_path):
    make_df(spark, DOCUMENTS, [(1, "a b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    path_args = ["--data", str(tmp_path), "--store", f"{tmp_path}/shards"]
    main(["training_sequences", *path_args, "--output", f"{tmp_path}/index"])
    assert rows(spark.read.parquet(f"{tmp_path}/index"), "n_tokens") == [(3,)]
    assert [len(ids) for ids in read_sequences(f"{tmp_path}/shards")] == [2048]
    with pytest.raises(SystemExit):
        main(["secret_spans", *path_args])
