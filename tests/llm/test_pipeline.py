"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import make_corpus, random_text
from tests.support import row_multiset, make_df, rows

RNG = random.Random(11)
PASSAGE = random_text(RNG, 14)
LONG_TEXT = random_text(RNG, 40_000)
CLEAN = [(doc_id, random_text(RNG, 60), "xx", "web", 1) for doc_id in range(10)]
RECORDS = [
    *CLEAN,
    CLEAN[1],
    (20, None, "xx"),
    (21, "12345 !!!", "xx"),
    (22, CLEAN[0][1].replace("ka", "KA"), None),
    (23, LONG_TEXT, "xx"),
    (24, LONG_TEXT + " ka", "xx"),
    (25, f"{random_text(RNG, 30)}: {PASSAGE}.", "xx"),
    (None, random_text(RNG, 60), "xx"),
]


def write_data_folder(spark, data_dir, records):
    make_corpus(spark, records).write.parquet(str(data_dir / "documents.parquet"))
    benchmark = make_df(spark, "item_id long, text string", [(1, PASSAGE), (2, None)])
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [20, 21]),
        ("exact_dedup", [0, 1, None]),
        ("simhash_near_dedup", [1, 22, 24, None]),
        ("benchmark_decontamination", [25]),
    ],
)
def test_stage_drops_only_expected_rows(spark, tmp_path, name, dropped):
    documents = make_corpus(spark, RECORDS)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents, write_data_folder(spark, tmp_path, [])
    )
    before = row_multiset(documents)
    after = row_multiset(result)
    assert result.dtypes == documents.dtypes and after <= before
    assert row_multiset(
        [row[:1] for row in (before - after).elements()]
    ) == row_multiset([(n,) for n in dropped])


def test_pipeline_packs_documents_that_pass_all_stages(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, RECORDS)
    ).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == [
        *range(1, 10),
        22,
        23,
    ]
    assert max(row.offset + row.length for row in pieces) == 4096


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert not rows(corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])))
