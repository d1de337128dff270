"""Tests for the codec that compresses token IDs for the shuffle."""

import numpy as np
import pytest
import zstandard

from quayside.llm.id_codec import IdCodec
from tests.support import make_df


def fit_codec(spark, sequences, id_type):
    records = [(np.array(seq, id_type).tobytes(),) for seq in sequences]
    return IdCodec.fit(make_df(spark, "ids binary", records), np.dtype(id_type))


@pytest.mark.parametrize(("id_type", "largest"), [("<u2", 65_535), ("<u4", 200_000)])
def test_ids_are_ranked_by_frequency_and_round_trip(spark, id_type, largest):
    sequences = [[largest, 9, largest], [], [0], [largest, 9, 4]]
    codec = fit_codec(spark, sequences, id_type)
    assert codec.by_use.tolist() == [largest, 9, 0, 4]
    compressed = codec.compress(
        np.array(sum(sequences, []), id_type), np.array([*map(len, sequences)])
    )
    assert [codec.restore(payload).tolist() for payload in compressed] == sequences


def test_ranks_compress_better_than_raw_ids(spark):
    rng = np.random.default_rng(1)
    ids = rng.permutation(50_000)[rng.zipf(1.2, 100_000) % 50_000].astype("<u2")
    sequences = np.split(ids, 100)
    rank_encoded = fit_codec(spark, sequences, "<u2").compress(ids, np.full(100, 1_000))
    baseline = [zstandard.compress(seq.tobytes()) for seq in sequences]
    assert sum(map(len, rank_encoded)) < 0.95 * sum(map(len, baseline))


def test_empty_input_produces_empty_codec(spark):
    assert not len(fit_codec(spark, [], "<u2").by_use)
