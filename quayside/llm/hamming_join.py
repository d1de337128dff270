"""Find all pairs of 64-bit fingerprints within a Hamming distance with a probe-and-verify join.

Fixed-size statistics over all fingerprints determine the bit partitions and each fingerprint's
thresholds (see ``hamming_plan``). They affect only the cost of the join, never its result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import hamming_plan
from quayside.llm.corpus import array_literal
from quayside.llm.hamming_plan import (
    FINGERPRINT_BITS,
    BitPositions,
    CandidateEstimates,
    hamming_ball_size,
    bit_mask,
    flip_masks,
)
from quayside.llm.tasks import map_batches
from quayside.storage.scratch import materialize

# Maximum fingerprints compared per probe. Larger buckets use the meet-in-the-middle join.
BUCKET_LIMIT = 512

_SLICE_BITS = 12
_ROWS_PER_STEP = 1 << 16
_BUCKET_COLUMNS = ["partition", "key"]


def _aggregate_counts(
    fingerprints: DataFrame, size: int, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size count vectors returned by ``count_fn`` over all fingerprints."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_STEP):
                sums += count_fn(
                    batch["fingerprint"][offset : offset + _ROWS_PER_STEP].to_numpy()
                )
        yield pa.record_batch({"place": np.flatnonzero(sums), "number": sums[sums > 0]})

    partial_sums = map_batches(fingerprints, sum_batches, "place long, number long")
    totals = (
        partial_sums.groupBy("place").agg(F.sum("number").alias("number")).toArrow()
    )
    return np.bincount(totals["place"].to_numpy(), totals["number"].to_numpy(), size)


def _count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    """Return the flattened bit co-occurrence matrix, followed by the fingerprint count."""
    octets = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
    return np.append(bits.T @ bits, len(bits)).astype(np.int64)


def _build_candidate_estimates(
    fingerprints: DataFrame, distance: int, num_partitions: int | None
) -> CandidateEstimates:
    """Group correlated bits into partitions and slices, and build a histogram for each slice."""
    sums = _aggregate_counts(
        fingerprints, FINGERPRINT_BITS * FINGERPRINT_BITS + 1, _count_bit_pairs
    )
    cooccurrence = sums[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    total = int(sums[-1])
    correlations = hamming_plan.bit_correlations(cooccurrence, total)
    if num_partitions:
        groups = hamming_plan.group_bits(
            correlations, range(FINGERPRINT_BITS), num_partitions
        )
    else:
        groups = hamming_plan.choose_partitions(cooccurrence, total, distance)
    slices = [
        hamming_plan.group_bits(correlations, g, -(-len(g) // _SLICE_BITS))
        for g in groups
    ]
    all_slices = [bits for group_slices in slices for bits in group_slices]
    num_bins = 1 << _SLICE_BITS

    def build_histograms(batch: np.ndarray) -> np.ndarray:
        slice_keys = (hamming_plan.extract_bits(batch, bits) for bits in all_slices)
        return np.concatenate(
            [np.bincount(keys, minlength=num_bins) for keys in slice_keys]
        )

    histograms = _aggregate_counts(
        fingerprints, len(all_slices) * num_bins, build_histograms
    ).reshape(-1, num_bins)
    distributions = {
        bits: hamming_plan.distance_distribution(histogram[: 1 << len(bits)], distance)
        for bits, histogram in zip(all_slices, histograms, strict=True)
    }
    return CandidateEstimates(total, slices, distributions)


def _build_index_entries(
    fingerprints: DataFrame, estimates: CandidateEstimates
) -> DataFrame:
    """Return one row per fingerprint and bit ``partition``, with its ``key`` and ``threshold``."""
    masks = np.array([bit_mask(sum(slices, ())) for slices in estimates.slices])

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            columns = {
                "fingerprint": np.repeat(values, len(masks)),
                "partition": np.tile(
                    np.arange(len(masks), dtype=np.int32), len(values)
                ),
                "key": (values[:, None] & masks).ravel(),
                "threshold": estimates.thresholds(values).ravel(),
            }
            yield pa.record_batch(columns)

    schema = "fingerprint long, partition int, key long, threshold int"
    return map_batches(fingerprints, expand_batches, schema)


def _generate_probes(entries: DataFrame, partitions: list[BitPositions]) -> DataFrame:
    """Explode each entry into all probe keys within ``threshold`` bit flips of its key."""
    max_radius = entries.select(F.max("threshold")).first()[0] or 0
    masks = F.array(
        *(array_literal(flip_masks(bits, max_radius), "long") for bits in partitions)
    )
    ball_sizes = (
        [hamming_ball_size(len(bits), radius) for radius in range(max_radius + 1)]
        for bits in partitions
    )
    mask_counts = F.array(
        *(array_literal(by_radius, "int") for by_radius in ball_sizes)
    )
    partition = F.col("partition")
    threshold = F.col("threshold")
    probe_masks = F.slice(masks[partition], 1, F.get(mask_counts[partition], threshold))
    probes = entries.filter(threshold >= 0).withColumn("flip", F.explode(probe_masks))
    return probes.withColumn("key", F.col("key").bitwiseXOR(F.col("flip")))


def _join_and_verify(
    queries: DataFrame, entries: DataFrame, join_keys: list[str], distance: int
) -> DataFrame:
    """Join on ``join_keys`` and keep pairs within ``distance`` whose query is the larger value."""
    candidates = queries.select(*join_keys, F.col("fingerprint").alias("a")).join(
        entries.select(*join_keys, F.col("fingerprint").alias("b")), join_keys
    )
    is_close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return candidates.filter((F.col("a") > F.col("b")) & is_close).select("a", "b")


def _meet_in_the_middle_join(
    queries: DataFrame, entries: DataFrame, distance: int
) -> DataFrame:
    """Find close pairs in skewed buckets at a fixed cost per fingerprint, whatever the bucket size.

    Each side enumerates all 64-bit values within half the distance, so only true neighbours join.
    """

    def explode_hamming_ball(df: DataFrame, radius: int) -> DataFrame:
        flip = F.explode(
            array_literal(flip_masks(range(FINGERPRINT_BITS), radius), "long")
        )
        exploded = df.select("fingerprint").distinct().withColumn("flip", flip)
        return exploded.withColumn(
            "midpoint", F.col("fingerprint").bitwiseXOR(F.col("flip"))
        )

    sides = explode_hamming_ball(
        queries, distance - distance // 2
    ), explode_hamming_ball(entries, distance // 2).hint("merge")
    return _join_and_verify(*sides, ["midpoint"], distance)


def find_close_pairs(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None = None,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all pairs ``a > b`` of distinct non-null ``fingerprint`` values within ``distance``.

    ``partitions`` is the number of bit partitions. If omitted, it is chosen from the data.
    """
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    estimates = _build_candidate_estimates(distinct, distance, partitions)
    entries = materialize(_build_index_entries(distinct, estimates), "bit-partitions")
    probes = _generate_probes(entries, [sum(slices, ()) for slices in estimates.slices])

    bucket_sizes = entries.groupBy(_BUCKET_COLUMNS).count()
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("count") > bucket_limit).select(_BUCKET_COLUMNS),
        "crowded",
    )
    regular = (
        side.join(skewed_buckets, _BUCKET_COLUMNS, "left_anti")
        for side in (probes, entries)
    )
    skewed = (
        side.join(skewed_buckets, _BUCKET_COLUMNS, "left_semi")
        for side in (probes, entries)
    )
    pairs = _join_and_verify(*regular, _BUCKET_COLUMNS, distance).union(
        _meet_in_the_middle_join(*skewed, distance)
    )
    return pairs.distinct()
