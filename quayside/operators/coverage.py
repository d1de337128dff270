"""Greedy maximum coverage."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import count_by
from quayside.operators.joins import anti_join
from quayside.storage.scratch import materialize

# Sixteen candidates produce at most 65,535 distinct bitmasks, regardless of the element count.
MAX_SHORTLIST = 16


@dataclass(frozen=True)
class CoverSelection:
    """A candidate and its marginal gain: the number of additional elements it covers."""

    candidate: str
    gain: int

    def rank(self) -> tuple[int, str]:
        """Return a sort key that orders by descending gain, then by candidate."""
        return -self.gain, self.candidate


def _select_from_shortlist(
    pairs: DataFrame,
    shortlist: list[CoverSelection],
    best_excluded: CoverSelection | None,
) -> Iterator[CoverSelection]:
    """Yield greedy selections from the shortlist until an excluded candidate could rank higher.

    Spark counts elements by the bitmask of shortlisted candidates that cover them, and the driver
    selects from those counts. Marginal gains never increase, so the current gain of
    ``best_excluded`` remains an upper bound for all excluded candidates.
    """
    bits = {entry.candidate: 1 << position for position, entry in enumerate(shortlist)}
    bit_lookup = F.map_from_arrays(F.lit(list(bits)), F.lit(list(bits.values())))
    elements = (
        pairs.filter(F.col("candidate").isin(*bits))
        .groupBy("element")
        .agg(F.bit_or(bit_lookup[F.col("candidate")]).alias("mask"))
    )
    masks, uncovered = (
        column.to_numpy() for column in count_by(elements, "mask").toArrow()
    )
    while uncovered.any():
        candidates = (
            CoverSelection(name, int(uncovered[masks & bit != 0].sum()))
            for name, bit in bits.items()
        )
        best = min(candidates, key=CoverSelection.rank)
        if best_excluded and best_excluded.rank() < best.rank():
            return
        yield best
        uncovered = uncovered * (masks & bits[best.candidate] == 0)


def greedy_cover(
    pairs: DataFrame, limit: int, shortlist_size: int = MAX_SHORTLIST
) -> list[CoverSelection]:
    """Select up to ``limit`` candidates, each covering the most elements not yet covered.

    ``pairs`` has two columns: a string candidate and an element it covers. Ties go to the candidate
    that sorts first. The result matches the standard greedy algorithm exactly, but one pass over
    the top candidates' pairs yields several selections. Gains are recomputed from all remaining
    pairs whenever a candidate outside the shortlist could rank first.
    """
    if not 1 <= shortlist_size <= MAX_SHORTLIST:
        raise ValueError(f"shortlist_size must be between 1 and {MAX_SHORTLIST}")
    pairs = pairs.toDF("candidate", "element").distinct()
    selections: list[CoverSelection] = []
    while len(selections) < limit:
        pairs = materialize(pairs, "uncovered")
        gains = count_by(pairs, "candidate", name="gain").orderBy(
            F.desc("gain"), "candidate"
        )
        shortlist = [CoverSelection(*row) for row in gains.take(shortlist_size + 1)]
        if not shortlist:
            break
        best_excluded = shortlist.pop() if len(shortlist) > shortlist_size else None
        selections += islice(
            _select_from_shortlist(pairs, shortlist, best_excluded),
            limit - len(selections),
        )
        if best_excluded is None:
            break
        covered = pairs.filter(
            F.col("candidate").isin([entry.candidate for entry in selections])
        )
        pairs = anti_join(pairs, covered, "element")
    return selections
