"""Extraction of regex match spans using only DataFrame functions.

A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``score``. Each row
is processed independently, in time roughly linear in the text length and the number of matches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.corpus import bind

# Number of context characters on each side of a match.
CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of span: ``pattern`` finds candidates and ``score`` validates them.

    ``score`` takes the matched text and its context, and returns null to reject the match.
    ``needs`` is an optional, cheaper prefilter pattern that must occur in every match and lets most
    texts skip the full search. Neither pattern may match the empty string.
    """

    kind: str
    pattern: str
    score: Callable[[Column, Column], Column]
    needs: str | None = None


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return bind(values, scan)


def _apply_recognizer(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return spans for the leftmost, non-overlapping matches that the recognizer accepts."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            width = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ", F.right(gaps[i], width), F.left(gaps[i + 1], width)
            )
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                recognizer.score(matches[i], context).cast("double").alias("score"),
            )

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        spans = F.transform(prefix_scan(strides, lambda a, b: a + b), to_span)
        return F.filter(spans, lambda span: span["score"].isNotNull())

    def build_spans_if_matched(matches: Column) -> Column:
        split_text = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            bind(split_text, lambda gaps: build_spans(matches, gaps)),
        )

    accepted_spans = bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )
    return (
        F.when(text.rlike(recognizer.needs), accepted_spans)
        if recognizer.needs
        else accepted_spans
    )


def find_spans(
    text: Column, base: Sequence[Recognizer], extra: Sequence[Recognizer]
) -> Column:
    """Return the spans from all recognizers, sorted by start offset and then recognizer order.

    Base spans are always kept, even if they overlap. Extra spans within an earlier one are dropped.
    """
    recognizers = [*base, *extra]
    spans_by_kind = [
        _apply_recognizer(text, recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    ]

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(running_max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                previous_max_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
                return (span["rank"] < len(base)) | (span["end"] > previous_max_end)

            return F.filter(spans, should_keep)

        return bind(prefix_scan(spans["end"], F.greatest), filter_spans)

    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_kind))))
    return F.transform(
        bind(sorted_spans, drop_nested_spans),
        lambda span: F.struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
        ),
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    labels = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.concat_ws(",", labels)
