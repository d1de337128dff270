"""Matching and normalization of labels and other text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fullmatch(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, a trailing newline is not ignored."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase the text. Tabs and non-breaking spaces are preserved."""
    return F.upper(F.trim(text))


def is_label(text: Column | str, *labels: str) -> Column:
    """Return whether the text equals any of the labels, ignoring case but not whitespace."""
    return F.lower(text).isin([label.lower() for label in labels])


def is_padded(text: Column | str) -> Column:
    """Return whether the text starts or ends with a space."""
    space = F.lit(" ")
    return F.startswith(text, space) | F.endswith(text, space)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def label_by_prefix(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label for the first matching prefix, or null if none matches.

    The result is an open ``when`` chain, so callers can add branches or an ``otherwise``.
    """
    branches = [
        (F.startswith(text, F.lit(prefix)), label) for prefix, label in labels.items()
    ]
    case_expr = F.when(*branches[0])
    for branch in branches[1:]:
        case_expr = case_expr.when(*branch)
    return case_expr
