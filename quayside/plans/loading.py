"""Data quality checks that a load must pass before it overwrites the existing tables."""

from collections.abc import Mapping

from pyspark.sql import functions as F

from quayside.quality.previews import cleansing_losses
from quayside.sources.tables import Tables
from quayside.storage.layers import Layer, StagedLoad


class RejectedLinesError(ValueError):
    """Raised when a load in strict mode has rejected lines."""


class CleansingLossError(ValueError):
    """Raised when cleansing would null out more of a column's values than the threshold allows."""


def publish_load(
    loads: Mapping[str, StagedLoad], target: Layer, quarantine: Layer, strict: bool
) -> None:
    """Publish rejected lines to quarantine, then accepted rows to the target layer.

    In ``strict`` mode, any rejected line fails the load after the quarantine is published, leaving
    the target tables unchanged.
    """
    quarantine.publish({name: load.rejected for name, load in loads.items()})
    if strict:
        failed = [name for name in loads if not quarantine.table(name).isEmpty()]
        if failed:
            raise RejectedLinesError(
                f"See {quarantine.namespace} for: {', '.join(failed)}"
            )
    target.publish({name: load.accepted for name, load in loads.items()})


def check_cleansing_losses(bronze: Tables, max_percent: float) -> None:
    """Fail if cleansing turns more than ``max_percent`` of any column's values into nulls.

    Unparseable values do not fail cleansing, so an upstream date format change would otherwise
    silently null out the column.
    """
    non_nulls = F.col("kept_rows") - F.col("raw_nulls")
    failed = cleansing_losses(bronze).filter(
        F.col("lost_values") * 100 > non_nulls * max_percent
    )
    if columns := sorted(
        f"{row.table_name}.{row.column_name}" for row in failed.collect()
    ):
        raise CleansingLossError(
            f"Over {max_percent}% unreadable in: {', '.join(columns)}"
        )
