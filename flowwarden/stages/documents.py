"""Helpers for the JSON reports that the stages write."""

from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import Any

from pyspark.sql import DataFrame

from flowwarden.policy import REPORT_DECIMALS


def records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows to the driver as dicts. Use only for summaries whose size doesn't grow with the data."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def format_utc(timestamp: datetime) -> str:
    """Format a naive or timezone-aware UTC timestamp as an ISO-8601 string that sorts chronologically."""
    return timestamp.replace(tzinfo=UTC).isoformat(timespec="microseconds")


def round_floats(value: Any, decimals: int = REPORT_DECIMALS) -> Any:
    """Recursively round all floats in `value` half up, matching Spark's `round`."""
    if isinstance(value, dict):
        return {key: round_floats(item, decimals) for key, item in value.items()}
    if isinstance(value, list):
        return [round_floats(item, decimals) for item in value]
    if isinstance(value, float):
        return float(
            Decimal(repr(value)).quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)
        )
    return value
