"""Incremental refresh with Structured Streaming."""

from spark_insights.streaming.payment_mart import (
    refresh_days_on_arrival,
    refresh_days_until_caught_up,
    refresh_on_arrival,
    refresh_until_caught_up,
)

__all__ = ["refresh_days_on_arrival", "refresh_days_until_caught_up", "refresh_on_arrival", "refresh_until_caught_up"]
