"""Structured Streaming jobs: the feed stage, the ingest stage and the live report."""

from tradeflow.streaming.jobs import start_feed_to_topic, start_ingest
from tradeflow.streaming.live_report import latest_figures, start_live_report

__all__ = ["latest_figures", "start_feed_to_topic", "start_ingest", "start_live_report"]
