"""Structured Streaming jobs: exact event-time totals (``event_time``) and the
started streams for totals, log ingestion, topic landing and arrival-clock
totals (``jobs``)."""
