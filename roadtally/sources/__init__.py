"""Data sources: stored tables, streaming replays of those tables, and live Kafka topics."""
