"""Structured Streaming jobs: topic decoding, windowed traffic aggregates,
continuously refreshed reports and the newest-row relay."""
