"""Structured Streaming jobs: continuous upload ingestion, scoring as events are
collected, alerts, and event-time monitors (hourly activity, failed-login bursts,
new foreign locations). Every job keeps its state in a checkpoint folder and writes
through an exactly-once sink, so a stop and restart neither loses nor repeats rows."""
