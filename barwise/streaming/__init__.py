"""Structured Streaming jobs that keep bars, signals and alerts current as deliveries arrive."""
