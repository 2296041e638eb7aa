"""Structured Streaming jobs: continuous rollups, landing, passthrough and
the points store."""
