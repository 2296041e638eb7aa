"""Readers and writers: landed tables, the telemetry topic, track folders and sinks."""
