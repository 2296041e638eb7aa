"""foilwatch: Spark jobs for sailing telemetry.

Decodes landed telemetry, rolls it up into per-second navigation and race
summaries (batch or Structured Streaming), serves dashboard views over the
rollups, profiles recorded track files and turns pipeline metric samples into
rates and health signals.  Everything is expressed with DataFrame operators so
that Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
