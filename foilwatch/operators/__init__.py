"""DataFrame-to-DataFrame operators: filters, rollups, ordered operators,
profiling, metrics, time-series points, match analytics and replays."""
