"""Structured Streaming forms of the 15-minute monitoring: bucket metrics kept up to date as the logs
arrive, buckets emitted once closed, and alerts checked on each newly closed bucket."""
