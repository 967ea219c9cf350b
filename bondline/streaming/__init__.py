"""Structured Streaming jobs: readings arrive as files in entry order and results are
kept up to date in append-only, batch-versioned tables that survive restarts."""
