"""Structured Streaming: feed loads and per-load fingerprints."""
