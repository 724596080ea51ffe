"""Structured Streaming sinks, triggers and query control."""
