"""Structured Streaming: streaming sources, resumable queries, and a keyed table with upserts."""
