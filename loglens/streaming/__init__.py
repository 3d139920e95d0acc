"""Structured Streaming: lateness, emission modes, streaming state and jobs."""
