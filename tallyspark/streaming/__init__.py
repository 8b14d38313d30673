"""The report feed read as a stream (Structured Streaming)."""
