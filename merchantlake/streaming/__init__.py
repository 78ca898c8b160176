"""The event-log pipeline on Structured Streaming."""
