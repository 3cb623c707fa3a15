"""Tables updated incrementally from incoming files with Structured Streaming."""
