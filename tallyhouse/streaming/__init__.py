"""Tables updated incrementally with Structured Streaming as new files arrive."""
