"""Standing loads and incremental refreshes built on Structured Streaming ``foreachBatch``."""
