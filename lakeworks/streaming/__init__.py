"""File-stream loaders: micro-batch upserts and content-deduplicated appends."""
