"""Structured Streaming jobs: storage notices, review deliveries and calendar upserts."""
