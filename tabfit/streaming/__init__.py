"""Structured Streaming jobs: uploads merged and quarantined as files arrive,
running publisher counts, and score requests answered as they come."""
