"""Member profiles, history, deduplication and removal."""
