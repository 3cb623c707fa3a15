"""Plan execution helpers: shared scratch storage, checkpointing, concurrent actions and SQL definitions."""
