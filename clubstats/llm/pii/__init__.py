"""PII detection and redaction using fixed patterns, plus a semi-Markov CRF for cases the patterns miss."""
