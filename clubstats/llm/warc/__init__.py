"""Web archives: WARC files with revisit records, and a two-level index for reading captures by URL."""
