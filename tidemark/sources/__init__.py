"""Table readers and writers, document parsers and append-only logs."""
