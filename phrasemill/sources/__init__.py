"""Table readers, declared schemas, the listing CSV, the stop-word file and work folders."""
