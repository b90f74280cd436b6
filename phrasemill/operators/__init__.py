"""DataFrame-to-DataFrame building blocks of the keyword jobs."""
