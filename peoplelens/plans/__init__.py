"""Jobs that read the extracts, chain operators and publish results."""
