"""Jobs over a source folder: landing, increment, enrichment, history, writes, streams."""
