"""Jobs and named queries: batch stages, the end-to-end refresh and the query catalogue."""
