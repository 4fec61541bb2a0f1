"""Column-level building blocks (JVM expressions) and the small Python helpers
used where a document has an open, recursive shape."""
