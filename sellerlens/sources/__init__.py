"""Table schemas, loading, upload parsing and report sinks."""
