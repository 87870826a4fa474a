"""Table sources and sinks: declared-schema readers, request and capture parsing."""
