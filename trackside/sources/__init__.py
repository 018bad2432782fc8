"""Data I/O: declared schemas, files, databases, payloads and versioned outputs."""
