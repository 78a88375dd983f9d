"""Sources: CSV from landed lines or files, feed dialects, declared schemas."""
