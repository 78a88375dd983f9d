"""DataFrame operators: columns, ordering, duplicates, fingerprints."""
