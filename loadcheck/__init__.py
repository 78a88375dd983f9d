"""Load landed CSV into warehouse tables with Spark, and prove what was stored.

- :mod:`loadcheck.sources` reads landed files and files on storage into declared schemas;
- :mod:`loadcheck.warehouse` holds destinations as catalog tables with required columns;
- :mod:`loadcheck.operators` has the column, ordering, duplicate and fingerprint operators;
- :mod:`loadcheck.plans` runs loads, load queues, write jobs and verifications;
- :mod:`loadcheck.streaming` loads feeds as streams and keeps per-load fingerprints.
"""
