"""Generic DataFrame operators: dense ids, keep-first dedup, ordered lag,
labelled unpivot and pivot, integrity checks and connected components."""
