"""Column-level functions: cleaning, parsing, display formats and key folding."""
