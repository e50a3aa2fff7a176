"""DataFrame-to-DataFrame operators; each takes and returns DataFrames and names no paths."""
