"""DataFrame operators behind the reports; each takes and returns DataFrames."""
