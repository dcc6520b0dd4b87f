"""Jobs: read a data folder, run operators, write or return results."""
