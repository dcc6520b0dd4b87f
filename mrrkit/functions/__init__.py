"""Column expressions shared by the metrics and the loaders."""
