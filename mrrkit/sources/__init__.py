"""Reading the three tables, loading raw deliveries, and writing results."""
