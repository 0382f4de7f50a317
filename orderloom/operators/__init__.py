"""DataFrame -> DataFrame operators: dedup, cleaning, quality, revenue, profiling."""
