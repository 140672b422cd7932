"""Plans: the model graph, refresh and ingestion jobs, and runnable queries."""
