"""Load plans: jobs that ingest archives into the trip table and maintain it."""
