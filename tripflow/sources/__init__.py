"""Source file ingestion and warehouse table management."""
