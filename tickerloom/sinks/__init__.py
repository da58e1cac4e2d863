"""Job output tables with crash-safe, idempotent writes."""
