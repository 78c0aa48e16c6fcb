"""Sources: project tables, logged API payloads, staged CSV files and fetch transports."""
