"""Plans: multi-step jobs that write tables (loads, merges, refreshes, exports, runs)."""
