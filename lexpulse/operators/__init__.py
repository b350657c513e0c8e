"""DataFrame operators: cleaning, enrichment, windows, marts, intervals, checks, profiles."""
