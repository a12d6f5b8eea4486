"""Structured Streaming ingest of bar deliveries and live crossover alerts."""
