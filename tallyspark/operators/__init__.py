"""Relational building blocks: versioned upserts, keyed dedupe, bounded broadcasts, pivots and batching."""
