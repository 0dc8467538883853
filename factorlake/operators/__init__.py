"""Relational building blocks: factors, fundamentals, market state, selection, performance, models."""
