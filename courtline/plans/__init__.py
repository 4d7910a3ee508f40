"""Composed jobs: silver and gold layers, profiling, quality checks and game analytics."""
