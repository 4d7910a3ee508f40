"""Relational operators: per-key picks, ranking, quality, publishing, upserts, histories."""
