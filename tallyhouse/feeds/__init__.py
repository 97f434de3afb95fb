"""Incremental loading of the partner, stock and recruiting feeds in a single run."""
