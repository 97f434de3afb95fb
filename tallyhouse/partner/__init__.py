"""Sales reported by a partner's retail chain as batches of receipt lines."""
