"""How work is laid out on the cluster: shared scratch space, lookup joins, concurrent steps."""
