"""DataFrame operators: liveness, lookups, nesting, linking and keyed maintenance."""
