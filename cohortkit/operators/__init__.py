"""DataFrame -> DataFrame operators, per business area and shared (top-k, as-of, sampling, rules)."""
