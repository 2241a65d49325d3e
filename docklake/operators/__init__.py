"""Domain-agnostic, skew-tolerant DataFrame operators that Spark does not provide."""
