"""DataFrame operators: counting, windows, ranking, expiry and sketches."""
