"""DataFrame-to-DataFrame operators: cleaning, shaping, splits, aggregates, models, metrics."""
