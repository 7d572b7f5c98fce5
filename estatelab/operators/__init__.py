"""DataFrame-in, DataFrame-out operators: profiling, preparation, text, splits, models."""
