"""DataFrame operators: cleaning, profiling, ranking, terms, topics, labels, models and exploration."""
