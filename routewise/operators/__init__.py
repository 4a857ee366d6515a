"""DataFrame operators: cleaning, file-order sequences, aggregates, models, routing."""
