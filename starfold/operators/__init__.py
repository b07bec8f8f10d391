"""DataFrame operators: cleaners, joins, ranks, sequences, graph components and integrity checks."""
