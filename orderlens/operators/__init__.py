"""DataFrame -> DataFrame operators: cleaning, joins, aggregates, lookups and checks."""
