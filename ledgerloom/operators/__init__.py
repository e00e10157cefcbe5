"""DataFrame -> DataFrame operators: cleaning, joins, rules and aggregates."""
