"""DataFrame -> DataFrame steps: dedup, joins, aggregates, ranking, constraints, lineage."""
