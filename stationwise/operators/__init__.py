"""Table operators: filters, aggregates, extremes, joins, de-duplication and sampling."""
