"""DataFrame -> DataFrame operators: reports, joins, audits, model steps."""
