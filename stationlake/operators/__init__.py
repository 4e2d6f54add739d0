"""DataFrame-to-DataFrame operators: loading, cleaning, joins, profiles, checks, analytics."""
