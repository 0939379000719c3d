"""DataFrame operators: decode and encode, offset planning, merge steps, ordered measures, joins."""
