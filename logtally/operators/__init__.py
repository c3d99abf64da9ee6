"""DataFrame transforms: parsing, time buckets, de-duplication, stack traces, joins."""
