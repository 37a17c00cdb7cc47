"""DataFrame-to-DataFrame operators of the distribution and harvest jobs."""
