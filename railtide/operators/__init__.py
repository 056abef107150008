"""DataFrame-to-DataFrame building blocks from which the jobs are composed."""
