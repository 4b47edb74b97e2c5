"""DataFrame-to-DataFrame building blocks: the quality filter, zone joins and result orderings."""
