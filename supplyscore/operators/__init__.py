"""DataFrame-to-DataFrame building blocks: joins, scoring, ordering, validation,
incremental state and the portfolio, analytics and view operators."""
