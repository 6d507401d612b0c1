"""DataFrame-to-DataFrame operators: cleaning, keys, change detection,
type 2 merge, quality checks, tracking, reports and profiles."""
