"""DataFrame-to-DataFrame operators: joins, change logs, merges, masks, profiles."""
