"""DataFrame-to-DataFrame operators: cleansing, dimensions, tags, rollups, store."""
