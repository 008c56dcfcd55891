"""Bronze to silver: typed, cleansed tables with one row per key."""
