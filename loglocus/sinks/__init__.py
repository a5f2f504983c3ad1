"""Writers for published files and for tables persisted between job runs."""
