"""Jobs that write tables: raw, clean, quarantine and enriched trips, the load, refresh and demand store."""
