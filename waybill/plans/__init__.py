"""The delivery ETL: raw lines to a curated snapshot and a date-partitioned processed table."""
