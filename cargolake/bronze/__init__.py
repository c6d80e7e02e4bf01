"""Bronze layer: unmodified source data, with ingestion time and lineage on each row."""
