"""Source tables: fixed schemas, readers, job output folders."""
