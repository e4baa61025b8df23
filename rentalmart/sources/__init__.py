"""Source tables: declared schemas, readers, loading checks and mirroring."""
