"""Writers for report folders, partitioned tables and delimited exports."""
