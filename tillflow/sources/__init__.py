"""Raw change-log readers, declared schemas and the table store."""
