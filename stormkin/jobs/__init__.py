"""Jobs that read from and write to folders. They never overwrite or delete existing data."""
