"""End-to-end jobs that publish the master, the reporting table and the report packs."""
