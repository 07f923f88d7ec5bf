"""Data sources and sinks: table schemas, the table store, CSV files and the collector's database."""
