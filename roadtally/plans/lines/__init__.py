"""Jobs that decode and parse lines, and measure sender data quality and arrival delays."""
