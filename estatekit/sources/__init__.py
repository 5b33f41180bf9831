"""Sources and sinks: table snapshots, CSV files, atomic publishing, JDBC."""
