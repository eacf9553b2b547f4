"""Sources and sinks: tables, topics, landing files, documents and quotes."""
