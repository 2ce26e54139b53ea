"""Sources and sinks: declared table schemas, text/Avro/JSON/JDBC files, and the cell table store."""
