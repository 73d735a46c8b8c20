"""Sources and sinks: landed topics, file folders, databases and Avro payloads."""
