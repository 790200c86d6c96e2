"""Sources and sinks: tables, the topic, the JSON archive, logs and the database."""
