"""Sources and sinks: captured tables, topics, the event store and databases."""
