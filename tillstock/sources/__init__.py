"""Sources and sinks: staging reads with declared schemas, conformed tables,
snapshots and named views."""
