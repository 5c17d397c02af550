"""Sources and sinks: landed feed responses, universe listings, staging files, JDBC."""
