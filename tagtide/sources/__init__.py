"""Data sources and sinks: schemas, input tables, stored outputs, the report and message topics."""
