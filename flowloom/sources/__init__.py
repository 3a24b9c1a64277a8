"""Sources and sinks: tables, spool files, packet captures, rules and idempotent writes."""
