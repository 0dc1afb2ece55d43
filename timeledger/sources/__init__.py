"""Sources and sinks: Parquet tables, CSV timesheets, calendar exports, schema upgrades, exports."""
