"""Sources and sinks: workbooks, staging files, report CSVs, catalog tables and databases."""
