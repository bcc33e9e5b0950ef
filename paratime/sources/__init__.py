"""Sources and sinks: stacked tables, export-file trees, questionnaires, stored results."""
