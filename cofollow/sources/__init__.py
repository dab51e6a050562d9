"""Sources and sinks: daily logs, the event topic, the follow graph, list files and the serving store."""
