"""Sources and sinks: declared-schema table readers and stage-folder writers."""
