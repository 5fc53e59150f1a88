"""Sources and sinks: table reads, landing-file parsing, feed formats and the raw warehouse."""
