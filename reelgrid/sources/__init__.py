"""Sources and sinks: catalogue tables, CSV members of zip archives, the lake and the warehouse."""
