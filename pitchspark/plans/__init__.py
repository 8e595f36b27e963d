"""Jobs that wire sources, operators and sinks into whole reports."""
