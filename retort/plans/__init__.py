"""Jobs over the project tables, one function per registered query."""
