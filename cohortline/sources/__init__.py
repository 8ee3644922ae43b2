"""Reading source tables and extract files; writing tables, files and states."""
