"""Reading landed tables and delimited files, writing load files."""
