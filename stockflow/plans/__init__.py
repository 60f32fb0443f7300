"""Jobs that read a folder of store tables and return a result DataFrame."""
