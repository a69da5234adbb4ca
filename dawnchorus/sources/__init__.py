"""Reading and writing: declared schemas, input folders, releases, scratch space, text files."""
