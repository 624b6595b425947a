"""Reading and writing: declared-schema line tables, text files with line
positions, vector files, the model table, keyed batch stores and checkpoint-backed
materialisation."""
