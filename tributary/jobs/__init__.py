"""Named jobs: each takes (spark, tables_dir), reads the input tables of that folder and
returns the job's result as a DataFrame. Nothing is collected; the caller acts on it."""
