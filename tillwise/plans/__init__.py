"""Named jobs: each takes (spark, tables_dir), reads the chain's tables from that folder
and returns its result as a DataFrame. Jobs that publish tables or models also take
output paths; see each module."""
