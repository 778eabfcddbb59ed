"""Graph operators on DataFrames: construction, degrees, PageRank, paths,
reachability, message passing, change logs, data quality and text counts."""
