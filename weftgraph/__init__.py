"""weftgraph: graph analytics on Spark DataFrames.

Load vertex and edge tables from raw text lines or any Spark table, build a
property graph, and run PageRank, weighted shortest paths with routes, hop
distances to landmarks, reachability and user-defined message passing as
Spark jobs. Results stay DataFrames until they are written.
"""

from weftgraph.operators.graph import Graph

__all__ = ["Graph"]
