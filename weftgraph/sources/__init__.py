"""Readers for raw text files and tables, and writers for text results."""

from weftgraph.sources.text import (
    read_edge_list,
    read_edges,
    read_lines,
    read_vertices,
    parse_vertex_lines,
    parse_author_lines,
    parse_edge_lines,
    parse_follower_lines,
    parse_user_lines,
    write_lines,
)
from weftgraph.sources.tables import read_table

__all__ = [
    "read_edge_list",
    "read_edges",
    "read_lines",
    "read_vertices",
    "parse_vertex_lines",
    "read_table",
    "parse_author_lines",
    "parse_edge_lines",
    "parse_follower_lines",
    "parse_user_lines",
    "write_lines",
]
