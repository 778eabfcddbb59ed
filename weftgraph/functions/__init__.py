"""Column expressions shared by the readers, reports and writers."""

from weftgraph.functions.parsing import strict_long, trim_chars
from weftgraph.functions.formatting import decimal_text, path_text

__all__ = ["strict_long", "trim_chars", "decimal_text", "path_text"]
