"""Quoting for identifiers and string literals in Spark SQL statements."""


def identifier(name: str) -> str:
    """Escape and quote `name` as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
