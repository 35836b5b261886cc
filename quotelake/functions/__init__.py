"""Column expressions that use Spark built-in functions and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark built-in functions accept."""
    return col(column) if isinstance(column, str) else column
