"""Spark SQL statements that run over DataFrames and can also be stored as catalog views."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from string import Template

from pyspark.sql import DataFrame

Value = str | date | int | float | Decimal | None


def quote_identifier(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Format a value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape braces too, so they are not read as Spark ${...} variables or table placeholders.
        return (
            "'"
            + re.sub(r"['\\{}]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


@dataclass(frozen=True)
class Statement:
    """A query template with ``$name`` placeholders for values and ``{name}`` for tables."""

    text: str

    def bind(self, **values: Value) -> "Statement":
        """Inline the values as literals, because a view stores only SQL text, not parameters."""
        literals = {name: literal(value) for name, value in values.items()}
        return Statement(Template(self.text).substitute(literals))

    def over(self, **tables: DataFrame) -> DataFrame:
        """Run the query against the given DataFrames."""
        spark = next(iter(tables.values())).sparkSession
        return spark.sql(self.text, **tables)

    def over_catalog(self, table_names: Mapping[str, str]) -> str:
        """Render the SQL text with the given catalog table names."""
        return self.text.format(**table_names)
