"""Text expressions for articles and keys."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
)

from tapehouse.functions.columns import ColumnOrName

NULL_TOKEN = "<null>"
DEFAULT_OUTLET = "news"


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def article_text() -> Column:
    """Concatenate ``title`` and ``description`` with a space, skipping null or empty values."""
    return concat_ws(" ", null_if_empty("title"), null_if_empty("description"))


def outlet() -> Column:
    """Return the article's ``source``, or ``DEFAULT_OUTLET`` if it is null or empty."""
    return coalesce(null_if_empty("source"), lit(DEFAULT_OUTLET))


def words(text: ColumnOrName, pattern: str = "[a-z']+") -> Column:
    """Tokenize the lowercased text into all matches of ``pattern``, in order."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def extract_tickers() -> Column:
    """Extract the distinct tickers from an article's cashtags, such as ``$ABCD``."""
    return array_distinct(regexp_extract_all(article_text(), lit(r"\$([A-Z]+)"), 1))


def whole_term_pattern(terms: Iterable[str]) -> str:
    """Build a regex matching any term with no adjacent letter or digit, ignoring ASCII case."""
    alternatives = "|".join(re.escape(term) for term in terms)
    return rf"(?i)(?<![\p{{L}}\p{{Nd}}])(?:{alternatives})(?![\p{{L}}\p{{Nd}}])"


def to_sql_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(*parts: str) -> str:
    """Build a quoted Spark SQL identifier from one or more parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def surrogate_key_sql(columns: Iterable[str], null_token: str = NULL_TOKEN) -> str:
    """Build SQL for the MD5 of the hyphen-joined columns. Null and empty values hash differently."""
    parts = [
        f"coalesce(CAST({name} AS STRING), {to_sql_literal(null_token)})"
        for name in columns
    ]
    return f"md5(concat_ws('-', {', '.join(parts)}))"
