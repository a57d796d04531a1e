"""Helpers for quoting column names and normalizing headers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, lower, translate

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quote_identifier(name: str) -> str:
    """Quote a name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def normal_name(header: str) -> str:
    """Normalize a header by trimming, lowercasing and replacing spaces with underscores."""
    return header.strip(WHITE_SPACE).lower().replace(" ", "_")


def normal_header(header: Column) -> Column:
    """Normalize a column of header values in the same way as ``normal_name``."""
    return translate(lower(btrim(header, lit(WHITE_SPACE))), " ", "_")
