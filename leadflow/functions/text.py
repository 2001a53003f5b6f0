"""String expressions that stay inside Spark's generated code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (space, tab, U+00A0, U+3000, ...).
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+\z"


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing Unicode white space, not only ASCII spaces."""
    return F.regexp_replace(col, _EDGE_WHITE_SPACE, "")


def null_or_empty(col: Column) -> Column:
    """True when the value is NULL or the empty string."""
    return F.coalesce(col, F.lit("")) == F.lit("")


def _form_decode(col: Column) -> Column:
    """Percent-decode a query-string component, reading '+' as a space.

    An invalid escape leaves the component as sent.
    """
    return F.coalesce(F.try_url_decode(col), col)


def query_param_value(query: Column, name: str) -> Column:
    """Value of a URL query parameter, matched by name in any letter case.

    The query splits on '&' into pairs and each pair splits at its first '='.
    A pair without '=' has no name. Names and values are percent-decoded.
    When the name occurs several times the values are joined with ','; when it
    is absent the result is the empty string.
    """
    wanted = F.lit(name.lower())
    pairs = F.split(F.coalesce(query, F.lit("")), "&", -1)
    named = F.filter(
        pairs,
        lambda p: (F.instr(p, "=") > 0)
        & (F.lower(_form_decode(F.substring_index(p, "=", 1))) == wanted),
    )
    values = F.transform(
        named, lambda p: _form_decode(F.substr(p, F.instr(p, "=") + 1))
    )
    return F.array_join(values, ",")


def truncate_chars(col: Column, n: int) -> Column:
    """The first n characters (code points) of a string."""
    return F.substring(col, 1, n)
