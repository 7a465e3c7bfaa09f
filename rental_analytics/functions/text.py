"""Text helpers built from Spark SQL functions (all JVM-side, codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator of the concatenating aggregate.
LIST_SEPARATOR = ", "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_concat(col, separator: str = LIST_SEPARATOR, distinct: bool = False) -> Column:
    """Aggregate: non-NULL values ascending by bytes, joined by ``separator``;
    NULL when every value is NULL.  An empty string is kept as an element."""
    name = col if isinstance(col, str) else None
    if name is None:
        raise TypeError("group_concat takes a column name")
    quoted = f"`{name}`"
    sep = separator.replace("'", "''")
    keyword = "DISTINCT " if distinct else ""
    return F.expr(f"listagg({keyword}{quoted}, '{sep}') WITHIN GROUP (ORDER BY {quoted})")


def capitalised(col) -> Column:
    """First character upper-cased, the rest lower-cased (Unicode rules)."""
    c = _col(col)
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), F.lower(c.substr(F.lit(2), F.length(c))))


def person_name(first, last, proper_case: bool = False) -> Column:
    """``first last``, or with ``proper_case`` each part capitalised and no
    space between them (NULL if either part is NULL)."""
    if proper_case:
        return F.concat(capitalised(first), capitalised(last))
    return F.concat(_col(first), F.lit(" "), _col(last))


#: Characters that make an array element need double quotes in the text
#: form of an array: blanks, comma, double quote, backslash and braces.
_ARRAY_QUOTE_PATTERN = r'[\s,"\\{}]'


def array_text(col) -> Column:
    """An array as ``{e1,e2,...}`` text: ``{}`` when empty, NULL when NULL.

    An element is written bare unless it is empty, equals NULL in any case,
    or holds a blank, comma, quote, backslash or brace; then it is double
    quoted with quote and backslash escaped by a backslash.  A NULL element
    is written as NULL."""
    arr = _col(col)

    def element(x: Column) -> Column:
        needs_quotes = (x == F.lit("")) | (F.upper(x) == F.lit("NULL")) | x.rlike(_ARRAY_QUOTE_PATTERN)
        escaped = F.regexp_replace(x, r'(["\\])', r"\\$1")
        return (
            F.when(x.isNull(), F.lit("NULL"))
            .when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"')))
            .otherwise(x)
        )

    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("{"), F.array_join(F.transform(arr, element), ","), F.lit("}"))
    )


def parse_array_text(col) -> Column:
    """Inverse of ``array_text``: ``{a,"b c",NULL}`` to an array of strings."""
    c = _col(col)
    inner = F.regexp_extract(c, r"(?s)^\{(.*)\}$", 1)
    tokens = F.regexp_extract_all(inner, F.lit(r'(?s)"(?:[^"\\]|\\.)*"|[^,]+'), 0)

    def element(tok: Column) -> Column:
        quoted = F.regexp_replace(F.substring(tok, 2, 1 << 30), r'"$', "")
        unescaped = F.regexp_replace(quoted, r"(?s)\\(.)", "$1")
        return (
            F.when(tok.startswith('"'), unescaped)
            .when(F.upper(tok) == F.lit("NULL"), F.lit(None).cast("string"))
            .otherwise(tok)
        )

    return F.when(c.isNull(), F.lit(None).cast("array<string>")).otherwise(F.transform(tokens, element))
