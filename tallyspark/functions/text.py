"""Text normalisation and identifier expressions.

Each rule exists as a SQL expression builder (``*_sql``, taking and returning
Spark SQL text) and as a ``Column``. Building a whole projection as SQL text and
handing it to ``selectExpr`` costs one call into the JVM instead of one per
function, which matters for the gates' wide projections; the expressions run
JVM-side either way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical version-4 UUID: lower-case hex, dashed 8-4-4-4-12, version digit 4, variant 8, 9, a or b.
UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
# Any UUID version, as the warehouse checks accept it: 32 hex digits, optional braces and dashes.
UUID_ANY_PATTERN = r"^\{?[0-9a-fA-F]{8}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{12}\}?$"

# Every character with Unicode's White_Space property.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def lit_sql(text: str) -> str:
    """A raw SQL string literal (no escape processing) of ``text``."""
    if "'" in text:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"r'{text}'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seldom_sql(x: str, rule: Callable[[str], str]) -> str:
    """``rule`` applied to ``x`` outside generated code, for a long expression that few values reach.

    Inlined, it would make the method around it too large for the JVM to compile, which slows every row.
    """
    return f"transform(array({x}), seldom -> {rule('seldom')})[0]"


def trim_ws_sql(x: str) -> str:
    """Strip leading and trailing white space of any kind (tabs, newlines, Unicode spaces)."""
    return f"trim(BOTH {lit_sql(WHITE_SPACE)} FROM {x})"


def blank_to_null_sql(x: str) -> str:
    """NULL for text that is empty or only white space; other text unchanged."""
    return f"CASE WHEN {trim_ws_sql(x)} != '' THEN {x} END"


def clean_text_sql(x: str) -> str:
    """Trimmed text, NULL when nothing is left."""
    return f"nullif({trim_ws_sql(x)}, '')"


def title_case_sql(x: str) -> str:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``o'neil mary-jane`` becomes ``O'Neil Mary-Jane``; ``initcap`` would give ``O'neil Mary-jane``.
    """
    runs = f"regexp_extract_all({x}, {lit_sql(r'(\p{L}+|[^\p{L}]+)')}, 1)"
    fix = (f"r -> CASE WHEN r RLIKE {lit_sql(r'^\p{L}')} "
           f"THEN concat(upper(substring(r, 1, 1)), lower(substring(r, 2))) ELSE r END")
    done = lit_sql(r"^\p{Lu}\p{Ll}*\z")
    return f"CASE WHEN {x} RLIKE {done} THEN {x} WHEN {x} IS NOT NULL THEN array_join(transform({runs}, {fix}), '') END"


def canonical_uuid_sql(x: str) -> str:
    """Canonical lower-case dashed v4 UUID of a raw id text, else NULL.

    Trims white space and lower-cases; removes one pair of surrounding braces or a
    leading ``urn:uuid:``; inserts dashes when exactly 32 hex digits remain. Each
    step nests the previous one once, so every regular expression runs once per value,
    and an id that is canonical already passes after the first.
    """
    def found(x: str) -> str:
        t = f"lower({trim_ws_sql(x)})"
        unwrapped = f"regexp_replace({t}, {lit_sql(r'^\{(.*)\}$|^urn:uuid:(.*)$')}, '$1$2')"
        dashed = (f"regexp_replace({unwrapped}, '^([0-9a-f]{{8}})([0-9a-f]{{4}})([0-9a-f]{{4}})([0-9a-f]{{4}})"
                  f"([0-9a-f]{{12}})$', '$1-$2-$3-$4-$5')")
        return f"nullif(regexp_extract({dashed}, {lit_sql('(' + UUID_V4_PATTERN + ')')}, 1), '')"

    return f"CASE WHEN {x} RLIKE {lit_sql(UUID_V4_PATTERN[:-1] + r'\z')} THEN {x} ELSE {seldom_sql(x, found)} END"


def md5_pipe_sql(*xs: str) -> str:
    """Lower-case hex MD5 of the fields joined by ``|``, NULL fields as empty text."""
    return "md5(concat_ws('|', " + ", ".join(f"coalesce(CAST({x} AS STRING), '')" for x in xs) + "))"


def trim_ws(c: str) -> Column:
    return F.expr(trim_ws_sql(c))


def blank_to_null(c: str) -> Column:
    return F.expr(blank_to_null_sql(c))


def clean_text(c: str) -> Column:
    return F.expr(clean_text_sql(c))


def title_case(c: str) -> Column:
    return F.expr(title_case_sql(c))


def canonical_uuid(c: str) -> Column:
    return F.expr(canonical_uuid_sql(c))


def md5_pipe(*cols: str) -> Column:
    return F.expr(md5_pipe_sql(*cols))


def hash_columns_sql(columns: list[str]) -> str:
    """MD5 over the chosen columns in name order, a NULL value written as ``None``."""
    return "md5(concat_ws('|', " + ", ".join(
        f"coalesce(CAST({c} AS STRING), 'None')" for c in sorted(columns)) + "))"


def hash_columns(columns: list[str]) -> Column:
    return F.expr(hash_columns_sql(columns))
