"""Text rules: the claims-account match, lower-casing and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The claims account: "despesas com eventos / sinistros", with any white space
# between the words and optional white space around the slash.
CLAIMS_PATTERN = r"despesas\s+com\s+eventos\s*/\s*sinistros"

# Case-insensitive, and \s matches Unicode white space such as the no-break space.
_UNICODE_CASELESS = "(?iU)"


def matches_claims(c: Column, pattern: str = CLAIMS_PATTERN) -> Column:
    """True where the text contains the claims-account pattern; NULL is false."""
    return F.coalesce(c.rlike(_UNICODE_CASELESS + pattern), F.lit(False))


def lower_text(c: Column) -> Column:
    """Unicode lower case, NULL kept."""
    return F.lower(c)


def single_spaced(c: Column) -> Column:
    """Text without outer white space and with one space for each inner run; NULL when nothing is left."""
    spaced = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def proper_prefixes(c: Column) -> Column:
    """Every shorter prefix of a text, shortest first; NULL for texts of at most one character."""
    lengths = F.when(F.length(c) > 1, F.sequence(F.lit(1), F.length(c) - 1))
    return F.transform(lengths, lambda n: F.substring(c, F.lit(1), n))


def normalize_name(c: Column) -> Column:
    """Header name rule: drop surrounding quotes, trim, lower-case, delete ``_``.

    Inner spaces and accents stay, so `` VL_Saldo_Final `` becomes ``vlsaldofinal``.
    """
    s = F.trim(c)
    s = F.regexp_replace(s, r'^"(.*)"$', "$1")
    s = F.trim(s)
    return F.regexp_replace(F.lower(s), "_", "")


def normalize_name_py(name: str) -> str:
    """The same header rule for names known on the driver (file headers)."""
    s = name.strip(" ")
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1]
    return s.strip(" ").lower().replace("_", "")
