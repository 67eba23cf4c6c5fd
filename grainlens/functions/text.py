"""String expressions.

Spark's ``trim`` only strips spaces and ``initcap`` only splits on spaces, so
whitespace trimming and title casing are written with regular expressions to
behave like the usual scripting-language string methods.
"""

from pyspark.sql import Column, functions as F

# Whitespace characters stripped by ``trim_ws``: ASCII whitespace and the
# Unicode space separators (no-break, figure, narrow no-break, ideographic, ...).
WHITESPACE = " \t\n\r\x0b\x0c\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\u0085"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing whitespace of every kind (tabs, no-break spaces).

    ``btrim`` with an explicit character set runs natively, unlike a regex.
    """
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)


def fold_key(c: Column) -> Column:
    """Lower-cased, trimmed form used to compare names ignoring case and padding."""
    return F.lower(trim_ws(c))


def title_runs(c: Column) -> Column:
    """Title-case every run of letters: first letter upper, the rest lower.

    Non-letter characters (digits, punctuation, combining accents) split runs,
    so ``y.s.r. kadapa(rural)`` becomes ``Y.S.R. Kadapa(Rural)``.
    """
    simple = c.rlike(r"^[A-Za-z ]*$")
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    # Plain ASCII words: the native initcap gives the same result, much faster.
    return F.when(simple, F.initcap(c)).when(c.isNotNull(), F.array_join(cased, ""))


def scrub_label(c: Column) -> Column:
    """Delete non-printable characters (controls, tabs, no-break and other non-ASCII spaces),
    collapse runs of spaces, trim; blank results become null.
    """
    no_np = F.regexp_replace(c, r"[\p{Cc}\p{Cf}\p{Co}\p{Cn}\p{Zl}\p{Zp}]|[\p{Zs}&&[^ ]]", "")
    collapsed = F.regexp_replace(no_np, r" {2,}", " ")
    t = F.btrim(collapsed, F.lit(" "))
    return F.when(F.length(t) > 0, t)
