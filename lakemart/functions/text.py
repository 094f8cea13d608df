"""Text cleaning and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, as a string and as a regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"

_WORD_BREAK = "| "
# Latin letters, including accented ones, except dotted capital I (its lowercase is two characters).
_UPPERCASE_OR_DIGIT = r"[A-Z0-9À-ÖØ-Þ[\p{Lu}&&[Ā-įĲ-ž]]]"
_LOWERCASE_OR_DIGIT = r"[a-z0-9ß-öø-ÿ[\p{Ll}&&[Ā-ž]]]"
_PLAIN_TITLE = (
    rf"\A(?:{_UPPERCASE_OR_DIGIT}{_LOWERCASE_OR_DIGIT}*+(?:[ &',./’-]++|\z))*+\z"
)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise each run of letters and digits: "o'neil-SMITH" becomes "O'Neil-Smith".

    `initcap` starts a word only after a space, so a break ending in a space is put behind all
    punctuation and taken out again. The break's own mark is punctuation too, which keeps this
    reversible for any text. Most values arrive in order, and checking that first is far cheaper.
    """
    delimited = F.regexp_replace(text, r"[^\p{L}\p{Nd} ]", f"$0{_WORD_BREAK}")
    capitalised = F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))
    # `initcap` maps these four digraphs to their titlecase forms; convert them to uppercase.
    capitalised = F.translate(capitalised, "ǅǈǋǲ", "ǄǇǊǱ")
    return F.when(text.rlike(_PLAIN_TITLE), text).otherwise(capitalised)


def phone_number(text: Column | str) -> Column:
    """Keep only ASCII digits and plus signs; return null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9+]+", ""))


def row_hash(*columns: Column | str) -> Column:
    """Return the MD5 of the columns concatenated without a separator, treating null as empty."""
    return F.md5(F.concat_ws("", *columns))
