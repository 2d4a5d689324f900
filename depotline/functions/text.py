"""Text cleaning as Spark column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, as a regex character-class body. Java and RE2 both accept it.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same characters as plain text.
WHITESPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Characters after which title-casing starts a new word, besides white space.
TITLE_CASE_PUNCTUATION = r"\-./_,():;"

# Display fixes applied, in this order, to carrier service labels after title-casing.
CARRIER_LABEL_FIXES = (("Ups", "UPS"), ("Fedex", "FedEx"), ("Usa", "USA"), ("dhl", "DHL"))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, Unicode spaces)."""
    # Looks at both ends only; a pattern would be tried at every character of a long text.
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case each letter at the start or after white space or - . / _ , ( ) : ;

    A letter after an apostrophe stays lower case (``o'brannock`` gives ``O'brannock``).
    Spark's ``initcap`` starts words only after a space, so one space is inserted
    after every other delimiter, ``initcap`` runs, and exactly one space after
    every such delimiter is removed again, which restores the original spacing.
    """
    others = WHITESPACE_CLASS.replace(" ", "") + TITLE_CASE_PUNCTUATION
    spaced = F.regexp_replace(F.lower(col_of(c)), f"([{others}])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"([{others}]) ", "$1")


def blank_to_null(c: Column | str) -> Column:
    """NULL when the text is empty after stripping white space; otherwise the text unchanged."""
    c = col_of(c)
    return F.when(strip_ws(c) != F.lit(""), c)


def normalize_email(c: Column | str) -> Column:
    """Stripped and lower-cased; NULL when that leaves nothing."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def humanize_code(c: Column | str) -> Column:
    """``white_glove`` becomes ``White Glove``: underscores to spaces, then title-case."""
    return title_case(F.replace(col_of(c), F.lit("_"), F.lit(" ")))


def carrier_service_label(c: Column | str) -> Column:
    """``ups_ground`` becomes ``UPS Ground``: strip, humanize, then the carrier display fixes.

    The fixes are case-sensitive substring replacements applied in order, so
    ``Dhl`` stays as it is and ``Usage`` becomes ``USAge``.
    """
    out = humanize_code(strip_ws(c))
    for old, new in CARRIER_LABEL_FIXES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def classify_location(c: Column | str) -> Column:
    """``Store`` for names ending in ``STO``, ``CDC`` for ``CDC``; case-sensitive, untrimmed."""
    c = col_of(c)
    return F.when(c.endswith("STO"), F.lit("Store")).when(c.endswith("CDC"), F.lit("CDC"))


ORDER_ID_MARKER = "\nOrder ID: "


def text_after_marker(c: Column | str, marker: str = ORDER_ID_MARKER) -> Column:
    """Text after the first ``marker`` up to the next newline or the end; NULL without a marker.

    The marker starts with a newline, so a marker on the first line is not found.
    The result is not trimmed (a carriage return stays).
    """
    c = col_of(c)
    pos = F.instr(c, marker)
    after = F.when(pos > 0, c.substr(pos + F.lit(len(marker)), F.length(c) + F.lit(1)))
    return F.substring_index(after, "\n", 1)


def split_part(c: Column | str, separator: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``c`` split on the literal ``separator``; NULL if missing."""
    return F.get(F.split(col_of(c), re.escape(separator)), index)


def tag_id_text(c: Column | str) -> Column:
    """A JSON array held as text, with every double quote removed, parsed as array<string>.

    Numbers become their text (``2`` gives ``'2'``). Invalid JSON gives NULL.
    """
    cleaned = F.replace(col_of(c), F.lit('"'), F.lit(""))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    # The parser stops at the end of the first value. The text holds no quotes any more, so it can't fake the
    # closing marker: the marker comes second only if the text is one whole value.
    marked = F.from_json(F.concat(F.lit("["), cleaned, F.lit(',"end"]')), "array<string>", strict)
    whole = (F.size(marked) == 2) & (F.get(marked, 1) == "end")
    return F.when(whole, F.from_json(cleaned, "array<string>", strict))
