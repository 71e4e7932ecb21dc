"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad through hair space
# (U+2000-U+200A), line separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space. Spark's trim() only removes the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Boundary between a non-letter and the letter after it; title case capitalizes each such letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"

# Synonyms of the two canonical sex labels, compared after trimming and lower-casing.
SEX_SYNONYMS = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; null stays null, inner text is kept.

    ``btrim`` with an explicit character set is a plain scan from both ends, much cheaper than a
    Unicode-aware regular expression on every value.
    """
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def title_case(c: Column | str) -> Column:
    """Capitalize the first letter of the text and every letter that follows a non-letter.

    The rest of the text is lower-cased, as Python's ``str.title`` does ('non-binary' -> 'Non-Binary').
    Spark's ``initcap`` only capitalizes after spaces, so the text is split at word starts instead.
    """
    text = F.lower(F.col(c) if isinstance(c, str) else c)
    pieces = F.split(text, _WORD_START)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(text.isNull(), None).otherwise(F.array_join(capped, ""))


def normalize_sex(c: Column | str, synonyms: dict[str, str] | None = None) -> Column:
    """Trim, lower-case and map synonyms of a category; other non-empty values become title case.

    Null stays null and empty text stays empty. An empty ``synonyms`` map only title-cases.
    """
    mapping = SEX_SYNONYMS if synonyms is None else synonyms
    key = F.lower(strip_ws(c))
    mapped = title_case(key)
    if mapping:
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        mapped = F.coalesce(F.try_element_at(lookup, key), mapped)
    return F.when(key == "", "").otherwise(mapped)
