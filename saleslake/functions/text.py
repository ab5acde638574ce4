"""Text normalisation: category names, white space, Unicode composition."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve canonical product category names of the sales database.
CANONICAL_CATEGORIES = (
    "Alimentos",
    "Bebidas",
    "Eletrônicos",
    "Higiene",
    "Limpeza",
    "Vestuário",
    "Livros",
    "Brinquedos",
    "Casa e Jardim",
    "Esportes",
    "Beleza",
    "Papelaria",
)

# Latin letters with diacritics and the bare letters they fold to.
_ACCENTED = "ÀÁÂÃÄÅàáâãäåÈÉÊËèéêëÌÍÎÏìíîïÒÓÔÕÖòóôõöÙÚÛÜùúûüÇçÑñÝýÿ"
_BARE = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNnYyy"


def fold_text(s: str) -> str:
    """Accent-free lower-case form of a Python string."""
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


WHITE_SPACE = " \t\n\r\f\u000b"
# Unicode combining diacritical marks, U+0300 to U+036F.
COMBINING_MARKS = "".join(chr(c) for c in range(0x0300, 0x0370))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_ws(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def fold(c: Column) -> Column:
    """Accent-free lower-case form: drops combining marks and folds accented letters."""
    return F.lower(F.translate(c, _ACCENTED + COMBINING_MARKS, _BARE))


def nfc(c: Column) -> Column:
    """Unicode NFC composition, done in the JVM by ICU (which Spark ships for collations)."""
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))


def canonical_category(raw: Column, keep_unmatched: bool = True) -> Column:
    """Map a raw category spelling to its canonical name.

    The text is trimmed and NFC-composed; when its accent-free lower-case form
    equals that of one of the twelve canonical names it becomes that name.
    Otherwise it stays as trimmed text (or null when ``keep_unmatched`` is
    false).  Blank text is null.

    Only unmatched text that still holds combining marks is composed to NFC;
    every other row skips that call.
    """
    lookup = F.create_map(*[x for name in CANONICAL_CATEGORIES for x in (F.lit(fold_text(name)), F.lit(name))])
    trimmed = strip_ws(raw)
    canon = F.try_element_at(lookup, fold(trimmed))
    if not keep_unmatched:
        return canon
    composed = F.when(canon.isNull() & trimmed.rlike(r"\p{M}"), nfc(trimmed))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(F.coalesce(canon, composed, trimmed))


def is_json(text: Column | str) -> Column:
    """True if the whole text is one JSON value; null counts as false.

    The parser stops after the first value, so the text is parsed inside an
    array, where anything behind the value is an error.  A value followed by
    ``,`` or ``]`` could still end or extend that array; such texts must also
    parse as a member of an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))).isNotNull()
    return inside("[", "]") & (~text.rlike(r"[}\]]\s*[,\]]") | inside('{"v":', "}"))


def is_json_object(text: Column | str) -> Column:
    """True if the whole text is one JSON object."""
    text = F.col(text) if isinstance(text, str) else text
    return text.rlike(r"^\s*\{") & is_json(text)
