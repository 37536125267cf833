"""Text helpers: missing-value tokens, accent folding, match keys, id and product text."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.schema import NULL_TOKENS, PRODUCT_COLUMNS


def null_if_token(c: Column) -> Column:
    """Null for empty text and the usual spreadsheet missing-value tokens; other text unchanged."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def _ascii_fold(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, str]:
    """Tables derived from Unicode compatibility decomposition (NFKD).

    Returns (source chars, their single ASCII replacement, regex class of the
    chars whose decomposition keeps two or more ASCII characters, such as
    ligatures, and these chars with their expansions as text).  Every other
    non-ASCII character decomposes to nothing ASCII and is simply dropped.
    """
    src, dst, multi = [], [], {}
    for cp in list(range(0x80, 0xD800)) + list(range(0xE000, 0x30000)):
        ch = chr(cp)
        folded = _ascii_fold(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            multi[ch] = folded
    klass = "[" + "".join("\\x{%X}" % ord(ch) for ch in multi) + "]"
    return "".join(src), "".join(dst), klass, "\n".join(f"{ch}\t{folded}" for ch, folded in multi.items())


def strip_accents(c: Column) -> Column:
    """Decompose and drop every non-ASCII character: ``'ÑA'`` -> ``'NA'``, ``'ﬁn ½'`` -> ``'fin 12'``.

    The same as NFKD without its non-ASCII characters, in built-in functions.  The few characters that
    stand for several letters are expanded one by one, in texts that hold one.
    """
    src, dst, klass, expansions = _fold_tables()
    table = F.str_to_map(F.lit(expansions), F.lit("\n"), F.lit("\t"))
    expanded = F.array_join(F.transform(F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0)),
                                        lambda ch: F.coalesce(F.try_element_at(table, ch), ch)), "")
    return F.regexp_replace(F.translate(F.when(c.rlike(klass), expanded).otherwise(c), src, dst), r"[^\x00-\x7F]", "")


def match_key(c: Column) -> Column:
    """Key for loose name matching: trimmed, lower case, accents removed."""
    return strip_accents(F.lower(F.trim(c)))


def normalise_rut(c: Column) -> Column:
    """Importer id without dots, dashes and blanks, upper case: ``'12.345.678-k'`` -> ``'12345678K'``."""
    return F.translate(F.upper(F.trim(c)), ".- ", "")


def product_text(cols: list[str] | None = None) -> Column:
    """Product description: the seven text fields, nulls as empty text, joined by single blanks."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in (cols or PRODUCT_COLUMNS)])
