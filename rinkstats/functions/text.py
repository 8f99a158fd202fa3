"""Text cleaning for page cells and player names."""

from __future__ import annotations

import unicodedata
from html.entities import html5, name2codepoint

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Named HTML character references decoded in page cells, with the characters each
# stands for: every name of the HTML standard that ends with a semicolon. Numeric
# references (&#233; and &#xE9;) are decoded from their code point; an unknown
# name is left as written. Spark looks names up in this order, so the usual ones stand first.
_USUAL = ["amp", "nbsp", "quot", "apos", "lt", "gt", *name2codepoint]
NAMED_ENTITIES = ({name: html5[f"{name};"] for name in _USUAL}
                  | {name[:-1]: text for name, text in html5.items() if name.endswith(";")})

ENTITY_PATTERN = r"&(?:#[0-9]{1,8}|#[xX][0-9a-fA-F]{1,7}|[A-Za-z][A-Za-z0-9]{1,31});"


def _hex_byte(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def codepoint_to_char(cp: Column) -> Column:
    """The character of a Unicode code point, built from its UTF-8 bytes.

    ``cp`` should be a plain column or lambda variable: it is referenced many
    times. Zero, surrogates and values past U+10FFFF give U+FFFD, as a
    browser does.
    """
    def byte(shift: int, mask: int, lead: int) -> Column:
        return _hex_byte(F.lit(lead) + F.shiftright(cp, shift).bitwiseAND(mask))

    utf8 = (F.when(cp < 0x80, _hex_byte(cp))
            .when(cp < 0x800, F.concat(byte(6, 0x1F, 0xC0), byte(0, 0x3F, 0x80)))
            .when(cp < 0x10000, F.concat(byte(12, 0x0F, 0xE0), byte(6, 0x3F, 0x80),
                                         byte(0, 0x3F, 0x80)))
            .otherwise(F.concat(byte(18, 0x07, 0xF0), byte(12, 0x3F, 0x80),
                                byte(6, 0x3F, 0x80), byte(0, 0x3F, 0x80))))
    return F.decode(F.unhex(utf8), "UTF-8")


def _reference_codepoint(ref: Column) -> Column:
    """Code point of a numeric reference (valid or replaced by U+FFFD); NULL for a named one."""
    hex_digits = F.regexp_extract(ref, r"^&#[xX]([0-9a-fA-F]+);$", 1)
    dec_digits = F.regexp_extract(ref, r"^&#([0-9]+);$", 1)
    cp = F.coalesce(F.conv(F.nullif(hex_digits, F.lit("")), 16, 10).try_cast("bigint"),
                    F.nullif(dec_digits, F.lit("")).try_cast("bigint"))
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    return F.when(ref.startswith("&#"), F.when(valid, cp).otherwise(F.lit(0xFFFD)))


def decode_entities(text: Column) -> Column:
    """Replace HTML character references in ``text`` with their characters.

    The text is split around the references; each reference is decoded and the
    pieces are joined again. Text without ``&`` is returned as is. ``text``
    should be a plain column or lambda variable.
    """
    # One text literal, which Spark turns into a map once, keeps the expression small.
    pairs = "\x02".join(f"{name}\x01{sign}" for name, sign in NAMED_ENTITIES.items())
    named = F.str_to_map(F.lit(pairs), F.lit("\x02"), F.lit("\x01"))
    refs = F.regexp_extract_all(text, F.lit(ENTITY_PATTERN), 0)
    coded = F.transform(refs, lambda r: F.struct(r.alias("ref"),
                                                 _reference_codepoint(r).alias("cp")))
    decoded = F.transform(coded, lambda s: F.when(s["cp"].isNotNull(), codepoint_to_char(s["cp"]))
                          .otherwise(F.coalesce(
                              F.try_element_at(named, s["ref"].substr(F.lit(2), F.length(s["ref"]) - 2)),
                              s["ref"])))
    pieces = F.split(text, ENTITY_PATTERN, -1)
    joined = F.array_join(
        F.zip_with(pieces, F.concat(decoded, F.array(F.lit(""))),
                   lambda p, d: F.concat(p, F.coalesce(d, F.lit("")))), "")
    return F.when(F.instr(text, "&") > 0, joined).otherwise(text)


def clean_cells(cells: Column) -> Column:
    """Visible text of each table cell in an array of cell markup.

    Tags are removed, references decoded, white-space runs (non-breaking
    spaces included) made one space, and the text trimmed; empty text is NULL.
    Each step is a ``transform`` over the array, so every cell is worked once.
    """
    no_tags = F.transform(cells, lambda c: F.regexp_replace(c, r"<[^>]*>", ""))
    decoded = F.transform(no_tags, decode_entities)
    spaced = F.transform(decoded, lambda c: F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    return F.transform(spaced, lambda c: F.when(c != "", c))


def fold_text(value: str | None) -> str | None:
    """Folded form of a name: NFKD, combining marks removed, full case
    folding, white-space runs made one space, trimmed."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch)[0] != "M")
    return " ".join(stripped.casefold().split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text`; apply it to distinct names, not to every line."""
    return names.map(fold_text)
