"""Decoding and splitting of landed text files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
# What \s stands for in patterns.
WHITE_SPACE = " \t\n\x0b\f\r"


def decoded_text(content: Column | str) -> Column:
    """Bytes to text: valid UTF-8 decodes as UTF-8, anything else as Latin-1.

    One leading byte-order mark is dropped.
    """
    content = F.col(content) if isinstance(content, str) else content
    as_utf8 = content.cast("string")
    text = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def text_lines(text: Column) -> Column:
    """Split text at LF, dropping a trailing CR from every line.

    A final line ending does not open an extra empty line, and empty text has
    no lines.
    """
    body = F.regexp_replace(text, r"\n\z", "")
    lines = F.split(body, "\n")
    lines = F.transform(lines, lambda line: F.regexp_replace(line, r"\r\z", ""))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(lines)


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def unquote(c: Column) -> Column:
    """Remove every double quote."""
    return F.replace(c, F.lit('"'), F.lit(""))


def clean_cell(c: Column) -> Column:
    """A report cell with its double quotes and surrounding white space removed."""
    return strip_blanks(unquote(c))


def split_cells(line: Column) -> Column:
    """Raw cells of a report line, split at ';'."""
    return F.split(line, ";")


def clean_cells(cells: Column) -> Column:
    return F.transform(cells, clean_cell)


def computed_once(df, keep: list[str], columns: dict):
    """Add ``columns``, each evaluated once per row.

    The optimizer inlines a projected expression into every filter and
    expression that uses it, which re-decodes a whole file or re-splits a whole
    line many times over. Producing the columns from a one-element ``inline``
    generator keeps them as computed values that nothing can inline.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
