"""Visible text of HTML, as regular-expression column expressions.

A tag is '<' followed by a letter, '/' or '!', through the next '>'; a
lone '<' is text.  Comments and script/style elements are deleted with
their content, the inline tags listed in ``INLINE_TAGS`` are deleted
without a trace, every other tag becomes a space, and the entities in
``NAMED_ENTITIES`` plus numeric references are decoded in one left-to-right
pass (so "&amp;lt;" decodes to "&lt;", not "<").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inline elements whose tags are removed without leaving a space.
INLINE_TAGS = ["a", "b", "i", "em", "strong", "span", "code", "u", "small"]

# Named character references that are decoded, with their characters.
NAMED_ENTITIES = {
    "&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'",
    "&nbsp;": "\u00a0", "&copy;": "©", "&middot;": "·",
    "&eacute;": "é",
}

# Comments, and script or style elements, each up to its closing mark; an
# opener without one is an ordinary tag.  One alternation with the tag
# pattern, so whichever construct opens first wins, as in a left-to-right
# tokenizer.
_HIDDEN = (
    r"<!--.*?-->"
    r"|<script(?=[\s>/])[^>]*>.*?</script\s*>"
    r"|<style(?=[\s>/])[^>]*>.*?</style\s*>"
)
_TAG = r"<[A-Za-z/!][^>]*>"
# Private-use characters that bracket each construct between the passes.  In
# text that holds them itself they are written as the third and a digit.
_OPEN, _CLOSE, _OWN = "\ue000", "\ue001", "\ue002"
_OWN_MARKS = {_OWN: _OWN + "2", _OPEN: _OWN + "0", _CLOSE: _OWN + "1"}
_INLINE = _OPEN + r"</?(?:" + "|".join(INLINE_TAGS) + r")(?=[\s/>])[^>]*>" + _CLOSE
_ENTITY = r"&(?:amp|lt|gt|quot|apos|nbsp|copy|middot|eacute|#[0-9]+|#[xX][0-9a-fA-F]+);"


def _codepoint_text(code: Column) -> Column:
    """The character of a Unicode code point; U+FFFD for invalid ones."""
    valid = (code > 0) & (code <= 0x10FFFF) & ~((code >= 0xD800) & (code <= 0xDFFF))
    safe = F.when(valid, code).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")


def _decode_one(ref: Column) -> Column:
    named = F.create_map(*[F.lit(x) for kv in NAMED_ENTITIES.items() for x in kv])
    digits = F.regexp_extract(ref, r"^&#0*([0-9]+);$", 1)
    hexdigits = F.regexp_extract(ref, r"^&#[xX]0*([0-9a-fA-F]+);$", 1)
    dec_code = F.when(F.length(digits).between(1, 7), digits.try_cast("long")).otherwise(F.lit(-1))
    hex_code = F.when(F.length(hexdigits).between(1, 6),
                      F.conv(hexdigits, 16, 10).try_cast("long")).otherwise(F.lit(-1))
    return (F.when(F.length(digits) > 0, _codepoint_text(dec_code))
            .when(F.length(hexdigits) > 0, _codepoint_text(hex_code))
            .otherwise(F.try_element_at(named, ref)))


def decode_entities(c: Column) -> Column:
    """Decode the supported character references in one pass."""
    refs = F.regexp_extract_all(c, F.lit(_ENTITY), 0)
    pieces = F.split(c, _ENTITY, -1)
    decoded = F.transform(refs, _decode_one)
    joined = F.concat(
        F.array_join(F.zip_with(F.slice(pieces, 1, F.size(refs)), decoded,
                                lambda p, d: F.concat(p, d)), ""),
        F.element_at(pieces, -1),
    )
    return F.when(F.instr(c, "&") == 0, c).otherwise(joined)


def _guarded(c: Column) -> Column:
    safe = c
    for char, mark in _OWN_MARKS.items():
        safe = F.replace(safe, F.lit(char), F.lit(mark))
    return F.when(c.rlike(f"[{_OPEN}-{_OWN}]"), safe).otherwise(c)


def _unguarded(c: Column) -> Column:
    own = c
    for char, mark in reversed(_OWN_MARKS.items()):
        own = F.replace(own, F.lit(mark), F.lit(char))
    return F.when(F.instr(c, _OWN) > 0, own).otherwise(c)


def _strip_markup(c: Column, hidden: str, flags: str) -> Column:
    """One left-to-right pass brackets every comment, script or style (as an
    empty bracket) and every tag (bracketing its text); then inline tags
    and empty brackets are deleted and every other bracketed tag becomes a
    space, and entities are decoded."""
    marked = F.regexp_replace(_guarded(c), f"{flags}({hidden})|({_TAG})", f"{_OPEN}$2{_CLOSE}")
    no_inline = F.regexp_replace(marked, "(?i)" + _INLINE, "")
    no_hidden = F.regexp_replace(no_inline, _OPEN + _CLOSE, "")
    spaced = F.regexp_replace(no_hidden, f"{_OPEN}[^{_CLOSE}]*{_CLOSE}", " ")
    return decode_entities(_unguarded(spaced))


def visible_line_text(c) -> Column:
    """Visible text of one line of HTML.  Only comments, scripts and styles
    that open and close on the line are removed; a line inside a multi-line
    script is ordinary text.  Whitespace is left as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.instr(c, "<") + F.instr(c, "&") == 0, c).otherwise(
        _strip_markup(c, _HIDDEN, "(?is)"))


def visible_page_text(c) -> Column:
    """Visible text of a whole page: comments, scripts and styles may span
    lines; whitespace runs fold to one space and the ends are trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    text = _strip_markup(c, _HIDDEN, "(?is)")
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), r"^ | $", "")
