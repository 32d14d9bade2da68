"""Plain-Python restatements of the text rules, written as scanners rather
than regular expressions, used as brute-force references in tests."""

from __future__ import annotations

import json
import re

INLINE = {"a", "b", "i", "em", "strong", "span", "code", "u", "small"}
NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": "\u00a0",
         "copy": "\u00a9", "middot": "\u00b7", "eacute": "\u00e9"}
# The Unicode White_Space characters.
WHITE = (set("\t\n\x0b\x0c\r \x85\u00a0\u1680\u2028\u2029\u202f\u205f\u3000")
         | {chr(c) for c in range(0x2000, 0x200B)})


def split_words(text: str) -> list[str]:
    words, cur = [], []
    for ch in text:
        if ch in WHITE:
            if cur:
                words.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        words.append("".join(cur))
    return words


def decode(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        if text[i] == "&":
            j = text.find(";", i)
            if j > i:
                body = text[i + 1:j]
                if body in NAMED:
                    out.append(NAMED[body])
                    i = j + 1
                    continue
                m = re.fullmatch(r"#([0-9]+)|#[xX]([0-9a-fA-F]+)", body)
                if m:
                    digits = (m.group(1) or m.group(2)).lstrip("0") or "0"
                    limit = 7 if m.group(1) else 6
                    code = int(digits, 10 if m.group(1) else 16) if len(digits) <= limit else -1
                    ok = 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF
                    out.append(chr(code) if ok else "\ufffd")
                    i = j + 1
                    continue
        out.append(text[i])
        i += 1
    return "".join(out)


def _tag_name(tag: str) -> str:
    body = tag[1:-1].lstrip("/")
    name = []
    for ch in body:
        if ch.isspace() or ch in "/>":
            break
        name.append(ch)
    return "".join(name).lower()


def strip_markup(text: str) -> str:
    """Visible text: comments, scripts and styles removed up to their closing
    mark (without one, the opener is an ordinary tag), inline tags removed,
    other tags made spaces, entities decoded."""
    out, i, low = [], 0, text.lower()
    while i < len(text):
        ch = text[i]
        if text.startswith("<!--", i):
            j = text.find("-->", i + 4)
            if j >= 0:
                i = j + 3
                continue
        if ch == "<" and i + 1 < len(text) and (("a" <= text[i + 1].lower() <= "z") or text[i + 1] in "/!"):
            j = text.find(">", i)
            if j >= 0:
                tag = text[i:j + 1]
                name = _tag_name(tag)
                closing = tag.startswith("</")
                if not closing and name in ("script", "style"):
                    m = re.compile(r"</" + name + r"\s*>").search(low, j + 1)
                    if m:
                        i = m.end()
                        continue
                out.append("" if name in INLINE else " ")
                i = j + 1
                continue
        out.append(ch)
        i += 1
    return decode("".join(out))


def page_text(lines: list[str]) -> str:
    text = strip_markup("\n".join(lines))
    return " ".join(split_words(text))


def json_record(value):
    """The parsed object when the text is one JSON object without repeated
    keys or non-standard numbers, else None."""
    def pairs(items):
        keys = [k for k, _ in items]
        if len(set(keys)) != len(keys):
            raise ValueError("repeated key")
        return dict(items)

    def bad_constant(name):
        raise ValueError(name)
    try:
        obj = json.loads(value, object_pairs_hook=pairs, parse_constant=bad_constant)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None
