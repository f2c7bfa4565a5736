"""A brute-force reader of the staged dialect: a character-by-character state machine, used only
to check the library's expression-based parser."""

from __future__ import annotations

import datetime as dt
import re

ESC = {"\\": "\\", '"': '"', "r": "\r", "\n": "\n", "n": "\n", "t": "\t", "0": "\x00"}
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
INT = re.compile(r"^\s*[+-]?\d+\s*$")


def split_records(content: str) -> list[str]:
    recs, cur, i = [], [], 0
    while i < len(content):
        ch = content[i]
        if ch == "\\" and i + 1 < len(content):
            cur.append(content[i:i + 2])
            i += 2
            continue
        if ch == "\n":
            recs.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if cur:
        recs.append("".join(cur))
    return recs


def decode(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        if text[i] == "\\" and i + 1 < len(text):
            out.append(ESC.get(text[i + 1], text[i + 1]))
            i += 2
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def convert(text: str, kind: str):
    if kind == "string":
        return text
    if kind == "boolean":
        if text in ("0", "1"):
            return text == "1"
        raise ValueError
    if kind in ("bigint", "int"):
        if not INT.match(text):
            raise ValueError
        v = int(text)
        limit = 2 ** 63 if kind == "bigint" else 2 ** 31
        if not -limit <= v < limit:
            raise ValueError
        return v
    if kind == "timestamp_ntz":
        if not TIME.match(text):
            raise ValueError
        base, _, frac = text.partition(".")
        v = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
        return v.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)
    raise TypeError(kind)


def parse_record(rec: str, kinds: list[str]):
    fields, cur, inq, i = [], [], False, 0
    while i < len(rec):
        ch = rec[i]
        if ch == "\\" and i + 1 < len(rec):
            cur.append(rec[i:i + 2])
            i += 2
            continue
        if inq:
            if ch == '"':
                inq = False
            cur.append(ch)
        elif ch == '"':
            inq = True
            cur.append(ch)
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    if inq:
        return "open_quote", None
    if len(fields) != len(kinds):
        return "field_count", None
    values = []
    for raw, kind in zip(fields, kinds):
        if raw == "\\N":
            values.append(None)
            continue
        if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
            raw = raw[1:-1]
        try:
            values.append(convert(decode(raw), kind))
        except ValueError:
            return "bad_value", None
    return None, values
