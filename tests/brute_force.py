"""A record-at-a-time reference validator, used only to test the Spark one.

It follows the validation rules literally with Python's ``json`` module, so
agreement with the column-expression implementation on every record of the
test tables is strong evidence both are right.
"""

from __future__ import annotations

import json
import re

ROOT = {"metadata", "body"}
META = {"time", "source"}
BODY = {"payload"}
QUOTE = [
    "Scheme Code", "Scheme Name", "ISIN Div Payout/ISIN Growth", "ISIN Div Reinvestment", "Net Asset Value",
    "Scheme Type", "Scheme Category", "Repurchase Price", "Sale Price", "Date", "Mutual Fund Family",
]
COLUMNS = [re.sub(r"[^A-Za-z0-9_]+", "_", k) for k in QUOTE]


class Num(str):
    """A JSON number kept as its text."""


class Dup(ValueError):
    pass


def _pairs(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise Dup(k)
        d[k] = v
    return d


def _no_const(name):
    raise ValueError(name)


_DEC = json.JSONDecoder(object_pairs_hook=_pairs, parse_float=Num, parse_int=Num, parse_constant=_no_const)


def parse(text: str):
    """(ok, value): one JSON document at the start of the text; trailing text ignored."""
    s = text.lstrip(" \t\r\n")
    if not s:
        return False, None
    try:
        v, _ = _DEC.raw_decode(s)
    except (ValueError, Dup, RecursionError):
        return False, None
    return True, v


def _container(v) -> bool:
    return isinstance(v, (dict, list))


def scheme_code(v):
    """int, or the string 'bad'."""
    if v is None:
        return 0
    if isinstance(v, bool) or _container(v):
        return "bad"
    if isinstance(v, Num):
        try:
            f = float(v)
        except ValueError:
            return "bad"
        if "." in v or "e" in v or "E" in v:
            i = int(f)  # truncates toward zero
        else:
            i = int(v)
        return i if -(2**31) <= i < 2**31 else "bad"
    s = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", v)
    if s == "":
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", s):
        i = int(s)
        return i if -(2**31) <= i < 2**31 else "bad"
    return "bad"


def text_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def classify(text, extra=()):
    """(reason, quotes) with quotes a list of 11-field tuples when accepted."""
    allowed_q = set(QUOTE) | set(extra)
    if text is None:
        return "null_value", None
    ok, v = parse(text)
    if not ok:
        return "malformed_json", None
    root = v if isinstance(v, dict) else None
    md = root.get("metadata") if root is not None else None
    body = root.get("body") if root is not None else None
    md_obj = md if isinstance(md, dict) else None
    body_obj = body if isinstance(body, dict) else None
    payload = body_obj.get("payload") if body_obj is not None else None
    items = payload if isinstance(payload, list) else None
    quotes = [q if isinstance(q, dict) else None for q in items] if items is not None else None
    if root is not None:
        if set(root) - ROOT or (md_obj is not None and set(md_obj) - META) or (body_obj is not None and set(body_obj) - BODY):
            return "unknown_field", None
        if quotes is not None and any(q is not None and set(q) - allowed_q for q in quotes):
            return "unknown_field", None
    mismatch = (
        (v is not None and root is None)
        or (md is not None and md_obj is None)
        or (md_obj is not None and any(_container(x) for x in md_obj.values()))
        or (body is not None and body_obj is None)
        or (payload is not None and items is None)
        or (items is not None and any(e is not None and not isinstance(e, dict) for e in items))
        or (
            quotes is not None
            and any(
                q is not None
                and (any(_container(q[k]) for k in q if k in QUOTE) or scheme_code(q.get("Scheme Code")) == "bad")
                for q in quotes
            )
        )
    )
    if mismatch:
        return "type_mismatch", None
    if v is None or body is None or payload is None:
        return "missing_payload", None
    if any(e is None for e in items):
        return "null_element", None
    rows = []
    for q in items:
        rows.append(tuple([scheme_code(q.get("Scheme Code"))] + [text_value(q.get(k)) for k in QUOTE[1:]]))
    return None, rows
