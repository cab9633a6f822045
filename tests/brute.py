"""Plain-Python versions of the ingest rules, used as test oracles.

They follow the documented record rules directly, one record at a time, with
the standard library only, so they share no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import gzip
import hashlib
import hmac
import json
import re

RAW = ["SiteTag", "Type", "Products", "LastUpdatedTime", "SourceSystem", "Impressions", "Revenue",
       "Salesperson", "SalespersonId", "Clicks", "Date"]
TEXT = {"SiteTag", "Type", "Products", "SourceSystem", "Salesperson", "SalespersonId", "Date"}


class _Dup(Exception):
    pass


class _Num:
    def __init__(self, text: str):
        self.text = text


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Dup()
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("not JSON")


def parse_strict(text: str):
    """('ok', value) or (reason, None) for one JSON document."""
    try:
        value = json.loads(text, object_pairs_hook=_pairs, parse_float=_Num, parse_int=_Num,
                           parse_constant=_reject_constant)
    except _Dup:
        return "duplicate_key", None
    except ValueError:
        return "syntax", None
    return "ok", value


def _integer(v):
    if isinstance(v, _Num) and re.fullmatch(r"-?[0-9]+", v.text):
        n = int(v.text)
    elif isinstance(v, str) and not isinstance(v, _Num) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
    else:
        raise ValueError
    if not -(2**63) <= n < 2**63:
        raise ValueError
    return n


def _decimal(v):
    text = v.text if isinstance(v, _Num) else v if isinstance(v, str) else None
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,9})?", text):
        raise ValueError
    d = decimal.Decimal(text)
    if abs(d) >= decimal.Decimal(10) ** 29:
        raise ValueError
    return d


def conform_object(obj, keep_source_fields=False):
    """(reason, row) for a parsed value, following the record rules."""
    if not isinstance(obj, dict):
        return "not_object", None
    if any(k not in RAW for k in obj):
        return "unknown_field", None
    row = {}
    for name in RAW:
        v = obj.get(name)
        if v is None:
            row[name] = None
            continue
        if isinstance(v, (bool, dict, list)):
            return "bad_value", None
        try:
            if name in ("Impressions", "Clicks"):
                row[name] = _integer(v)
            elif name == "Revenue":
                row[name] = _decimal(v)
            elif name == "LastUpdatedTime":
                if keep_source_fields:
                    if isinstance(v, _Num) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
                        raise ValueError
                    row[name] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
                else:
                    row[name] = None
            elif name == "SourceSystem" and not keep_source_fields:
                row[name] = None
            else:
                row[name] = v.text if isinstance(v, _Num) else v
        except ValueError:
            return "bad_value", None
    return None, row


def decode_payload(payload: bytes, keep_source_fields=False):
    """(reason, row) for one bus payload."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    status, value = parse_strict(text)
    if status != "ok":
        return status, None
    return conform_object(value, keep_source_fields)


def token(key: bytes, column: str, text: str | None) -> str | None:
    if text is None:
        return None
    return hmac.new(key, f"{column}:{text}".encode("utf-8"), hashlib.sha256).hexdigest()


def csv_records(content: bytes, path: str):
    """Records (list of cells) of one landed file after its first line, blank lines skipped."""
    data = gzip.decompress(content) if path.endswith(".gz") else content
    text = data.decode("latin-1")
    cut = text.find("\n")
    text = "" if cut < 0 else text[cut + 1:]
    records, cells, cell, quoted, i, in_quotes, started = [], [], [], False, 0, False, False
    n = len(text)
    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cell.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                cell.append(ch)
            i += 1
            continue
        if ch == '"' and not cell and not quoted:
            in_quotes, quoted, started = True, True, True
        elif ch == ",":
            cells.append("".join(cell))
            cell, quoted, started = [], False, True
        elif ch == "\n":
            if cell and cell[-1] == "\r":
                cell.pop()
            cells.append("".join(cell))
            if not (len(cells) == 1 and cells[0] == "" and not quoted):
                records.append(cells)
            cells, cell, quoted, started = [], [], False, False
        else:
            cell.append(ch)
            started = True
        i += 1
    if started or cell or cells:
        cells.append("".join(cell))
        if not (len(cells) == 1 and cells[0] == "" and not quoted):
            records.append(cells)
    return records


# The plain rules: an e-mail address, a phone number or an IPv4 address.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
PII = (
    r"([A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})|"
    r"((?<![0-9])(?:\+[0-9]{1,3}-)?[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9]))|"
    rf"((?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9.]))"
)
