"""A plain-Python model of the feed response parsers, row by row, used as the expected answer."""

from __future__ import annotations

import json
import math
import re

WS = "[ \t\n\x0b\f\r]"
DOUBLE = re.compile(rf"^{WS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")
INTEGER = re.compile(rf"^{WS}*([+-]?[0-9]+)")


def num(text):
    if text is None:
        return 0.0
    m = DOUBLE.match(text)
    if not m:
        return 0.0
    v = float(m.group(1))
    return 0.0 if math.isinf(v) or math.isnan(v) else v


def integer(text, bits=64):
    if text is None:
        return 0
    m = INTEGER.match(text)
    if not m:
        return 0
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else 0


def strip(s):
    return re.sub(rf"^{WS}+|{WS}+$", "", s)


def as_json(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def is_object(body):
    return isinstance(as_json(body), dict)


def is_json(body):
    return isinstance(as_json(body), (dict, list))


def daily_lines(body):
    if body is None or is_json(body):
        return []
    lines = [x[:-1] if x.endswith("\r") else x for x in body.split("\n")]
    nonblank = [x for x in lines if strip(x) != ""]
    return [x for x in nonblank[1:] if len(x.split(",")) >= 5]


def daily(ticker, body, days=1):
    out = []
    lines = daily_lines(body)
    if days is not None:
        lines = lines[:days]
    for line in lines:
        f = [strip(x) for x in line.split(",")]
        o, h, lo, c = (num(f[i]) for i in (1, 2, 3, 4))
        vol = integer(f[5]) if len(f) > 5 else 0
        ret = (c - o) / o if o > 0 else 0.0
        out.append((ticker, f[0], o, h, lo, c, c, vol, ret))
    return out


OVERVIEW_KEYS = ("Name", "Sector", "Industry", "Exchange", "Country", "MarketCapitalization", "FullTimeEmployees")


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def overview(ticker, body):
    obj = as_json(body)
    if not isinstance(obj, dict) or not any(k in obj for k in OVERVIEW_KEYS):
        return None
    name = _text(obj.get("Name"))
    return (ticker, name if name else ticker,
            *[_text(obj.get(k)) or "" for k in ("Sector", "Industry", "Exchange", "Country")],
            integer(_text(obj.get("MarketCapitalization"))), integer(_text(obj.get("FullTimeEmployees")), 32))


def dated_reports(body):
    obj = as_json(body)
    if not isinstance(obj, dict):
        return None
    reports = obj.get("quarterlyReports")
    if not isinstance(reports, list):
        return []
    return [r for r in reports if isinstance(r, dict) and _text(r.get("fiscalDateEnding")) not in (None, "")]


def income(ticker, body, quarters=4):
    reports = dated_reports(body) or []
    keys = ("totalRevenue", "grossProfit", "operatingIncome", "netIncome", "ebitda")
    return [(ticker, r["fiscalDateEnding"], *[num(_text(r.get(k))) for k in keys]) for r in reports[:quarters]]


def balance(ticker, body, quarters=4):
    out = []
    for r in (dated_reports(body) or [])[:quarters]:
        def g(k, r=r):
            return num(_text(r.get(k)))

        cash = g("cashAndCashEquivalentsAtCarryingValue")
        debt = g("shortLongTermDebtTotal")
        if g("cashAndCashEquivalentsAtCarryingValue") == 0:
            cash = g("cashAndShortTermInvestments")
        if g("shortLongTermDebtTotal") == 0:
            debt = g("shortTermDebt") + g("longTermDebt")
        out.append((ticker, r["fiscalDateEnding"], g("totalAssets"), g("totalLiabilities"), cash, debt))
    return out


def rejected_reason(endpoint, body):
    if body is None or strip(body) == "":
        return "empty"
    obj = as_json(body)
    yields = {
        "TIME_SERIES_DAILY": lambda: bool(daily_lines(body)),
        "OVERVIEW": lambda: overview("x", body) is not None,
        "INCOME_STATEMENT": lambda: bool(dated_reports(body)),
        "BALANCE_SHEET": lambda: bool(dated_reports(body)),
    }[endpoint]()
    if yields:
        return None
    if isinstance(obj, dict) and not obj:
        return "empty_object"
    if isinstance(obj, dict):
        lacks = {"TIME_SERIES_DAILY": True,
                 "OVERVIEW": not any(k in obj for k in OVERVIEW_KEYS),
                 "INCOME_STATEMENT": "quarterlyReports" not in obj,
                 "BALANCE_SHEET": "quarterlyReports" not in obj}[endpoint]
        if lacks:
            return "error"
    return "no_rows"
