"""The rules for JSON texts in plain Python, which the column expressions are compared with."""

import json

from leadflow.functions.json_text import _loads_pairs, _Obj, _reject_constant, whole_text


def _loads_typed(text: str):
    """Parse strictly into Python values; later duplicate names win."""
    return json.loads(text, parse_constant=_reject_constant)


def _member_text(value):
    """(usable, text) of a member taken as text: strings and numbers only."""
    if value is None:
        return True, None
    if isinstance(value, (list, bool)):
        return False, None
    return True, value


def token_request_fields(text):
    """(valid, ip, timestamp) of a token request body.

    Names match in any letter case and the last occurrence wins. Strings and
    numbers (as their JSON text) are taken; null is absent; an object, array
    or boolean makes the body invalid.
    """
    if text is None:
        return (False, None, None)
    try:
        value = _loads_pairs(text)
    except (ValueError, RecursionError):
        return (False, None, None)
    if not isinstance(value, _Obj):
        return (False, None, None)
    found = {}
    for name, member in value:
        low = name.lower()
        if low in ("ip", "timestamp"):
            found[low] = member
    ok_ip, ip = _member_text(found.get("ip"))
    ok_ts, ts = _member_text(found.get("timestamp"))
    if not (ok_ip and ok_ts):
        return (False, None, None)
    return (True, whole_text(ip), whole_text(ts))


def lead_source(text):
    """Id.Source of a lead body when the body and Id are objects and Source a string."""
    if text is None:
        return None
    try:
        value = _loads_typed(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    ident = value.get("Id")
    if not isinstance(ident, dict):
        return None
    source = ident.get("Source")
    return whole_text(source) if isinstance(source, str) else None


def _python_text(value) -> str:
    """A parsed JSON value printed the way a Python f-string prints it."""
    if value is None:
        return "None"
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "True" if value else "False"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def response_fields(text):
    """(kind, status, has_message, message) of a recorded response body.

    kind is 'object', 'string', 'other' (other JSON) or 'text' (not JSON).
    """
    if text is None:
        return ("text", None, False, None)
    try:
        value = _loads_typed(text)
    except (ValueError, RecursionError):
        return ("text", None, False, None)
    if isinstance(value, dict):
        status = value.get("status")
        status = whole_text(status) if isinstance(status, str) else None
        if "message" in value:
            return ("object", status, True, whole_text(_python_text(value["message"])))
        return ("object", status, False, None)
    if isinstance(value, str):
        return ("string", None, False, whole_text(value))
    return ("other", None, False, None)
