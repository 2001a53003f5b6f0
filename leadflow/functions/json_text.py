"""Strict JSON helpers (RFC 8259).

``json_kind`` tells strict JSON from everything else and ``typed_members`` the types of an
object's members, with built-in functions. Conversion to XML needs nested members in source order,
which Spark's reader does not keep, so it runs as Arrow-batched Python.
"""

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Return types are DataType objects, not DDL text: executors import this
# module without a session, so nothing here may need one to parse a type.
# Each UDF is marked non-deterministic so the optimizer never copies it into
# a pushed-down filter and evaluates it twice per row.
_STRING = StringType()

_HALF_CHARACTER = re.compile("[\ud800-\udfff]")
#: The same halves as JSON escapes them.
_HALF_ESCAPES = [
    r"(?i)\\ud[89ab][0-9a-f]{2}(?!\\ud[c-f][0-9a-f]{2})",
    r"(?i)(?<!\\ud[89ab][0-9a-f]{2})\\ud[c-f][0-9a-f]{2}",
]


def whole_text(text):
    """Text with U+FFFD for each half of a character that was cut in two.

    JSON may escape such halves ("\\ud83d"), but no UTF-8 text can hold them.
    """
    return _HALF_CHARACTER.sub("\ufffd", text) if isinstance(text, str) else text


class _Obj(list):
    """A JSON object as its (name, value) pairs in source order."""


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _loads_pairs(text: str):
    """Parse strictly; objects become _Obj pair lists, numbers keep their text."""
    return json.loads(
        text,
        object_pairs_hook=_Obj,
        parse_int=str,
        parse_float=str,
        parse_constant=_reject_constant,
    )


# What Spark's reader takes beyond the standard is switched off, and so are its limits
# on the length of numbers and strings.
STRICT_JSON = {
    "maxNumLen": "2147483647",
    "maxStringLen": "2147483647",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

_BLANK = r"(?U)^[\s\x1c-\x1f]*\z"


def json_kind(text: Column) -> Column:
    """'missing', 'malformed', 'not_object' or 'object'.

    Spark's reader ignores what follows the first value. So the text is read as the
    only element of an array, and as a member with another one behind it: only a
    single whole value fits both. Over 1,000 levels of nesting count as malformed.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    followed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"z":"1"}')), "v string, z string", STRICT_JSON)
    one_value = F.coalesce((F.size(alone) == 1) & (followed["z"] == "1"), F.lit(False))
    return (
        F.when(text.isNull() | text.rlike(_BLANK), "missing")
        .when(~one_value, "malformed")
        .when(text.rlike(r"^\s*\{"), "object")
        .otherwise("not_object")
    )


def _plain_escapes(text: Column) -> Column:
    """JSON text without backslashes before quotes or backslashes, and without half characters."""
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    for half in _HALF_ESCAPES:
        plain = F.regexp_replace(plain, half, r"\\ufffd")
    return plain


def typed_members(text: Column) -> Column:
    """The members of a strict JSON object as an array of (name, value), with types told apart.

    In names and in strings, ``'`` comes first. Other values stand as they do in the text: numbers with
    every digit, ``true``, ``false``, objects and arrays; null is NULL. Repeated names stay, in order.

    To get there, the text is marked before Spark reads it. Without escaped quotes, every
    string ends at the next quote; so strings get their mark, and numbers become strings without one.
    """
    marked = F.regexp_replace(_plain_escapes(text), r'"([^"]*+)"', "\"'$1\"")
    quoted = F.regexp_replace(marked, r'"([^"]*+)"|(-?[0-9][-+.0-9eE]*+)', '"$1$2"')
    return F.map_entries(F.from_json(quoted, "map<string,string>", STRICT_JSON))


def once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def last_member(members: Column, name: str, any_case: bool = False) -> Column:
    """The value of the last member of this name among ``typed_members``."""
    fold = F.lower if any_case else (lambda key: key)
    return F.try_element_at(F.filter(members, lambda m: fold(m["key"]) == "'" + name), F.lit(-1))["value"]


def is_text(value: Column) -> Column:
    """Whether a value of ``typed_members`` is a string."""
    return F.coalesce(value.startswith("'"), F.lit(False))


def token_request_fields(text: Column) -> Column:
    """(valid, ip, ts) of a token request body.

    Names match in any letter case and the last occurrence wins. Strings and
    numbers (as their JSON text) are taken; null is absent; an object, array
    or boolean makes the body invalid.
    """
    usable = json_kind(text) == "object"

    def fields(found: Column) -> Column:
        valid = found["usable"]
        for name in ("ip", "ts"):
            valid = valid & (found[name].isNull() | found[name].rlike("^['0-9-]"))
        return F.struct(valid.alias("valid"), *(F.regexp_replace(found[name], "^'", "").alias(name) for name in ("ip", "ts")))

    def members(all_members: Column) -> Column:
        ip, ts = (last_member(all_members, name, any_case=True) for name in ("ip", "timestamp"))
        return once(F.struct(usable.alias("usable"), ip.alias("ip"), ts.alias("ts")), fields)

    return once(typed_members(text), members)


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s: str) -> str:
    return _escape_text(s).replace('"', "&quot;")


def _scalar(value) -> str:
    if value is True:
        return "true"
    if value is False:
        return "false"
    if value is None:
        return ""
    if isinstance(value, list):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return value


_NAME_START = (
    "A-Z_a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c-\u200d"
    "\u2070-\u218f\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
_NOT_IN_NAME = re.compile(f"^[^{_NAME_START}]|[^{_NAME_START}0-9.\u00b7\u0300-\u036f\u203f-\u2040-]")


def xml_name(key: str) -> str:
    """A member's name as an XML name; characters XML forbids there as _xHHHH_."""
    return _NOT_IN_NAME.sub(lambda found: f"_x{ord(found[0]):04X}_", whole_text(key)) or "_"


def _render(name: str, value) -> str:
    """A value as XML elements. Nesting takes no recursion, so depth is no limit."""
    out: list[str] = []
    todo: list = [(name, value)]  # next one last; texts are ready to be written
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            out.append(item)
            continue
        key, value = item
        tag = xml_name(key)
        if isinstance(value, _Obj):
            attributes = {xml_name(k[1:]): v for k, v in value if k.startswith("@")}
            opening = tag + "".join(f' {k}="{_escape_attr(_scalar(v))}"' for k, v in attributes.items())
            members = [(k, v) for k, v in value if not k.startswith("@")]
            if not members:
                out.append(f"<{opening} />")
                continue
            out.append(f"<{opening}>")
            todo.append(f"</{tag}>")
            todo.extend(_escape_text(_scalar(v)) if k == "#text" else (k, v) for k, v in reversed(members))
        elif isinstance(value, list):
            todo.extend((key, one) for one in reversed(value))
        elif value is None:
            out.append(f"<{tag} />")
        else:
            out.append(f"<{tag}>{_escape_text(_scalar(value))}</{tag}>")
    return "".join(out)


INVALID_LEAD_XML = "<error>Invalid lead JSON</error>"


def lead_xml(text) -> str:
    """The XML document posted downstream for a lead body.

    Members become elements under <root> in source order; arrays repeat their
    element; null and {} give an empty element; '@name' members become
    attributes (the last one of a name counts) and '#text' the element's text.
    A body that is not a strict
    JSON object gives the fixed error document.
    """
    if text is None:
        return INVALID_LEAD_XML
    try:
        value = _loads_pairs(text)
        return whole_text(_render("root", value)) if isinstance(value, _Obj) else INVALID_LEAD_XML
    except (ValueError, RecursionError):
        return INVALID_LEAD_XML


@pandas_udf(_STRING)
def lead_xml_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lead_xml)


lead_xml_udf = lead_xml_udf.asNondeterministic()


def lead_source(text: Column) -> Column:
    """Id.Source of a lead body when the body and Id are objects and Source a string."""
    ident = last_member(typed_members(text), "Id")
    # The text of a nested object is marked already.
    inner = F.map_entries(F.from_json(F.when(ident.startswith("{"), ident), "map<string,string>", STRICT_JSON))
    source = last_member(inner, "Source")
    return F.when((json_kind(text) == "object") & is_text(source), F.substring(source, 2, 2**31 - 1))


def response_fields(text: Column) -> Column:
    """(kind, status, has_message, message) of a recorded response body.

    kind is 'object', 'string', 'other' (other JSON) or 'text' (not JSON). ``status`` is
    an object's member if that is a string. ``message`` is a string's text, or an object's
    member, printed as the retry job has always logged it: None, True and False for
    null and booleans, numbers and nested values as JSON.
    """
    def members(all_members: Column) -> Column:
        named = F.exists(all_members, lambda m: m["key"] == "'message").alias("named")
        return F.struct(last_member(all_members, "status").alias("status"), last_member(all_members, "message").alias("message"), named)

    def fields(found: Column) -> Column:
        form, status, message = found["form"], found["of"]["status"], found["of"]["message"]
        printed = (
            F.when(message.isNull(), "None")
            .when(message.isin("true", "false"), F.initcap(message))
            .when(is_text(message), F.substring(message, 2, 2**31 - 1))
            .otherwise(as_read)
        )
        is_string = (form == "not_object") & text.rlike(r'^\s*"')
        has_message = F.coalesce((form == "object") & found["of"]["named"], F.lit(False))
        return F.struct(
            F.when(form == "object", "object").when(is_string, "string").when(form == "not_object", "other").otherwise("text").alias("kind"),
            F.when((form == "object") & is_text(status), F.substring(status, 2, 2**31 - 1)).alias("status"),
            has_message.alias("has_message"),
            F.when(is_string, as_text).when(has_message, printed).alias("message"),
        )

    as_text = F.from_json(F.concat(F.lit('{"v":'), _plain_escapes(text), F.lit("}")), "v string", STRICT_JSON)["v"]
    read = F.map_entries(F.from_json(text, "map<string,string>", STRICT_JSON))
    as_read = F.try_element_at(F.filter(read, lambda m: m["key"] == "message"), F.lit(-1))["value"]
    return once(F.struct(json_kind(text).alias("form"), once(typed_members(text), members).alias("of")), fields)
