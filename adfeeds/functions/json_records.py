"""Validate loosely typed JSON ad records and conform them to the raw table.

Everything here is built from Spark's JSON and variant expressions, so it runs
inside whole-stage code generation and parses each record once into a
variant. Rules applied to every record:

* the text must hold exactly one JSON value (surrounding JSON white space is
  fine) and that value must be an object;
* no key may appear twice, and every key must be a raw-table column name
  (case-sensitive);
* an absent key or JSON ``null`` gives a SQL null;
* text columns take a string unchanged or a number as its text;
* ``Impressions`` and ``Clicks`` take an integer or a string of an optional
  ``-`` and digits, within BIGINT;
* ``Revenue`` takes a number or numeric string with at most 9 fraction
  digits, kept exactly as DECIMAL(38,9);
* booleans, objects and arrays are bad values.

The first failing rule names the reject reason: ``syntax``, ``not_object``,
``duplicate_key``, ``unknown_field`` or ``bad_value``.

Spark's variant parser refuses duplicate keys and raw control characters,
but tolerates trailing text after the first value. :func:`one_value` closes
that gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfeeds.schema import RAW_COLUMNS, RAW_SCHEMA

TEXT_FIELDS = ("SiteTag", "Type", "Products", "Salesperson", "SalespersonId", "Date")
INTEGER_FIELDS = ("Impressions", "Clicks")

# Reject reasons, in the order they are tested.
SYNTAX = "syntax"
NOT_OBJECT = "not_object"
DUPLICATE_KEY = "duplicate_key"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
ENCODING = "encoding"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")
_INTEGER_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]{1,9})?\z"
_WRITTEN_REVENUE = r'"Revenue"[ \t\r\n]*:[ \t\r\n]*(-?[0-9.]+([eE][-+]?[0-9]+)?)'
# Numbers that a variant keeps as a double: with an exponent, or with very many digits.
INEXACT_NUMBER = r"[0-9][eE][-+]?[0-9]|[0-9.]{38}"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def one_value(text: str) -> str:
    """SQL test that the string ``text`` (a SQL expression) holds exactly one JSON value.

    The text becomes the first element of an array whose second is the text's own hash. If
    a bracket in the text closes that array early, or a comma adds to it, the hash is no
    longer the second element.
    """
    hashed = f"string(xxhash64({text}))"
    return f"coalesce(get_json_object(concat('[', {text}, ',', {hashed}, ']'), '$[1]') = {hashed}, false)"


def _q(name: str) -> str:
    return f"`{name}`"


class _FieldSql:
    """SQL text for the kind tests and value of one top-level field.

    ``_x_<name>`` (the field as a variant), ``_y_<name>`` (its type name) and
    ``_s_<name>`` (its text form) are columns computed once per row by
    :func:`_add_field_columns`, so these tests stay cheap.
    """

    def __init__(self, name: str):
        x, y, s = _q(f"_x_{name}"), _q(f"_y_{name}"), _q(f"_s_{name}")
        self.x, self.s = x, s
        self.absent = f"({x} IS NULL)"
        self.is_null = f"({y} = 'VOID')"
        self.is_text = f"({y} = 'STRING')"
        ints = ", ".join(f"'{t}'" for t in _INTEGER_TYPES)
        floats = ", ".join(f"'{t}'" for t in _FLOAT_TYPES)
        self.is_integer = f"({y} IN ({ints}))"
        self.is_float = f"coalesce({y} IN ({', '.join(repr(t) for t in _FLOAT_TYPES)}), false)"
        self.is_number = f"({self.is_integer} OR startswith({y}, 'DECIMAL') OR {y} IN ({floats}))"
        self.missing = f"({self.absent} OR {self.is_null})"

    def text_value(self) -> tuple[str, str]:
        value = f"CASE WHEN {self.is_text} OR {self.is_number} THEN {self.s} END"
        bad = f"NOT ({self.missing} OR {self.is_text} OR {self.is_number})"
        return value, bad

    def _checked(self, value: str, ref: str | None) -> tuple[str, str]:
        """A present field is bad when its conformed value (``ref``, or ``value`` itself) is null."""
        return value, f"(NOT {self.missing} AND {ref or '(' + value + ')'} IS NULL)"

    def integer_value(self, ref: str | None = None) -> tuple[str, str]:
        value = (
            f"CASE WHEN {self.is_integer} THEN try_variant_get({self.x}, '$', 'bigint') "
            f"WHEN {self.is_text} AND {self.s} RLIKE r'{_INTEGER_TEXT}' THEN try_cast({self.s} AS BIGINT) END"
        )
        return self._checked(value, ref)

    def decimal_value(self, ref: str | None = None, text: str | None = None) -> tuple[str, str]:
        """Doubles are read from ``text``, the record as written; without it they are bad values."""
        value = (
            f"CASE WHEN NOT {self.is_float} AND ({self.is_number} OR {self.is_text}) AND {self.s} RLIKE r'{_DECIMAL_TEXT}' "
            f"THEN try_cast({self.s} AS DECIMAL(38,9)) "
        )
        if text:
            written = f"regexp_extract({text}, r'{_WRITTEN_REVENUE}', 1)"
            exponent = f"coalesce(try_cast(regexp_extract({written}, '[eE](.+)', 1) AS INT), 0)"
            places = f"length(regexp_extract({written}, '[.]([0-9]+)', 1)) - {exponent}"
            value += f"WHEN {self.is_float} AND {places} <= 9 THEN try_cast({written} AS DECIMAL(38,9)) "
        value += "END"
        return self._checked(value, ref)

    def timestamp_value(self, ref: str | None = None) -> tuple[str, str]:
        value = (
            f"CASE WHEN {self.is_text} AND {self.s} RLIKE r'{_TIMESTAMP_TEXT}' "
            f"THEN try_to_timestamp(concat({self.s}, 'Z'), 'yyyy-MM-dd HH:mm:ssX') END"
        )
        return self._checked(value, ref)

    def conformed(
        self, name: str, keep_source_fields: bool, ref: str | None = None, text: str | None = None
    ) -> tuple[str, str]:
        """(value, bad) SQL for the field under the record rules.

        ``ref`` names the computed value, ``text`` the record as written.
        """
        if name in INTEGER_FIELDS:
            return self.integer_value(ref)
        if name == "Revenue":
            return self.decimal_value(ref, text)
        if name == "LastUpdatedTime":
            return self.timestamp_value(ref) if keep_source_fields else ("NULL", self.text_value()[1])
        if name == "SourceSystem" and not keep_source_fields:
            return "NULL", self.text_value()[1]
        return self.text_value()


def _add_field_columns(df: DataFrame, parsed: str, names) -> DataFrame:
    """Add, per field, its variant value, its type name and its text form as columns."""
    df = df.selectExpr("*", *[f"variant_get({_q(parsed)}, '$.{n}', 'variant') AS {_q('_x_' + n)}" for n in names])
    return df.selectExpr(
        "*",
        *[f"schema_of_variant({_q('_x_' + n)}) AS {_q('_y_' + n)}" for n in names],
        *[f"try_variant_get({_q('_x_' + n)}, '$', 'string') AS {_q('_s_' + n)}" for n in names],
    )


def _field_column_names(names) -> list[str]:
    return [f"_{k}_{n}" for n in names for k in ("x", "y", "s")]


def field_kinds(df: DataFrame, parsed: str, names) -> DataFrame:
    """Add ``_kind_<name>`` per field: absent, null, number, text or invalid.

    ``number`` and ``text`` mean a value the conforming rules accept for that
    field; anything else present is ``invalid``.
    """
    df = _add_field_columns(df, parsed, names)
    kinds = []
    for name in names:
        f = _FieldSql(name)
        _, bad = f.conformed(name, keep_source_fields=True)
        kinds.append(
            f"CASE WHEN {f.absent} THEN 'absent' WHEN {f.is_null} THEN 'null' WHEN {bad} THEN 'invalid' "
            f"WHEN {f.is_number} THEN 'number' ELSE 'text' END AS {_q('_kind_' + name)}"
        )
    drop = set(_field_column_names(names))
    keep = [_q(c) for c in df.columns if c not in drop]
    return df.selectExpr(*keep, *kinds)


def object_keys(parsed: Column, text: Column | None) -> Column:
    """Top-level keys of an object, duplicates included where the parser refused them."""
    from_variant = F.map_keys(F.try_variant_get(parsed, "$", "map<string,variant>"))
    if text is None:
        return from_variant
    return F.when(parsed.isNotNull(), from_variant).otherwise(F.json_object_keys(text))


def decode_objects(
    df: DataFrame,
    text: str | None,
    *,
    parsed: str | None = None,
    keep_source_fields: bool = False,
    error_col: str = "_error",
) -> DataFrame:
    """Append ``error_col`` and the eleven typed raw columns to ``df``.

    ``text`` names a string column holding one JSON document per row. Instead,
    ``parsed`` may name a variant column already parsed (an element of an
    accepted JSON array), in which case ``text`` may be None.

    With ``keep_source_fields`` the record's own ``SourceSystem`` (as text) and
    ``LastUpdatedTime`` (``yyyy-MM-dd HH:mm:ss`` read as UTC) are conformed and
    kept; otherwise they are only checked for type and come out null, ready to
    be overwritten by the feed label and the run clock. Rejected rows carry a
    reason in ``error_col`` and nulls in all eleven columns.

    The steps are a few projections whose expressions are generated as SQL
    text, each computing values the next one reuses (the parsed variant, each
    field's value, type and text), so nothing is evaluated twice.
    """
    passthrough = [c for c in df.columns]
    if parsed is None:
        if text is None:
            raise ValueError("decode_objects needs a text or a parsed column")
        t = _q(text)
        df = df.selectExpr("*", f"try_parse_json({t}) AS _v")
        v = "_v"
        single = one_value(t)
        is_object = f"(regexp_extract({t}, r'(?s)^[ \\t\\r\\n]*(.)', 1) = '{{')"
        keys = (
            f"CASE WHEN {single} AND {is_object} THEN CASE WHEN _v IS NOT NULL "
            f"THEN map_keys(try_variant_get(_v, '$', 'map<string,variant>')) ELSE json_object_keys({t}) END END"
        )
    else:
        v = parsed
        single = "true"
        keys = f"map_keys(try_variant_get({_q(parsed)}, '$', 'map<string,variant>'))"
        is_object = "(_keys IS NOT NULL)"
    df = df.selectExpr("*", f"{keys} AS _keys")
    df = _add_field_columns(df, v, RAW_COLUMNS)

    values, bads = {}, []
    for name in RAW_COLUMNS:
        # Checks refer to the computed value's column, so each value is computed once.
        value, bad = _FieldSql(name).conformed(name, keep_source_fields, _q("_val_" + name), _q(text) if text else None)
        values[name] = value
        bads.append(f"coalesce({bad}, false)")
    df = df.selectExpr("*", *[f"{values[c]} AS {_q('_val_' + c)}" for c in RAW_COLUMNS])
    raw_list = ", ".join(f"'{c}'" for c in RAW_COLUMNS)
    # A key repeated inside a value makes the parser refuse the record, but only the value is bad.
    nested = f"exists(_keys, k -> get_json_object({_q(text)}, concat('$[\\'', k, '\\']')) RLIKE '^[{{\\\\[]')" if text else "false"
    reason = (
        f"CASE WHEN NOT {single} THEN '{SYNTAX}' "
        f"WHEN NOT {is_object} THEN '{NOT_OBJECT}' "
        f"WHEN {_q(v)} IS NULL AND size(_keys) != size(array_distinct(_keys)) THEN '{DUPLICATE_KEY}' "
        f"WHEN {_q(v)} IS NULL AND NOT ({nested}) THEN '{SYNTAX}' "
        f"WHEN size(array_except(_keys, array({raw_list}))) > 0 THEN '{UNKNOWN_FIELD}' "
        f"WHEN {_q(v)} IS NULL THEN '{BAD_VALUE}' "
        f"WHEN {' OR '.join(bads)} THEN '{BAD_VALUE}' END"
    )
    df = df.selectExpr("*", f"{reason} AS {_q(error_col)}")
    ok = f"{_q(error_col)} IS NULL"
    out_cols = [_q(c) for c in passthrough if c not in RAW_COLUMNS] + [_q(error_col)]
    typed = [
        f"CAST(CASE WHEN {ok} THEN {_q('_val_' + c)} END AS {_raw_type(c)}) AS {_q(c)}" for c in RAW_COLUMNS
    ]
    return fence(df.selectExpr(*out_cols, *typed))


def fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed into the decoding projections.

    Catalyst pushes a filter on a computed column (such as ``_error IS NULL``)
    below the projection that computes it by inlining the expression, which
    would evaluate the whole decode twice. A one-element ``inline`` is a
    Generate node, which such filters cannot pass; it costs one struct per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _raw_type(name: str) -> str:
    return RAW_SCHEMA[name].dataType.simpleString()


def utf8_text(payload: Column) -> Column:
    """The payload bytes as a string when they are valid UTF-8, else null."""
    as_string = payload.cast("string")
    return F.when(F.is_valid_utf8(as_string), as_string)
