"""Strict parsing of feed messages as Spark column expressions.

A message is parsed once into a VARIANT and every check reads that value, so
validation and binding stay inside whole-stage codegen with no Python in the
data path.  The checks are those of a schema closed to unknown keys:

* ``null_value``       the record has no value;
* ``malformed_json``   the text is not one JSON document (bad syntax, single
                        quotes, empty text, a key repeated in one object);
                        text after a complete document is ignored;
* ``unknown_field``    a key outside the allowed set at the root, in
                        ``metadata``, in ``body`` or in any quote
                        (case-sensitive);
* ``type_mismatch``    a container of the wrong kind, a text field holding an
                        object or array, or a ``Scheme Code`` that is boolean,
                        non-numeric text or outside 32 bits;
* ``missing_payload``  the root, ``body`` or ``payload`` is absent or null;
* ``null_element``     the payload holds a null.

The first reason that applies wins.  One bad quote rejects its whole message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from navlake.functions.names import sanitized_names
from navlake.schemas import BODY_KEYS, METADATA_KEYS, QUOTE_COLUMNS, QUOTE_KEYS, ROOT_KEYS


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_array(items: Sequence[str]) -> str:
    return "array(" + ", ".join(_sql_str(i) for i in items) + ")"


def _absent(x: str) -> str:
    """A member that is missing (SQL null) or JSON null."""
    return f"({x} IS NULL OR is_variant_null({x}))"


def _as_object(x: str) -> str:
    return f"try_variant_get({x}, '$', 'map<string,variant>')"


def _as_array(x: str) -> str:
    return f"try_variant_get({x}, '$', 'array<variant>')"


def _is_container(x: str) -> str:
    return f"coalesce(substr(schema_of_variant({x}), 1, 5) IN ('OBJEC', 'ARRAY'), false)"


def _extra_keys(obj: str, allowed: Sequence[str]) -> str:
    return f"size(array_except(map_keys({obj}), {_sql_array(allowed)})) > 0"


def scheme_code_sql(x: str) -> str:
    """Scheme Code coercion; NULL means the value cannot be an int.

    Absent, JSON null or blank text give 0; integer text is converted; a
    fractional number is truncated toward zero; booleans, containers,
    non-numeric text and values outside 32 bits give NULL.
    """
    s = f"regexp_replace(try_variant_get({x}, '$', 'string'), '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '')"
    return (
        f"CASE WHEN {_absent(x)} THEN 0 "
        f"WHEN schema_of_variant({x}) = 'STRING' THEN "
        f"  CASE WHEN {s} = '' THEN 0 "
        f"       WHEN {s} RLIKE '^[+-]?[0-9]+$' THEN try_cast({s} AS INT) END "
        f"WHEN schema_of_variant({x}) = 'BOOLEAN' OR {_is_container(x)} THEN CAST(NULL AS INT) "
        f"ELSE try_variant_get({x}, '$', 'int') END"
    )


def _text_sql(x: str) -> str:
    """A text field: strings as they are, numbers and booleans as JSON text."""
    return f"try_variant_get({x}, '$', 'string')"


class ParsedMessage:
    """Column expressions over a message text, staged for one parse.

    Use :meth:`stages` to add the intermediate columns in order (each stage
    may refer only to the columns of earlier stages), then :meth:`reason`,
    :meth:`n_quotes` and :meth:`bound_quotes` over the last stage.

    ``text_fields`` are further optional text keys of a quote, checked and bound
    like the others; ``extra_quote_keys`` are accepted with any value and not bound.
    """

    def __init__(
        self, text_col: str = "text", extra_quote_keys: Sequence[str] = (), prefix: str = "_m_", text_fields: Sequence[str] = ()
    ):
        self.text = text_col
        self.p = prefix
        self.fields = dict(zip(QUOTE_KEYS, QUOTE_COLUMNS)) | dict(zip(text_fields, sanitized_names(text_fields)))
        self.allowed_quote_keys = tuple(self.fields) + tuple(k for k in extra_quote_keys if k not in self.fields)

    def c(self, name: str) -> str:
        return f"`{self.p}{name}`"

    def stages(self) -> list[dict[str, Column]]:
        c = self.c
        return [
            {f"{self.p}v": F.expr(f"try_parse_json(`{self.text}`)")},
            {f"{self.p}root": F.expr(_as_object(c("v")))},
            {
                f"{self.p}md": F.expr(f"try_element_at({c('root')}, 'metadata')"),
                f"{self.p}body": F.expr(f"try_element_at({c('root')}, 'body')"),
            },
            {
                f"{self.p}md_obj": F.expr(_as_object(c("md"))),
                f"{self.p}body_obj": F.expr(_as_object(c("body"))),
            },
            {f"{self.p}payload": F.expr(f"try_element_at({c('body_obj')}, 'payload')")},
            {f"{self.p}items": F.expr(_as_array(c("payload")))},
            {f"{self.p}quotes": F.expr(f"transform({c('items')}, e -> {_as_object('e')})")},
        ]

    def stage_names(self) -> list[str]:
        return [n for s in self.stages() for n in s]

    def reason_sql(self) -> str:
        c = self.c
        quote_known = _sql_array(tuple(self.fields))
        unknown = (
            f"{c('root')} IS NOT NULL AND ("
            f"{_extra_keys(c('root'), ROOT_KEYS)} "
            f"OR coalesce({_extra_keys(c('md_obj'), METADATA_KEYS)}, false) "
            f"OR coalesce({_extra_keys(c('body_obj'), BODY_KEYS)}, false) "
            f"OR coalesce(exists({c('quotes')}, q -> q IS NOT NULL AND "
            f"{_extra_keys('q', self.allowed_quote_keys)}), false))"
        )
        code = scheme_code_sql("try_element_at(q, 'Scheme Code')")
        bad_quote = (
            f"exists(map_entries(q), kv -> array_contains({quote_known}, kv.key) AND "
            f"{_is_container('kv.value')}) "
            f"OR ({code}) IS NULL"
        )
        mismatch = (
            f"(NOT {_absent(c('v'))} AND {c('root')} IS NULL) "
            f"OR (NOT {_absent(c('md'))} AND {c('md_obj')} IS NULL) "
            f"OR coalesce(exists(map_values({c('md_obj')}), x -> {_is_container('x')}), false) "
            f"OR (NOT {_absent(c('body'))} AND {c('body_obj')} IS NULL) "
            f"OR (NOT {_absent(c('payload'))} AND {c('items')} IS NULL) "
            f"OR coalesce(exists({c('items')}, e -> NOT {_absent('e')} AND {_as_object('e')} IS NULL), false) "
            f"OR coalesce(exists({c('quotes')}, q -> q IS NOT NULL AND ({bad_quote})), false)"
        )
        missing = f"{_absent(c('v'))} OR {_absent(c('body'))} OR {_absent(c('payload'))}"
        null_element = f"exists({c('items')}, e -> {_absent('e')})"
        return (
            f"CASE WHEN `{self.text}` IS NULL THEN 'null_value' "
            f"WHEN {c('v')} IS NULL THEN 'malformed_json' "
            f"WHEN {unknown} THEN 'unknown_field' "
            f"WHEN {mismatch} THEN 'type_mismatch' "
            f"WHEN {missing} THEN 'missing_payload' "
            f"WHEN {null_element} THEN 'null_element' END"
        )

    def reason(self) -> Column:
        return F.expr(self.reason_sql())

    def n_quotes(self, reason_col: str = "reason") -> Column:
        return F.expr(f"CASE WHEN `{reason_col}` IS NULL THEN size({self.c('items')}) END").cast("int")

    def bound_quotes(self, reason_col: str = "reason") -> Column:
        """Array of typed quote structs for accepted messages, NULL otherwise."""
        fields = [f"'pos', i"]
        for key, col in self.fields.items():
            member = f"try_element_at(q, {_sql_str(key)})"
            if key == "Scheme Code":
                fields.append(f"'{col}', {scheme_code_sql(member)}")
            else:
                fields.append(f"'{col}', {_text_sql(member)}")
        struct = "named_struct(" + ", ".join(fields) + ")"
        return F.expr(
            f"CASE WHEN `{reason_col}` IS NULL THEN transform({self.c('quotes')}, (q, i) -> {struct}) END"
        )

    def metadata_source(self) -> Column:
        """metadata.source when it is text, else NULL."""
        return F.expr(
            f"CASE WHEN schema_of_variant(try_element_at({self.c('md_obj')}, 'source')) = 'STRING' "
            f"THEN try_variant_get(try_element_at({self.c('md_obj')}, 'source'), '$', 'string') END"
        )
