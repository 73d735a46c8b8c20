"""Strict JSON record checks with Spark's VARIANT type.

``from_json`` is lenient: it turns the number 5 into the string "5" and the text "36" into the
int 36. Record types here are strict, so the text is parsed once with ``try_parse_json`` and each
field's JSON type is read with ``schema_of_variant``. All of it runs in the JVM.

A field spec is ``(name, kind, required)`` with kind one of ``string``, ``boolean``, ``int`` and
``long``. An integral field accepts any JSON number with no fractional part (``36.0`` is 36);
quoted numbers are the wrong type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_BOUNDS = (-2147483648, 2147483647)
LONG_BOUNDS = (-9223372036854775808, 9223372036854775807)

# Errors in the order they are checked; a record gets the first that applies.
ERROR_ORDER = ("malformed", "missing_field", "wrong_type", "out_of_range")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")
_MARK = "end-of-value-5b1c7e0a"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # string | boolean | int | long
    required: bool = True
    null_ok: bool = False  # an explicit JSON null is accepted (only for optional fields)


def wrapped(text: Column | str) -> Column:
    """The text parsed inside ``[text,mark]``.

    The parser stops after the first complete value and ignores what follows, so ``{..}{..}``
    would parse as its first object. Inside the array, a second value without a comma makes the
    whole text invalid, and a text that goes on after a comma or closes the array itself has
    something else in second place, so the text is exactly one JSON value when the mark is there.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{_MARK}"]')))


def single_value(w: Column) -> Column:
    """The one JSON value held by ``wrapped(text)``, or null when the text is not exactly one value."""
    ok = F.try_variant_get(w, "$[1]", "string") == F.lit(_MARK)
    return F.when(ok, F.variant_get(w, "$[0]", "variant"))


def with_parsed(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the VARIANT of the text, null when it is null or not exactly one JSON value.
    The text is parsed once (the wrapped parse is its own projection step)."""
    return df.withColumn("__jwrap", wrapped(text_col)).withColumn(out_col, single_value(F.col("__jwrap"))).drop(
        "__jwrap")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _path(name: str) -> str:
    return "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"


def _jtype(v: Column, name: str) -> Column:
    """JSON type name of a field: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(v, _path(name), "variant"))


def _exact_number(v: Column, name: str) -> Column:
    # decimal(38,18) holds every long exactly and keeps 18 fractional digits for the integral test.
    return F.try_variant_get(v, _path(name), "decimal(38,18)")


def with_checked_record(df: DataFrame, text_col: str, fields: list[Field], error_col: str = "error",
                        prefix: str = "") -> DataFrame:
    """Adds ``error`` and one typed column per field (named ``prefix + name``) to ``df``.

    The work is staged so that no expression is evaluated twice per row: the text is parsed once,
    each field's JSON type (and exact number) is read once, then the flags, the error and the
    values are derived from those columns.
    """
    tmp = "__json_v"
    d = with_parsed(df, text_col, tmp)
    return with_checked_variant(d, tmp, fields, error_col, prefix).drop(tmp)


def with_checked_variant(df: DataFrame, v_col: str, fields: list[Field], error_col: str = "error",
                         prefix: str = "") -> DataFrame:
    """As ``with_checked_record`` for a column that already holds the parsed VARIANT."""
    v = F.col(v_col)
    stage = {"__jchk_obj": is_object(v)}
    for f in fields:
        stage[f"__jchk_t_{f.name}"] = _jtype(v, f.name)
        if f.kind in ("int", "long"):
            stage[f"__jchk_d_{f.name}"] = _exact_number(v, f.name)
    d = df.withColumns(stage)
    flags = {}
    for f in fields:
        t = F.col(f"__jchk_t_{f.name}")
        absent, is_null = t.isNull(), t == F.lit("VOID")
        present = ~absent & ~is_null
        missing = (absent | is_null) if f.required else F.lit(False)
        out = F.lit(False)
        if f.kind == "string":
            bad = present & (t != F.lit("STRING"))
        elif f.kind == "boolean":
            bad = present & (t != F.lit("BOOLEAN"))
        elif f.kind in ("int", "long"):
            lo, hi = INT_BOUNDS if f.kind == "int" else LONG_BOUNDS
            num = F.col(f"__jchk_d_{f.name}")
            numeric = t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")
            # Parsing drops trailing zeros (36.0 is DECIMAL(2,0)), so a decimal is integral exactly
            # when its scale is 0; exponent forms arrive as DOUBLE and are tested before they are
            # rounded to a decimal, which would turn 1e-20 into 0.
            exact = F.try_variant_get(v, _path(f.name), "double")
            integral = (F.when(t.startswith("DECIMAL"), t.endswith(",0)"))
                        .when(t.isin(*_FLOAT_TYPES), exact % 1 == 0).otherwise(F.lit(True)))
            bad = present & (~numeric | ~F.coalesce(integral, F.lit(False)))
            out = present & ~bad & ~(num.isNotNull() & (num >= F.lit(lo)) & (num <= F.lit(hi)))
        else:
            raise ValueError(f"unknown field kind {f.kind!r}")
        if not f.required and not f.null_ok:
            bad = bad | is_null
        flags[f"__jchk_m_{f.name}"] = missing
        flags[f"__jchk_w_{f.name}"] = bad
        flags[f"__jchk_o_{f.name}"] = out
    d = d.withColumns(flags)

    def any_of(kind: str) -> Column:
        cols = [F.col(f"__jchk_{kind}_{f.name}") for f in fields]
        res = cols[0]
        for c in cols[1:]:
            res = res | c
        return res

    d = d.withColumn(error_col, F.when(~F.col("__jchk_obj"), F.lit("malformed"))
                     .when(any_of("m"), F.lit("missing_field"))
                     .when(any_of("w"), F.lit("wrong_type"))
                     .when(any_of("o"), F.lit("out_of_range")))
    ok = F.col(error_col).isNull()
    values = {}
    for f in fields:
        present = F.col(f"__jchk_t_{f.name}").isNotNull() & (F.col(f"__jchk_t_{f.name}") != F.lit("VOID"))
        if f.kind in ("int", "long"):
            val = F.col(f"__jchk_d_{f.name}").cast(f.kind)
        else:
            val = F.variant_get(v, _path(f.name), f.kind)
        values[prefix + f.name] = F.when(ok & present, val)
    d = d.withColumns(values)
    temps = [c for c in d.columns if c.startswith("__jchk_")]
    return computed_once(d.drop(*temps), [error_col] + list(values))


def computed_once(df: DataFrame, cols: list[str]) -> DataFrame:
    """Passes ``cols`` through a one-row generator so they are evaluated once per row.

    Catalyst pushes a filter below the projections that compute its columns by substituting their
    definitions, which would evaluate an expensive check again inside the filter. A filter on a
    generator's output cannot move below the generator, so a later ``where`` on these columns runs
    on the computed values. ``inline_outer`` of a one-element array emits exactly one row.
    """
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, F.inline_outer(F.array(F.struct(*[F.col(c) for c in cols]))))


# Record types used by the person and counter topics and the create requests.
PERSON_FIELDS = [
    Field("id", "string"),
    Field("name", "string"),
    Field("age", "int"),
    Field("married", "boolean", required=False, null_ok=True),
    Field("children", "int", required=False),
]
NUMBER_FIELDS = [Field("nr", "int")]
UPDATE_FIELDS = [Field("name", "string"), Field("count", "int")]


# --- the same checks in DuckDB SQL, for reference queries ------------------------------------------

def duckdb_check(j: str, fields: list[Field]) -> tuple[str, dict[str, str]]:
    """SQL for the record error and typed field values of JSON text ``j`` (already null when invalid)."""
    miss, wrong, out, vals = [], [], [], {}
    for f in fields:
        p = f"'{_path(f.name)}'"
        t = f"json_type({j}, {p})"
        present = f"({t} IS NOT NULL AND {t} <> 'NULL')"
        if f.required:
            miss.append(f"({t} IS NULL OR {t} = 'NULL')")
        if f.kind in ("string", "boolean"):
            want = "VARCHAR" if f.kind == "string" else "BOOLEAN"
            bad = f"({present} AND {t} <> '{want}')"
            ok_val = (f"json_extract_string({j}, {p})" if f.kind == "string"
                      else f"CAST(json_extract_string({j}, {p}) AS BOOLEAN)")
            rng = "false"
        else:
            lo, hi = INT_BOUNDS if f.kind == "int" else LONG_BOUNDS
            num = f"CAST(json_extract_string({j}, {p}) AS DOUBLE)"
            dec = f"TRY_CAST(json_extract_string({j}, {p}) AS DECIMAL(38,0))"
            bad = (f"({present} AND NOT ({t} IN ('BIGINT', 'UBIGINT') OR "
                   f"({t} = 'DOUBLE' AND isfinite({num}) AND {num} = floor({num})) OR ({t} = 'DOUBLE' AND NOT isfinite({num}))))")
            inr = (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN {dec} BETWEEN {lo} AND {hi} "
                   f"ELSE {num} BETWEEN {float(lo)} AND {float(hi)} AND {num} < {float(hi)} + 1 END)")
            rng = f"({present} AND NOT {bad} AND NOT coalesce({inr}, false))"
            ok_val = (f"CAST(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN {dec} ELSE CAST({num} AS DECIMAL(38,0)) END "
                      f"AS {'INTEGER' if f.kind == 'int' else 'BIGINT'})")
        if not f.required and not f.null_ok:
            bad = f"({bad} OR {t} = 'NULL')"
        wrong.append(bad)
        out.append(rng)
        vals[f.name] = ok_val
    err = (f"CASE WHEN {j} IS NULL OR json_type({j}) <> 'OBJECT' THEN 'malformed' "
           f"WHEN {' OR '.join(miss) if miss else 'false'} THEN 'missing_field' "
           f"WHEN {' OR '.join(wrong)} THEN 'wrong_type' "
           f"WHEN {' OR '.join(out)} THEN 'out_of_range' END")
    return err, {k: f"CASE WHEN ({err}) IS NULL THEN {v} END" for k, v in vals.items()}
