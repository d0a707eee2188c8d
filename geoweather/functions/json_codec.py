"""Strict JSON decoding and encoding of message payloads.

Spark's ``from_json`` is lenient in two ways a message consumer must not be:
it ignores unknown fields, and it cannot accept a number sent as a quoted
string.  The strict decoder therefore

1. reads the outermost keys with ``json_object_keys`` (null for anything that
   is not a JSON object) and rejects keys outside the record, case-sensitively;
2. parses every field as text with ``from_json`` and a declared all-string
   schema (numbers come back as their digits, quoted or not);
3. validates and casts number fields with an explicit pattern.

It returns the typed columns and a ``reason`` column: null for an accepted
payload, otherwise the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rejection reasons, in the order they are checked.
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"

# A decimal number as JSON or a quoted string may spell it.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
SEAL = "__seal"


def _text_schema(record) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True) for name, _ in record])


def _seal(payload: Column) -> Column:
    return F.hex(F.xxhash64(payload))


def _parse(payload: Column, record) -> Column:
    """The payload as text fields, in an array that ``_opened`` checks.

    Read as the first element of an array whose second one is a seal: a payload
    with anything before or after its object fails to parse, gives another
    number of elements, or ends the array before the seal.  The seal holds a
    hash of the payload, so a payload cannot bring its own.
    """
    sealed = F.concat(F.lit("["), payload, F.lit(f',{{"{SEAL}":"'), _seal(payload), F.lit('"}]'))
    schema = T.ArrayType(_text_schema([*record, (SEAL, "string")]))
    return F.from_json(sealed, schema, {"allowSingleQuotes": "false"})


def _opened(parsed: Column, seal: Column) -> Column:
    """The text fields of a parsed payload; null unless it is one well-formed JSON object."""
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[SEAL] == seal), F.get(parsed, F.lit(0)))


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, is-bad flag) of one field parsed as text."""
    if kind == "string":
        return raw, F.lit(False)
    if kind == "double":
        ok = raw.rlike(DECIMAL_PATTERN)
        value = F.when(ok, raw.try_cast("double"))
        return value, raw.isNotNull() & ~F.coalesce(ok, F.lit(False))
    if kind == "bigint":
        value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
        return value, raw.isNotNull() & value.isNull()
    raise ValueError(f"unsupported field kind {kind!r}")


def decode(
    df: DataFrame,
    record: list[tuple[str, str]],
    required: tuple[str, ...] = (),
    payload: str = "payload",
    keep: list[str] | None = None,
) -> DataFrame:
    """Decode ``payload`` strictly into the record's typed columns.

    Returns ``keep`` columns (default: all input columns except the payload),
    the record fields, and ``reason`` (null when accepted).  Fields that are
    missing or JSON null give null.  ``required`` fields must be present and
    non-null.
    """
    keep = [c for c in df.columns if c != payload] if keep is None else keep
    names = [name for name, _ in record]
    # The parse sits inside a one-row generator: filters on the decoded
    # fields (such as "accepted") cannot be pushed below a Generate, so the
    # payload is parsed once per row, in whatever tasks hold the rows,
    # instead of once per filtered field in the scan.  A generator works out
    # its input again for each mention, so the checks of the parsed payload
    # come in a second one.
    staged = df.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col(payload).alias("__payload"),
                    F.json_object_keys(payload).alias("__keys"),
                    _parse(F.col(payload), record).alias("__parsed"),
                    _seal(F.col(payload)).alias("__seal"),
                )
            )
        ),
    )
    opened = F.struct(_opened(F.col("__parsed"), F.col("__seal")).alias("__raw"))
    staged = staged.select(*keep, "__payload", "__keys", F.inline(F.array(opened)))
    typed, bad_flags = [], []
    for name, kind in record:
        value, bad = _typed(F.col("__raw").getField(name), kind)
        typed.append(value.alias(name))
        bad_flags.append(bad)
    any_bad = F.lit(False)
    for flag in bad_flags:
        any_bad = any_bad | flag
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col("__raw").getField(name).isNull()
    unknown = F.size(F.array_except(F.col("__keys"), F.array(*[F.lit(n) for n in names]))) > 0
    is_object = F.col("__keys").isNotNull() & F.col("__raw").isNotNull()
    reason = (
        F.when(F.col("__payload").isNull(), F.lit(NULL_PAYLOAD))
        .when(~is_object, F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(any_bad, F.lit(BAD_VALUE))
        .when(missing, F.lit(MISSING_REQUIRED))
    )
    return staged.select(*keep, *typed, reason.alias("reason"), F.col("__payload").alias(payload))


def accepted(decoded: DataFrame, payload: str = "payload") -> DataFrame:
    """Rows of ``decode`` that passed, without the bookkeeping columns."""
    return decoded.where(F.col("reason").isNull()).drop("reason", payload)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode`` that failed, with their reason."""
    return decoded.where(F.col("reason").isNotNull())


def encode(columns: list[str]) -> Column:
    """One flat JSON object of ``columns`` under their own names.

    Nulls are written as JSON null rather than left out, so a reader sees
    every field of the record.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def read_fields(payload: Column | str, record: list[tuple[str, str]]) -> Column:
    """Lenient read of a record's fields by exact name into a typed struct.

    For trusted output records (the changelog): unknown fields are ignored,
    and a number field that is not a number reads as null.  Null when the
    payload is not a JSON object.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    raw = _opened(_parse(payload, record), _seal(payload))
    fields = []
    for name, kind in record:
        value, _ = _typed(raw.getField(name), kind)
        fields.append(value.alias(name))
    return F.when(F.json_object_keys(payload).isNotNull() & raw.isNotNull(), F.struct(*fields))
